"""Ranked search and token alignment against plain Python versions, on small rows made up here, odd ones included."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from homestead.llm import lexical_search, token_alignment

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank int, item_id string, part string"


def _docs(spark, texts):
    """Documents with columns that the operators use themselves; the last two rows repeat ids."""
    return spark.createDataFrame([(min(i, len(texts) - 2), t, i, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    draw = lambda n: " ".join(f"w{i}" for i in (rng.zipf(1.3, n) % 300))
    return [None, "", " \n\t", "W1 w1,w2", "É w1 é", *[draw(int(n)) for n in rng.integers(1, 80, 120)], draw(30_000), "w5 w6 w7", "w5 w6 w7"]


@pytest.mark.parametrize("per_pass", [20_000, 8])
def test_ranks_equal_full_scoring(spark, texts, monkeypatch, per_pass):
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", per_pass)
    rng = np.random.default_rng(4)
    queries = [None, "", "unknown words", "w1", "É!", "w5 W5 w6", *[" ".join(f"w{i}" for i in rng.integers(0, 300, 40)) for _ in range(15)]]
    items = spark.createDataFrame([(i, q, "d") for i, q in enumerate(queries)] + [(3, "w1", "d")], "item_id long, text string, doc_id string")
    terms = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(t or "")]
    held = [Counter(terms(t)) for t in texts]
    n, total = sum(bool(h) for h in held), sum(h.total() for h in held)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in h for h in held) + 1)))
    want = set()
    for i, q in enumerate(queries):
        scores = []
        for k, h in enumerate(held):
            m = 25 + 75 * h.total() * n // total
            scores.append((-sum(weight(t) * (10**9 * h[t] // (1000 * h[t] + 8 * m)) for t in terms(q)), min(k, len(texts) - 2)))
        want |= {(i, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:10]) if s}
    got = lexical_search.rank_documents(_docs(spark, texts).repartition(3), items)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 150
    assert lexical_search.rank_documents(_docs(spark, texts).limit(0), items).count() == 0
    assert lexical_search.rank_documents(_docs(spark, texts), items.limit(0)).count() == 0


def _aligned(text, a, b):
    """Token ids and byte lengths of both tokenizers, cut into groups; none where a tokenizer changes the text."""
    if not text:
        return []
    left = a.encode(" " + text, add_special_tokens=False)
    ends_a, at = [], 0
    for token in left.tokens:
        at += len(token)  # a byte-level token has one character per byte
        ends_a.append(at)
    pieces = [b.id_to_piece(i) for i in b.encode(text)]
    raw = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
    if b"".join(raw) != (" " + text).encode():
        return []
    ends_b = np.cumsum([len(r) for r in raw]).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((left.ids[i:k], b.encode(text)[j:m]))
        i, j = k, m
    return groups


def test_links_equal_plain_counting(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    odd = ["<|endoftext|> </s>", "a▁b", "naïve  cafés \n", "🙂🙂 日本語のテキスト", "\x00\x7f ends ", " starts", "two\nlines\n", "tab \t x", "=" * 700, "x" * 300 + "=" * 333]
    made = [*odd, *[t for t in texts if len(t or "") < 2000]]
    groups = [_aligned(t, a, b) for t in made]
    links = [Counter((x, y) for g in doc for x in g[0] for y in g[1]) for doc in groups]
    counts = Counter(p for doc in links for p in doc)
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    want = []
    for i, (doc, own) in enumerate(zip(groups, links)):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in doc)
        want.append((
            min(i, len(made) - 2), sum(len(g[0]) for g in doc), sum(len(g[1]) for g in doc), len(doc), own.total(),
            hashlib.sha256(written.encode()).hexdigest() if doc else "",
            sum(n for p, n in own.items() if counts[p] == highest[p[0]]), sum(n * counts[p] for p, n in own.items()),
        ))
    assert want[1][1] == 0 < want[0][1]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    got = token_alignment.align_tokens(_docs(spark, made), *files, segment_chars=3000)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert token_alignment.align_tokens(_docs(spark, made).limit(0), *files).count() == 0


def test_very_long_runs():
    folder = os.environ["TOKENIZER_DIR"]
    aligner = token_alignment.Aligner(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    facts, texts, _, times = aligner.align([" " * 400_000 + "x", "word " * 200_000, "word word"])
    assert [f[3] for f in facts] == np.bincount(texts, times).tolist() and facts[1][:4] == (200_001,) * 4
