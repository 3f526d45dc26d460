"""How the tokens of two tokenizers match, and how usual each match is in all documents.

Both tokenizers cut the same bytes. Where tokens of both end at one byte, a group ends;
every token of the first (A) is linked with every token of the second (B) in its group.
A pair of ids is as usual as the number of documents that hold it linked.

Documents are taken in segments, each encoded once. A segment sends, for every pair, a
compressed bitmap of its documents that hold it, with further bit planes for the number of
links beyond the first in each. All bitmaps of an A id meet in one place, where their set
bits are counted. The counts then go back along the same postings and are summed per document.

Texts that are null or empty have no tokens, nor have those that a tokenizer doesn't give
back byte for byte; their counts are 0. Repeated documents count each by itself. ``docs``
should be a stored table, as a segment is known by its place in the input.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestead.llm.words import mix

#: A segment ends after so many documents or characters.
SEGMENT_DOCS, SEGMENT_CHARS = 1024, 1 << 20
#: What a Python process remembers at most: so many links of words that it has seen.
LINKS_KEPT = 1 << 22
WORDS_AT_ONCE = 8192
#: White space other than single spaces between words. Elsewhere both tokenizers treat every word alone.
UNEVEN = re.compile(r"^\s| \s| $")
#: How the byte-level tokenizer cuts texts before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FACTS = "array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>"
FACT_NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
_FACT_TYPE = pa.list_(pa.struct([(n, pa.string() if n == "groups_sha256" else pa.int64()) for n in FACT_NAMES]))


def _numbers(count: int, end: str) -> np.ndarray:
    return np.array([f"{i}{end}" for i in range(count)], "S8")


class ByteTokenizer:
    """Byte-level BPE from a tokenizer file. Strings of special tokens are plain text."""

    def __init__(self, path: str):
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["id"] for t in content["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in content["model"]["vocab"].items() if i not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.path = path
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(t) for t in ranks]

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text).astype(np.int64)
        except ValueError:  # its pattern can't take very long runs of white space
            slow = tokenizers.Tokenizer.from_file(self.path)
            slow.encode_special_tokens = True
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.int64)


class PieceTokenizer:
    """A sentence-piece model, which puts a space before each text."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{path} has pieces that go on after a word's end")
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = np.array([len(b) for b in self.bytes])

    def encode(self, text: str) -> np.ndarray | None:
        """Token ids; None where their bytes differ from the text's."""
        ids = self.model.encode(text)
        return np.array(ids, np.int64) if b"".join([self.bytes[i] for i in ids]) == b" " + text.encode() else None


class Aligner:
    """Two tokenizers, and what they make of the words met so far.

    Each word is encoded once. A text with uneven white space counts as one long word.
    """

    def __init__(self, a: str, b: str):
        self.a, self.b = ByteTokenizer(a), PieceTokenizer(b)
        a, b = len(self.a.lengths), len(self.b.lengths)
        self.written = np.concatenate([_numbers(a, ","), _numbers(a, "|"), _numbers(b, ","), _numbers(b, ";")])
        self.widths = np.strings.str_len(self.written)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[bytes] = []  # each word's groups of ids, as written in the digest
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of A and B, groups, links; all 0 for a word that B changes
        self.ends = np.zeros(0, np.int64)  # where each word's links end
        self.links = np.zeros((2, 0), np.int64)  # pairs of ids, and how often each is linked

    def learn(self, words: list[str]) -> None:
        """Aligns new words, as one text with single spaces."""
        text = " ".join(words)
        if (b := self.b.encode(text)) is None:
            if len(words) > 1:
                self.learn(words[: len(words) // 2])
                self.learn(words[len(words) // 2 :])
            else:
                self._remember(words, [b""], np.zeros((1, 4), np.int64), np.zeros(1, np.int64), np.zeros((2, 0), np.int64))
            return
        a = self.a.encode(" " + text)
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        marks = np.zeros((2, ends_a[-1] + 1), bool)
        marks[0, ends_a] = marks[1, ends_b] = True
        last_a, last_b = marks[1, ends_a], marks[0, ends_b]
        until_a, until_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1  # one entry per group
        size_a, size_b = np.diff(until_a, prepend=0), np.diff(until_b, prepend=0)
        group_a, group_b = np.repeat(np.arange(len(until_a)), size_a), np.repeat(np.arange(len(until_b)), size_b)
        written = np.zeros(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + (until_b - size_b)[group_a]] = a + last_a * len(self.a.lengths)
        written[np.arange(len(b)) + until_a[group_b]] = b + 2 * len(self.a.lengths) + last_b * len(self.b.lengths)
        # Where each word ends: in groups, then in all else.
        groups = np.searchsorted(ends_a[until_a - 1], np.cumsum([len(w.encode()) + 1 for w in words])) + 1
        totals = np.column_stack([until_a, until_b, np.arange(len(until_a)) + 1, np.cumsum(size_a * size_b)])[groups - 1]
        text_ends = np.cumsum(self.widths[written])[totals[:, 0] + totals[:, 1] - 1].tolist()
        digits = self.written[written].tobytes().translate(None, b"\0")
        group, pairs, times = self._pairs(a, group_a, b, group_b, totals[-1, 3] > 4 * len(written))
        self._remember(words, [digits[i:j] for i, j in zip([0, *text_ends], text_ends)], np.diff(totals, axis=0, prepend=0),
                       np.searchsorted(group, groups), np.stack([pairs, times]))

    def _remember(self, words, groups, sizes, ends, links) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.groups += groups
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ends = np.concatenate([self.ends, ends + self.links.shape[1]])
        self.links = np.concatenate([self.links, links], axis=1)

    def _pairs(self, a, group_a, b, group_b, merge: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Groups, linked pairs and their numbers. ``merge`` first counts equal ids, for groups with very many tokens."""
        times_a, times_b = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        if merge:
            own_a, times_a = np.unique(group_a * len(self.a.lengths) + a, return_counts=True)
            own_b, times_b = np.unique(group_b * len(self.b.lengths) + b, return_counts=True)
            (group_a, a), (group_b, b) = np.divmod(own_a, len(self.a.lengths)), np.divmod(own_b, len(self.b.lengths))
        size_b = np.bincount(group_b)
        sizes = size_b[group_a]
        at_a = np.repeat(np.arange(len(a)), sizes)
        at_b = spread((np.cumsum(size_b) - size_b)[group_a], sizes)
        return group_a[at_a], a[at_a] * len(self.b.lengths) + b[at_b], times_a[at_a] * times_b[at_b]

    def align(self, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
        """Per text (n_a, n_b, n_groups, n_links, groups_sha256); then texts, linked pairs and their numbers, sorted by pair."""
        if self.links.shape[1] > LINKS_KEPT:
            self._forget()
        uneven = {t for t in texts if t and UNEVEN.search(t)}
        words = [[] if not t else [t] if t in uneven else t.split(" ") for t in texts]
        for text in uneven.difference(self.known):
            self.learn([text])
        new = list(set(chain.from_iterable(words)).difference(self.known))
        for k in range(0, len(new), WORDS_AT_ONCE):
            self.learn(new[k : k + WORDS_AT_ONCE])
        facts, found = [], []
        for k, own in enumerate(words):
            own = np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))
            if not len(own) or not self.sizes[own, 0].all():
                facts.append((0, 0, 0, 0, ""))
                continue
            digits = b"".join([self.groups[w] for w in own.tolist()])
            facts.append((*self.sizes[own].sum(0).tolist(), hashlib.sha256(digits[:-1]).hexdigest()))
            found.append(own * len(texts) + k)
        held, times = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
        word, text = np.divmod(held, len(texts))
        sizes = np.diff(self.ends, prepend=0)[word]
        at = spread(self.ends[word] - sizes, sizes)
        keys, place = np.unique(self.links[0, at] * len(texts) + np.repeat(text, sizes), return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, place, self.links[1, at] * np.repeat(times, sizes))
        pairs, text = np.divmod(keys, len(texts))
        return facts, text, pairs, total


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several ranges, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@lru_cache(1)
def _aligner(a: str, b: str) -> Aligner:
    """Loaded once for each Python process."""
    return Aligner(a, b)


def _by_byte(values: np.ndarray) -> np.ndarray:
    """All first bytes, then all second bytes, and so on: what is seldom set compresses to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T


def _from_bytes(rows: np.ndarray, kind: type) -> np.ndarray:
    return np.ascontiguousarray(rows.T).view(kind).ravel()


def pack_bitmaps(pairs: np.ndarray, docs: np.ndarray, times: np.ndarray) -> bytes:
    """Bitmaps of documents per pair, in words of 64, without empty words. Sorted by pair and document."""
    word = docs >> 6
    starts = np.flatnonzero(np.concatenate(([True], (pairs[1:] != pairs[:-1]) | (word[1:] != word[:-1]))))
    bits, more = np.uint64(1) << (docs & 63).astype(np.uint64), times - 1
    planes = [_by_byte(np.diff(pairs[starts], prepend=0)), _by_byte(word[starts].astype(np.uint16)), _by_byte(np.bitwise_or.reduceat(bits, starts))]
    while more.any():
        planes.append(_by_byte(np.bitwise_or.reduceat(np.where(more & 1, bits, np.uint64(0)), starts)))
        more = more >> 1
    return len(starts).to_bytes(8, "little") + zstandard.compress(np.concatenate(planes).tobytes(), 1)


def unpack_bitmaps(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """(pairs, words, bitmaps, planes of further links)."""
    rows = np.frombuffer(zstandard.decompress(packed[8:]), np.uint8).reshape(-1, int.from_bytes(packed[:8], "little"))
    planes = [_from_bytes(rows[k : k + 8], np.uint64) for k in range(10, len(rows), 8)]
    return np.cumsum(_from_bytes(rows[:8], np.int64)), _from_bytes(rows[8:10], np.uint16).astype(np.int64), planes[0], planes[1:]


def _postings(a: str, b: str, parts: int, segment_chars: int):
    """Encodes documents and sends each segment's facts and bitmaps."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, name = _aligner(a, b), TaskContext.get().partitionId() << 32
        ids, texts, chars = [], [], 0

        def flush() -> pa.RecordBatch:
            facts, docs, pairs, times = aligner.align(texts)
            rows = [(name % parts, name, None, [dict(zip(FACT_NAMES, (i, *f))) for i, f in zip(ids, facts)])]
            part = (mix((pairs // len(aligner.b.lengths)).astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(ends)):
                own = order[ends[p] : ends[p + 1]]
                rows.append((int(p), name, pack_bitmaps(pairs[own], docs[own], times[own]), None))
            kinds = (pa.int64(), pa.int64(), pa.binary(), _FACT_TYPE)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "segment", "bitmaps", "facts"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                texts.append(text.as_py())
                chars += len(texts[-1] or "")
                if len(ids) == SEGMENT_DOCS or chars > segment_chars:
                    yield flush()
                    ids, texts, chars, name = [], [], 0, name + 1
        if ids:
            yield flush()

    return send


def _count_with(size_b: int):
    """Counts the documents of each pair and returns, per segment, what they add to its documents."""

    def count(table: pa.Table) -> pa.Table:
        facts = table.filter(table.column("bitmaps").is_null())
        table = table.filter(table.column("bitmaps").is_valid())
        sent = [unpack_bitmaps(x) for x in table.column("bitmaps").to_pylist()]
        rows = []
        if sent:
            pairs, place = np.unique(np.concatenate([x[0] for x in sent]), return_inverse=True)
            documents = np.bincount(place, np.concatenate([np.bitwise_count(x[2]) for x in sent])).astype(np.int64)
            starts = np.flatnonzero(np.diff(pairs // size_b, prepend=-1))
            highest = np.repeat(np.maximum.reduceat(documents, starts), np.diff(starts, append=len(pairs)))
            ends = np.cumsum([len(x[0]) for x in sent])
            for (own, word, held, planes), end in zip(sent, ends):
                at = place[end - len(own) : end]
                entry, bit = np.nonzero(np.unpackbits(held.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                times = np.ones(len(entry), np.int64)
                for k, plane in enumerate(planes):
                    times += ((plane[entry] >> bit.astype(np.uint64)) & np.uint64(1)).astype(np.int64) << k
                docs, doc = np.unique(word[entry] * 64 + bit, return_inverse=True)
                total, best = np.zeros((2, len(docs)), np.int64)
                np.add.at(total, doc, times * documents[at][entry])
                np.add.at(best, doc, times * (documents == highest)[at][entry])
                rows.append((docs, best, total))
        lists = [pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in range(3)]
        names = ["segment", "docs", "best", "total", "facts"]
        scores = pa.table([table.column("segment"), *lists, pa.nulls(len(rows), _FACT_TYPE)], names)
        none = pa.nulls(len(facts), pa.list_(pa.int64()))
        return pa.concat_tables([scores, pa.table([facts.column("segment"), none, none, none, facts.column("facts")], names)])

    return count


def _summed(table: pa.Table) -> pa.Table:
    """The documents of one segment with the sums of all its scores."""
    facts = next(f for f in table.column("facts").to_pylist() if f is not None)
    best, total = np.zeros((2, len(facts)), np.int64)
    scores = table.filter(table.column("facts").is_null())
    for docs, b, t in zip(*(scores.column(c) for c in ("docs", "best", "total"))):
        docs = docs.values.to_numpy()
        best[docs] += b.values.to_numpy()
        total[docs] += t.values.to_numpy()
    columns = {n: pa.array([f[n] for f in facts], _FACT_TYPE.value_type.field(n).type) for n in FACT_NAMES}
    return pa.table(columns | {"n_best": best, "count_sum": total})


def align_tokens(docs: DataFrame, a: str, b: str, segment_chars: int = SEGMENT_CHARS) -> DataFrame:
    """Per document: numbers of tokens, groups and links, links that are their A id's most usual, and the sum of all links' counts.

    ``a`` is the file of a byte-level tokenizer, ``b`` that of a sentence-piece model, at the same path on every executor.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size_b = sentencepiece.SentencePieceProcessor(model_file=b).get_piece_size()
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sent = texts.mapInArrow(_postings(a, b, parts, segment_chars), f"part long, segment long, bitmaps binary, facts {FACTS}")
    scores = sent.groupBy("part").applyInArrow(
        _count_with(size_b), f"segment long, docs array<long>, best array<long>, total array<long>, facts {FACTS}"
    )
    kinds = ", ".join(f"{n} {'string' if n == 'groups_sha256' else 'long'}" for n in FACT_NAMES)
    return scores.groupBy("segment").applyInArrow(_summed, f"{kinds}, n_best long, count_sum long")


def document_token_links(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token links of all documents, between a byte-level and a sentence-piece vocabulary."""
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
