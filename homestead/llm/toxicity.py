"""Toxicity scores from weak supervision: many unreliable voters, a model of them, and a linear classifier.

Voters say "toxic" if a text holds a word of their list or shows their pattern.
Some lists are given. Others are gathered from labelled documents: words, and
beginnings of words, that are far more frequent in toxic ones, dealt out over
several voters. A generative model then estimates, from the votes alone, how
often each voter fires on toxic and on other texts, and how voters go together
beyond that; correlated voters count less. Its posterior labels train a logistic
regression on words and beginnings, which scores every text whole. Its output is
last fitted to the labels, so that it can be read as a chance.

The model is fitted on the driver to a sample of at most ``SAMPLE`` labelled
documents, chosen by a hash of doc_id. Texts that are null or empty get the score
of a text without any known word. Without labels the given lists alone decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestead.llm.words import PUNCTUATION, hash_words, mix, text_chunks

SAMPLE = 20_000
SLICE = 1 << 20
TOXIC_FROM = 0.3
BEGINNING = 6
GATHERED_VOTERS = 8
#: Words are gathered that so many toxic texts hold, if they are such a share of all texts that hold them.
GATHERED_TEXTS, GATHERED_SHARE = 5, 0.75
CHOSEN_WORDS = 3000

#: Insults by what they attack.
LISTS = {
    "wits": "idiot idiots moron morons stupid dumb imbecile fool fools dimwit halfwit brainless",
    "worth": "worthless useless pathetic loser losers failure nobody",
    "disgust": "disgusting revolting vile filthy scum trash garbage vermin",
    "mockery": "clown clowns joke laughable ridiculous freak",
    "abuse": "bastard crap damn hate bitch kill",
}
#: Stand for "a fiftieth of all characters are exclamation marks" and "half are capitals".
SHOUTS, CAPITALS = np.uint64(1), np.uint64(2)


class Model(NamedTuple):
    """Hashes of the known words in order, their weights, and the score of a text without them, as log-odds."""

    words: np.ndarray
    weights: np.ndarray
    base: float


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of all words, beginnings and patterns of a chunk, with repeats."""
    n = len(offsets) - 1
    texts, hashes = [], []
    for beginning in (None, BEGINNING):
        found, _, first = hash_words(data, offsets, gaps=PUNCTUATION, beginning=beginning)
        texts.append(np.repeat(np.arange(n), np.diff(first)))
        hashes.append(mix(found) if beginning else found)
    size = np.maximum(np.diff(offsets), 1)
    count = lambda is_one: np.diff(np.concatenate([[0], np.cumsum(is_one)])[offsets])
    for mark, shown in ((SHOUTS, 50 * count(data == 33) >= size), (CAPITALS, 2 * count((data >= 65) & (data <= 90)) >= size)):
        texts.append(np.flatnonzero(shown))
        hashes.append(np.full(shown.sum(), mark))
    return np.concatenate(texts), np.concatenate(hashes)


def _listed(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return hash_words(data, np.array([0, len(data)]), gaps=PUNCTUATION)[0]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def label_model(votes: np.ndarray, lists: int, share: float, rounds: int = 50) -> np.ndarray:
    """The chance that each text is toxic, from the votes (texts x voters, 1 = toxic) and the share of toxic texts.

    Fits by expectation and maximisation the rates at which voters fire on both kinds of text. A voter's evidence is
    divided by one plus its correlations with others within the kinds. The estimate starts from the first ``lists``
    voters, which have word lists: one vote of theirs counts for nearly even odds. From there on only the votes decide.
    """
    votes = votes.astype(float)
    chance = np.clip(0.45 * votes[:, :lists].sum(1), 0.02, 0.98)
    for _ in range(rounds):
        on = (chance @ votes + 0.5) / (chance.sum() + 1)
        off = ((1 - chance) @ votes + 0.05) / ((1 - chance).sum() + 1)
        on = np.maximum(on, off)  # a vote never speaks against its own claim
        rest = votes - np.outer(chance, on) - np.outer(1 - chance, off)
        spread = np.sqrt((rest**2).mean(0)) + 1e-6
        related = np.clip((rest.T @ rest) / len(votes) / np.outer(spread, spread), 0, 1)
        trust = 1 / (1 + related.sum(0) - np.diag(related))
        evidence = votes @ (trust * np.log(on / off)) + (1 - votes) @ (trust * np.log((1 - on) / (1 - off)))
        low, high = -60.0, 60.0
        for _ in range(40):  # the log-odds before any vote that give the known share of toxic texts
            prior = (low + high) / 2
            low, high = (low, prior) if _sigmoid(prior + evidence).mean() > share else (prior, high)
        chance = _sigmoid(prior + evidence)
    return chance


def _slices(size: int) -> Iterator[slice]:
    """Parts of the sample's (text, word) pairs, so that what is worked out per pair never exists for all at once."""
    return (slice(at, at + SLICE) for at in range(0, size, SLICE))


def _per_word(texts: np.ndarray, word: np.ndarray, n: int, weight: np.ndarray) -> np.ndarray:
    """Per word, the sum of its texts' weights."""
    total = np.zeros(n)
    for part in _slices(len(word)):
        total += np.bincount(word[part], weight[texts[part]], n)
    return total


def _ratio(texts: np.ndarray, word: np.ndarray, n: int, weight: np.ndarray) -> np.ndarray:
    """Per word, the log-ratio of its rates in texts of weight one and zero, less two standard errors."""
    one, zero = _per_word(texts, word, n, weight), _per_word(texts, word, n, 1 - weight)
    ratio = np.log((one + 0.5) / (weight.sum() + 1)) - np.log((zero + 0.5) / ((1 - weight).sum() + 1))
    return np.sign(ratio) * np.maximum(0, np.abs(ratio) - 2 * np.sqrt(1 / (one + 0.5) + 1 / (zero + 0.5)))


def fit(texts: np.ndarray, hashes: np.ndarray, toxic: np.ndarray) -> Model:
    """A model from the distinct (text, hash) pairs and labels of a sample."""
    given = {name: _listed(words) for name, words in LISTS.items()}
    if toxic.sum() == 0:
        words = np.sort(np.concatenate(list(given.values())))
        return Model(words, np.full(len(words), 3.0), -3.0)
    vocabulary, count = np.unique(hashes, return_counts=True)
    vocabulary = vocabulary[count >= 4]
    n = len(vocabulary)
    word = np.full(len(hashes), -1, np.int32)
    for part in _slices(len(hashes) if n else 0):
        place = np.minimum(np.searchsorted(vocabulary, hashes[part]), n - 1)
        word[part] = np.where(vocabulary[place] == hashes[part], place, -1)
    texts, word = texts[word >= 0], word[word >= 0]

    toxic_texts, all_texts = _per_word(texts, word, n, toxic), _per_word(texts, word, n, np.ones(len(toxic)))
    strong = np.flatnonzero((toxic_texts >= GATHERED_TEXTS) & (toxic_texts >= GATHERED_SHARE * (all_texts + 1)))
    voter = np.full(n, -1, np.int8)
    voter[strong] = len(given) + vocabulary[strong] % np.uint64(GATHERED_VOTERS)
    for i, listed in enumerate(given.values()):
        voter[np.isin(vocabulary, listed)] = i
    patterns = len(given) + GATHERED_VOTERS
    for i, mark in enumerate((SHOUTS, CAPITALS)):
        voter[vocabulary == mark] = patterns + i
    votes = np.zeros((len(toxic), patterns + 2), bool)
    cast = voter[word] >= 0
    votes[texts[cast], voter[word[cast]]] = True
    label = label_model(votes, patterns, toxic.mean())

    telling = np.abs(_ratio(texts, word, n, label))
    chosen = np.sort(np.argsort(-telling, kind="stable")[:CHOSEN_WORDS])
    chosen = chosen[telling[chosen] > 0]
    place = np.full(n, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    texts, word = texts[place[word] >= 0], place[word[place[word] >= 0]]
    weights, base = np.zeros(len(chosen) + 1), 0.0
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, 301):  # gradient steps scaled by their recent size
        error = _sigmoid(weights[-1] + np.bincount(texts, weights[word], len(label))) - label
        slope = np.append(np.bincount(word, error[texts], len(chosen)), error.sum()) / len(label)
        slope[:-1] += 1e-4 * weights[:-1]
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    margin = weights[-1] + np.bincount(texts, weights[word], len(label))

    scale, base = 1.0, 0.0
    wanted = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    for _ in range(30):  # Newton steps of a logistic regression with one input
        p = _sigmoid(scale * margin + base)
        x, d = np.stack([margin, np.ones_like(margin)]), p * (1 - p) + 1e-6
        move = np.linalg.solve((x * d) @ x.T + 1e-6 * np.eye(2), x @ (p - wanted))
        scale, base = max(0.05, scale - np.clip(move[0], -1, 1)), base - np.clip(move[1], -2, 2)
    return Model(vocabulary[chosen], scale * weights[:-1], float(scale * weights[-1] + base))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fits a model to labelled documents outside the held-out quarter."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column(0)):
                texts, hashes = _features(data, offsets)
                order = np.lexsort((hashes, texts))
                texts, hashes = texts[order], hashes[order]
                new = np.append(True, (np.diff(texts) != 0) | (hashes[1:] != hashes[:-1]))[: len(texts)]
                ends = np.searchsorted(texts[new], np.arange(len(offsets)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(at, len(offsets) - 1), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[new].view(np.int64)))],
                    ["toxic", "hashes"],
                )

    known = labels.where("toxic is not null").where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE)
    rows = docs.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select(F.coalesce("text", F.lit("")), "_toxic")
    found = rows.mapInArrow(features, "toxic int, hashes array<long>").toArrow()
    hashes = found.column("hashes").combine_chunks()
    sizes = np.asarray(hashes.value_lengths()) if len(found) else np.zeros(0, int)
    flat = np.asarray(hashes.flatten()).view(np.uint64) if len(found) else np.zeros(0, np.uint64)
    toxic = np.asarray(found.column("toxic")) == 1
    del found  # combining the chunks has copied them
    return fit(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), flat, toxic)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Every document's doc_id and score, from its text alone."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = np.zeros(1 << 20, bool)
        listed[model.words & np.uint64((1 << 20) - 1)] = True
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column(1)):
                texts, hashes = _features(data, offsets)
                maybe = np.flatnonzero(listed[hashes & np.uint64((1 << 20) - 1)])
                texts, hashes = texts[maybe], hashes[maybe]
                place = np.minimum(np.searchsorted(model.words, hashes), max(0, len(model.words) - 1))
                hit = model.words[place] == hashes if len(model.words) else np.zeros(0, bool)
                once = np.unique(texts[hit] * (1 << 32) + place[hit])
                margin = model.base + np.bincount(once >> 32, model.weights[once & ((1 << 32) - 1)], len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(offsets) - 1), pa.array(_sigmoid(margin))], ["doc_id", "score"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(scores, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict for every document; held-out ones weren't learnt from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
