"""Benchmark items found in training documents, by BM25 over an inverted index of the items.

The items are indexed, not the documents: every passage of every document is a
query against the index. An item's score is divided by what its own text would
score, so it tells how much of the item's weight the passage holds, and one
threshold fits all items. Passages overlap by half and are twice as long as the
longest item, so that every item fits into one of them.

An item passes a passage if it scores above the threshold. Block-max WAND finds
all such items: items whose terms can't add up to the threshold, by the greatest
weights in their blocks of the index, are skipped. Then half of the three-word
sequences of both the question and the answer must occur in the passage. So a
passage without a single such sequence of any question can't match, and isn't
searched. Words are letters and digits in either case; punctuation separates them.

Items are searched in blocks of bounded size, with one pass over the documents
per block. Items or documents that are null or have no words match nothing.
Repeated items are reported under each of their ids.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestead.llm.words import PUNCTUATION, hash_words, shingles, text_chunks
from homestead.session import Scratch

THRESHOLD = 0.6
OVERLAP = 0.5
ITEMS_PER_PASS = 20_000
BLOCK = 64
#: Words in the sequences that are compared, and size of the table that rules out most others.
SEQUENCE, LISTED = 3, 1 << 22
K1, B = 1.2, 0.75


def _words(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return hash_words(data, np.array([0, len(data)]), gaps=PUNCTUATION)[0]


class ItemStatistics(NamedTuple):
    """Of all items with words: their number, mean and greatest length, and how many hold each word."""

    count: int
    mean: float
    longest: int
    holders: dict[int, int]


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per item with the number of its words (word is null), and one per distinct word of it."""
    for batch in batches:
        for row in batch.to_pylist():
            words = np.concatenate([_words(row["question"]), _words(row["answer"])])
            if len(words):
                distinct = [None, *np.unique(words).view(np.int64).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * len(distinct)), pa.array(distinct, pa.int64()), pa.array([len(words)] * len(distinct))],
                    ["block", "word", "n"],
                )


class ItemIndex:
    """BM25 weights of the items' words, as postings in blocks that know their greatest weight."""

    def __init__(self, items: list[tuple[int, str | None, str | None]], all_items: ItemStatistics, threshold: float = THRESHOLD):
        parts = [(i, _words(q), _words(a)) for i, q, a in items]
        parts = [(i, q, a) for i, q, a in parts if len(q) + len(a)]
        self.threshold = threshold
        self.ids = [i for i, _, _ in parts]
        self.sequences = [tuple(np.unique(shingles(x, SEQUENCE)) for x in (q, a)) for _, q, a in parts]
        words = [Counter(np.concatenate([q, a]).tolist()) for _, q, a in parts]
        lengths = [w.total() for w in words]
        self.longest, mean, holders = all_items.longest, all_items.mean, all_items.holders
        weights = []
        for w, n in zip(words, lengths):
            raw = {
                t: math.log(1 + (all_items.count - holders[t] + 0.5) / (holders[t] + 0.5)) * k * (K1 + 1) / (k + K1 * (1 - B + B * n / mean))
                for t, k in w.items()
            }
            whole = sum(raw.values())
            weights.append({t: x / whole for t, x in raw.items()})
        self.postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for item, w in enumerate(weights):
            for t, x in w.items():
                self.postings[t].append((item, x))
        self.blocks = {
            t: [(p[k][0], p[min(k + BLOCK, len(p)) - 1][0], max(x for _, x in p[k : k + BLOCK])) for k in range(0, len(p), BLOCK)]
            for t, p in self.postings.items()
        }
        self.greatest = {t: max(b[2] for b in blocks) for t, blocks in self.blocks.items()}
        questions = [q if len(q) else a for _, q, a in parts]
        self.widths = sorted({min(SEQUENCE, len(x)) for x in questions})
        self.known = np.unique(np.concatenate([shingles(x, SEQUENCE) for x in questions] or [np.zeros(0, np.uint64)]))
        self.listed = np.zeros(LISTED, bool)
        self.listed[self.known & np.uint64(LISTED - 1)] = True

    def sequence_hits(self, words: np.ndarray) -> np.ndarray:
        """For each place in a text, whether a word sequence of some question starts there."""
        out = np.zeros(len(words), bool)
        for width in self.widths:
            if width <= len(words):
                found = shingles(words, width)
                maybe = np.flatnonzero(self.listed[found & np.uint64(LISTED - 1)])
                out[maybe[np.isin(found[maybe], self.known)]] = True
        return out

    def search(self, words: np.ndarray) -> list[tuple[int, float]]:
        """All items that score above the threshold for a passage, by block-max WAND."""
        cursors = [[self.postings[t][0][0], 0, t] for t in set(words.tolist()) if t in self.postings]
        found = []
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for item, _, t in cursors:
                bound += self.greatest[t]
                if bound >= self.threshold:
                    pivot = item
                    break
            if pivot is None:
                break
            at_most, skip_to = 0.0, math.inf
            for item, _, t in cursors:
                if item > pivot:
                    skip_to = min(skip_to, item)
                    break
                block = next((b for b in self.blocks[t] if b[1] >= pivot), None)
                if block is not None:
                    at_most += block[2]
                    skip_to = min(skip_to, block[1] + 1)
            if at_most >= self.threshold:
                score = 0.0
                for cursor in cursors:
                    if cursor[0] > pivot:
                        break
                    self._advance(cursor, pivot)
                    if cursor[0] == pivot:
                        score += self.postings[cursor[2]][cursor[1]][1]
                if score >= self.threshold:
                    found.append((pivot, score))
                skip_to = pivot + 1
            for cursor in cursors:
                if cursor[0] < skip_to:
                    self._advance(cursor, skip_to)
            cursors = [c for c in cursors if c[0] < math.inf]
        return found

    def _advance(self, cursor: list, item: float) -> None:
        """Moves a cursor to its first posting of the given item or a later one."""
        postings, at = self.postings[cursor[2]], cursor[1]
        while at < len(postings) and postings[at][0] < item:
            at += 1
        cursor[0], cursor[1] = (postings[at][0] if at < len(postings) else math.inf), at

    def matches(self, words: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, float, float]]:
        """Items in a text, given its words and sequence hits: score, question overlap, answer overlap."""
        step = self.longest
        sums = np.concatenate([[0], np.cumsum(hits)])
        starts = np.arange(0, max(1, len(words) - step), step)
        ends = np.minimum(starts + 2 * step, len(words))
        best: dict[int, tuple[float, float, float]] = {}
        for k in np.flatnonzero(sums[ends] > sums[starts]):
            passage = words[starts[k] : ends[k]]
            found = self.search(passage)
            if not found:
                continue
            held = np.concatenate([shingles(passage, n) for n in range(1, SEQUENCE + 1)])
            for item, score in found:
                shares = [float(np.isin(part, held).mean()) if len(part) else 1.0 for part in self.sequences[item]]
                if min(shares) >= OVERLAP:
                    best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (min(1.0, score), *shares))
        return best


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, score, question_overlap, answer_overlap.

    ``items`` has item_id, question and answer. Scores are the highest over the document's passages.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    items = items.select(F.col("item_id").cast("long"), "question", "answer").where("item_id is not null")
    blocks = max(1, math.ceil(items.count() / (ITEMS_PER_PASS / 2)))
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    words = Scratch(spark, "items").keep(items.mapInArrow(_item_words, "block long, word long, n long"))
    count, total, longest = words.where("word is null").agg(F.count("*"), F.sum("n"), F.max("n")).first()
    holders = words.where("word is not null").groupBy("word").agg(F.count("*").alias("n"), F.collect_set("block").alias("blocks"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = holders.where(F.array_contains("blocks", F.lit(block).cast("long"))).select("word", "n").collect()
        everything = ItemStatistics(count, (total or 0) / max(1, count), longest or 1, {r.word % (1 << 64): r.n for r in own})
        rows = items.where(F.col("block") == block).drop("block").collect()
        index = spark.sparkContext.broadcast(ItemIndex(sorted((tuple(r) for r in rows), key=lambda r: r[0]), everything))
        found = found.union(texts.mapInArrow(_search_with(index), schema))
    return found


def _search_with(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            ids, rows = batch.column(0), []
            for at, data, offsets in text_chunks(batch.column(1)):
                words, _, first = hash_words(data, offsets, gaps=PUNCTUATION)
                hits = index.sequence_hits(words)
                for i in range(len(offsets) - 1) if index.ids else ():
                    own = slice(first[i], first[i + 1])
                    if hits[own].any():
                        doc = ids[at + i].as_py()
                        rows += [(doc, index.ids[item], *x) for item, x in index.matches(words[own], hits[own]).items()]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
            )

    return search


def question_and_answer(items: DataFrame) -> DataFrame:
    """Splits items that are one text: the last sentence is the answer, or nothing where there is only one sentence."""
    last = r"(?s)^(.*[.!?])[\x20\x09-\x0D]+([^.!?]+[.!?]*[\x20\x09-\x0D]*)$"
    question = F.regexp_extract("text", last, 1)
    return items.select(
        "item_id", F.when(question == "", F.col("text")).otherwise(question).alias("question"),
        F.regexp_extract("text", last, 2).alias("answer"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no item is found."""
    found = contaminated(docs, items).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(found, F.col("doc_id") == F.col("_id"), "left_anti")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in the documents."""
    items = question_and_answer(spark.read.parquet(f"{folder}/benchmark.parquet"))
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), items)
