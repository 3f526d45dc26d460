"""Ranked lexical search: the best documents for each item of a list of queries.

Terms are runs of letters, digits and non-ASCII characters, with only A-Z lower-cased.
A term is worth more the fewer documents hold it, and a document's impact for a term
rises with the term's count and falls with the document's length. The score sums
weight times impact over the item's terms, in whole numbers.

Documents are read in chunks. Each one's impacts fold into a sketch: terms are hashed to
coordinates, and a coordinate keeps the greatest impact. Looking up an item's terms in the
sketch can only give too much, so it bounds the score from above, for all items at once.
Documents are then scored exactly from the highest bound down, until the bound falls below
the item's last place. Nothing is sent between executors but each task's best documents.

Documents without text count nowhere and are never found, nor are those without a doc_id,
though their terms count. Items without terms have no rows. Of several items with one
item_id the first text in order counts. Repeated documents are ranked each by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestead.llm.words import PUNCTUATION, hash_words, text_chunks

COORDINATES = 1024
#: Items that one pass over the documents serves; their index takes up to 100 MB in each task.
ITEMS_PER_PASS = 20_000
#: Documents per item that are scored before the bounds are looked at again.
STEP = 16


class ItemIndex:
    """The terms of some items: sorted hashes, and per item the terms it holds with their counts."""

    def __init__(self, items: list[tuple[int | None, str]]):
        words, _, first = hash_words(*_as_bytes([t for _, t in items]), gaps=PUNCTUATION)
        self.vocabulary, place = np.unique(words, return_inverse=True)
        item = np.repeat(np.arange(len(items)), np.diff(first))
        held, self.times = np.unique(item * max(1, len(self.vocabulary)) + place, return_counts=True)
        item, self.terms = np.divmod(held, max(1, len(self.vocabulary)))
        kept, sizes = np.unique(item, return_counts=True)
        self.ids = [items[i][0] for i in kept]
        self.ends = np.cumsum(sizes)
        self.sizes = sizes

    def weigh(self, weights: np.ndarray, documents: int, terms: int) -> None:
        """Takes the statistics of all documents and prepares the look-up of whole sketches."""
        self.weights, self.documents, self.all_terms = weights, documents, terms
        self.lookup = np.zeros((COORDINATES, len(self.ids)), np.float32)
        coordinates = (self.vocabulary[self.terms] % np.uint64(COORDINATES)).astype(np.int64)
        np.add.at(self.lookup, (coordinates, np.repeat(np.arange(len(self.ids)), self.sizes)), self.times * weights[self.terms])

    def counts(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the known terms each text holds, as text * vocabulary size + term, and how often."""
        size = len(self.vocabulary)
        place = np.minimum(np.searchsorted(self.vocabulary, words), size - 1)
        known = self.vocabulary[place] == words
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        return np.unique(text[known] * size + place[known], return_counts=True)

    def scores(self, text: np.ndarray, item: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of a text and an item."""
        sizes = self.sizes[item]
        starts = np.cumsum(sizes) - sizes
        at = np.repeat(self.ends[item] - sizes - starts, sizes) + np.arange(sizes.sum())
        wanted = np.repeat(text, sizes) * len(self.vocabulary) + self.terms[at]
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        impact = np.where(keys[place] == wanted, impacts[place], 0)
        return np.add.reduceat(self.times[at] * self.weights[self.terms[at]] * impact, starts)


class Best:
    """The best ``top`` documents found so far for each item; equal scores by ascending doc_id."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.item = self.doc = self.score = np.zeros(0, np.int64)
        self.least = np.ones(items, np.int64)

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        item, doc, score = (np.concatenate(x) for x in ((self.item, item[score > 0]), (self.doc, doc[score > 0]), (self.score, score[score > 0])))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.least[item[rank == self.top - 1]] = score[rank == self.top - 1]
        self.item, self.doc, self.score = (x[rank < self.top] for x in (item, doc, score))


def _as_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [t.encode() for t in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])


def _terms(column: pa.Array):
    """(first row, term hashes, index of each text's first term) of each chunk of texts."""
    for at, data, offsets in text_chunks(column):
        words, _, first = hash_words(data, offsets, gaps=PUNCTUATION)
        yield at, words, first


def _with_statistics(docs: DataFrame, index: ItemIndex) -> ItemIndex:
    """Weighs the index's terms by the number of documents that hold them."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, texts, terms = len(shared.value.vocabulary), 0, 0
        holders = np.zeros(size, np.int64)
        for batch in batches:
            for _, words, first in _terms(batch.column(1)):
                texts, terms = texts + int((np.diff(first) > 0).sum()), terms + len(words)
                holders += np.bincount(shared.value.counts(words, first)[0] % size, minlength=size)
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *held]), pa.array([texts, terms, *holders[held]])], ["term", "n"])

    totals = dict(docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    shared.unpersist()
    documents, terms = totals.get(-2, 0), totals.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(index.vocabulary))]
    index.weigh(np.array(weights, np.int64), documents, terms)
    return index


def _search_with(shared, top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: ItemIndex = shared.value
        best = Best(len(index.ids), top)
        for batch in batches:
            ids = batch.column(0)
            named, ids = np.asarray(ids.is_valid()), np.asarray(ids.fill_null(0))
            for at, words, first in _terms(batch.column(1)):
                keys, times = index.counts(words, first)
                if not len(keys):
                    continue
                length = 25 + 75 * np.diff(first) * index.documents // index.all_terms
                text, term = np.divmod(keys, len(index.vocabulary))
                impacts = 1_000_000_000 * times // (1000 * times + 8 * length[text])
                sketches = np.zeros((len(length), COORDINATES), np.float32)
                np.maximum.at(sketches, (text, (index.vocabulary[term] % np.uint64(COORDINATES)).astype(np.int64)), impacts)
                bounds = sketches @ index.lookup * np.float32(1.0001)  # more than rounding can take away
                bounds[~named[at : at + len(length)]] = 0
                order = np.argsort(-bounds, axis=0)
                for step in range(0, len(order), STEP):
                    rows = order[step : step + STEP]
                    row, item = np.nonzero(np.take_along_axis(bounds, rows, 0) >= best.least)
                    if not len(row):
                        break
                    row = rows[row, item]
                    best.add(item, ids[at + row], index.scores(row, item, keys, impacts))
        found = pa.array([index.ids[i] for i in best.item], pa.int64())
        yield pa.RecordBatch.from_arrays([found, pa.array(best.doc), pa.array(best.score)], ["item_id", "doc_id", "score"])

    return search


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each item: item_id, rank (from 1), doc_id, score."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    items = items.where("text is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    passes = max(1, math.ceil(items.count() / (ITEMS_PER_PASS / 2)))
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for k in range(passes):
        index = ItemIndex([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()])
        if index.ids:
            shared = spark.sparkContext.broadcast(_with_statistics(texts, index))
            found = found.union(texts.mapInArrow(_search_with(shared, top), found.schema))
    # Tasks are ranked in groups first, so that no item's rows from all tasks meet in one place.
    found = found.withColumn("part", F.spark_partition_id() % 256)
    for group in (["item_id", "part"], ["item_id"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id"))
        found = found.withColumn("rank", place).where(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
