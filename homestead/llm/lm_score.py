"""How usual the wording of each document is, by n-gram counts of all the others (stupid backoff).

The score of a word is the count of the longest known n-gram that ends in it,
divided by the count of that n-gram without its last word. Each step to a shorter
one costs a factor. A document's own n-grams don't count for it, so that only what
others share makes it usual.

Texts are taken in chunks. Each chunk sends its distinct n-grams to the count
tables, which are partitioned by n-gram hash, packed by table partition: so one
n-gram that is everywhere costs each chunk one entry. The tables send the counts
back, and they are joined to the chunk's texts and summed per document.

Null texts and texts without words have no words and a log score of 0. Repeated documents
are scored each by itself. The documents are read more than once, in the same order: they
should be a stored table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestead.llm.words import hash_words, mix, text_chunks

ORDER = 2
BACKOFF = 0.4
#: Table partitions for each shuffle partition; the latter are set to suit the size of the input.
SPREAD = 4


def _ngrams(words: np.ndarray, first: np.ndarray, order: int) -> np.ndarray:
    """For each word the hash of the n-gram that ends in it; 0 where its text has too few words before it."""
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    total = words.copy()
    for back in range(1, order):
        total[back:] += mix(words[: len(words) - back] + np.uint64(back)) * np.uint64(2 * back + 1)
    return np.where(place >= order - 1, mix(total + np.uint64(order)) | np.uint64(1), np.uint64(0))


def _pack(values: np.ndarray) -> bytes:
    """Values as bytes, all first bytes first: the upper bytes of small values compress to nothing."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _chunks(batches: Iterator[pa.RecordBatch]):
    """(chunk id, doc ids, bytes, offsets): a chunk is known by its task and its place there."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at, data, offsets in text_chunks(batch.column(1)):
            yield chunk, batch.column(0).slice(at, len(offsets) - 1), data, offsets
            chunk += 1


def _parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each table partition begins in sorted keys."""
    return np.searchsorted(keys >> np.uint64(32), (np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts))


def ngram_counts(docs: DataFrame, order: int, parts: int) -> DataFrame:
    """For each chunk, n-gram order and table partition, the counts over all documents of the chunk's n-grams."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, data, offsets in _chunks(batches):
            words, _, first = hash_words(data, offsets)
            rows = []
            for n in range(1, order + 1):
                keys, counts = np.unique(_ngrams(words, first, n), return_counts=True)
                at = _parts(keys, parts)
                rows += [
                    (p, chunk, n, _pack(np.diff(keys[at[p] : at[p + 1]], prepend=np.uint64(0))), _pack(counts[at[p] : at[p + 1]].astype(np.uint32)))
                    for p in range(parts) if at[p] < at[p + 1]
                ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "chunk", "n", "keys", "counts"])

    def count(table: pa.Table) -> pa.Table:
        order_of, keys = np.asarray(table.column("n")), table.column("keys").to_pylist()
        counts = table.column("counts").to_pylist()
        answers: list[bytes] = [b""] * len(keys)
        for n in np.unique(order_of):
            rows = np.flatnonzero(order_of == n)
            own = [np.cumsum(_unpack(keys[r], np.uint64), dtype=np.uint64) for r in rows]
            known, place = np.unique(np.concatenate(own), return_inverse=True)
            totals = np.bincount(place, np.concatenate([_unpack(counts[r], np.uint32) for r in rows]), len(known)).astype(np.int64)
            ends = np.cumsum([len(x) for x in own])
            for r, a, b in zip(rows, np.append(0, ends[:-1]), ends):
                answers[r] = _pack(totals[place[a:b]])
        return pa.table({"chunk": table.column("chunk"), "n": pa.array(order_of, pa.int32()), "part": table.column("part"), "totals": pa.array(answers, pa.binary())})

    sent = docs.mapInArrow(send, "part long, chunk long, n long, keys binary, counts binary")
    return sent.groupBy("part").applyInArrow(count, "chunk long, n int, part long, totals binary")


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Per document: n_words, log_score (natural, summed over its words) and log_score_per_word."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def words_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, data, offsets in _chunks(batches):
            yield pa.RecordBatch.from_arrays([pa.array([len(hash_words(data, offsets)[0])])], ["n"])

    everything = docs.mapInArrow(words_in, "n long").agg(F.sum("n")).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids, data, offsets in _chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk]), pa.array([ids.to_pylist()]), pa.array([data.tobytes()], pa.binary()), pa.array([offsets.tolist()])],
                ["chunk", "ids", "data", "offsets"],
            )

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        out = []
        counts = counts.sort_by([("n", "ascending"), ("part", "ascending")])
        order_of, totals = np.asarray(counts.column("n")), counts.column("totals").to_pylist()
        for ids, data, offsets in zip(*(texts.column(c).to_pylist() for c in ("ids", "data", "offsets"))):
            words, _, first = hash_words(np.frombuffer(data, np.uint8), np.array(offsets))
            size = np.diff(first)
            text = np.repeat(np.arange(len(ids)), size)
            value, context = np.zeros(len(words)), None
            for n in range(1, order + 1):
                keys = _ngrams(words, first, n)
                _, place = np.unique(keys, return_inverse=True)
                total = np.concatenate([np.zeros(0, np.int64), *(_unpack(totals[r], np.int64) for r in np.flatnonzero(order_of == n))])
                _, same, own = np.unique(text * len(total) + place, return_inverse=True, return_counts=True)
                others = np.where(keys > 0, total[place] - own[same].astype(float), 0.0) if len(words) else value
                if n == 1:
                    rest = np.maximum(1.0, everything - size[text])
                    value = np.maximum(others, BACKOFF) / rest  # a word that no other document has counts as less than one
                else:
                    before = np.concatenate([[1.0], context[:-1]])[: len(words)]
                    shorter = np.where(keys > 0, BACKOFF * value, value)
                    value = np.where(others > 0, others / np.maximum(before, 1.0), shorter)
                context = others
            out.append(pa.table({"doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(size, pa.int64()),
                                 "log_score": np.bincount(text, np.log(value), len(ids)) if len(words) else np.zeros(len(ids))}))
        return pa.concat_tables(out) if out else pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "log_score": pa.array([], pa.float64())})

    parts = SPREAD * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.mapInArrow(pack, "chunk long, ids array<long>, data binary, offsets array<long>")
    scored = texts.groupBy("chunk").cogroup(ngram_counts(docs, order, parts).groupBy("chunk")).applyInArrow(
        score, "doc_id long, n_words long, log_score double"
    )
    return scored.withColumn("log_score_per_word", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stupid-backoff scores of all documents."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
