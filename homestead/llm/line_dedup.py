"""Removal of lines that repeat an earlier line of any document, exactly or with one word changed.

Two lines are alike if one word inserted, deleted or replaced makes them equal.
Every line is known by the hashes of the word sequences left after deleting any
one word. Lines that agree in such a sequence and in the place of the deletion
differ in that word only; a line that equals what another leaves lacks its word.
So comparing places verifies the distance, and no pairs of lines are listed:
each line is held against the earliest one that shares a sequence with it.

Only lines that share their first or their last words with a different line can
have a neighbour, so the others emit nothing.

A line is removed if any earlier line (by doc_id, then position) is alike, even
if that one is removed too. Lines of fewer than ``min_words`` words are removed only
if they repeat an earlier line exactly: one word is too much of them. Lines of one or
two words always stay. Unrelated texts share them by chance, as headings, list marks,
answers or closing brackets, and would be broken without them. So do documents that lose all their lines: their text is then empty. Null texts
have no lines and stay null. Spacing within a line doesn't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestead.llm.words import hash_words, mix, power_tables, split_words, text_chunks
from homestead.session import Scratch

#: Fewest words of a line that is compared with one word changed, and of one that is compared at all.
MIN_WORDS = 8
EXACT_WORDS = 3


class _Lines:
    """The lines of a chunk of texts that have enough words, with hashes of any part of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, min_words: int):
        self.hashes, starts, _ = hash_words(data, offsets, fold_case=False)
        breaks = np.flatnonzero(data == 10)
        line, text = np.searchsorted(breaks, starts), np.searchsorted(offsets, starts, side="right") - 1
        new = np.ones(len(starts), bool)
        new[1:] = (np.diff(line) != 0) | (np.diff(text) != 0)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(starts)) if len(first) else first
        long = last - first >= min_words
        self.first, self.last = first[long], last[long]
        self.text = text[self.first]
        self.line_no = line[self.first] - np.searchsorted(breaks, offsets[self.text])
        self.powers, self.inverse = power_tables(len(starts) + 2)
        self.total = np.zeros(len(starts) + 1, np.uint64)
        np.cumsum(self.hashes * self.powers[: len(starts)], out=self.total[1:])

    def part(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((self.total[last] - self.total[first]) * self.inverse[first])

    def without_each_word(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word of the chosen lines: which line, the word's place, hash of the other words."""
        first, last = self.first[chosen], self.last[chosen]
        length = last - first
        of = np.repeat(np.arange(len(first)), length)
        place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        word = first[of] + place
        before = (self.total[word] - self.total[first[of]]) * self.inverse[first[of]]
        after = (self.total[last[of]] - self.total[word + 1]) * self.inverse[first[of] + 1]
        return of, place, mix(before + after)


def _signed(x: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    return pa.array(x.astype(np.uint64).view(np.int64), mask=missing)


def _line_table(docs: DataFrame, min_words: int) -> DataFrame:
    """Every line that is compared: where it stands, and hashes of all, its first and its last words.

    Lines of fewer than ``min_words`` words have no hashes of their ends.
    """
    half = min_words // 2

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for at, data, offsets in text_chunks(batch.column(1)):
                x = _Lines(data, offsets, min(EXACT_WORDS, min_words))
                short = x.last - x.first < min_words
                head, tail = np.minimum(x.first + half, x.last), np.maximum(x.last - half, x.first)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(x.text + at)), pa.array(x.line_no.astype(np.int32)), _signed(x.part(x.first, x.last)),
                     _signed(x.part(x.first, head), short), _signed(x.part(tail, x.last), short)],
                    ["doc_id", "line_no", "line", "head", "tail"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").where("text is not null").mapInArrow(
        lines, "doc_id long, line_no int, line long, head long, tail long"
    )


def _neighbour_keys(docs: DataFrame, min_words: int) -> DataFrame:
    """Keys of the lines that ``wanted`` names: one per deleted word, and one with place -1 for the whole line."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column(0), batch.column(2)
            for at, data, offsets in text_chunks(batch.column(1)):
                x = _Lines(data, offsets, min_words)
                asked = wanted.slice(at, len(offsets) - 1)
                owner = np.repeat(np.arange(len(asked)), np.asarray(asked.value_lengths()))
                named = owner * (1 << 32) + np.asarray(asked.flatten())
                chosen = np.flatnonzero(np.isin(x.text * (1 << 32) + x.line_no, named))
                of, place, rest = x.without_each_word(chosen)
                line = chosen[np.concatenate([of, np.arange(len(chosen))])]
                yield pa.RecordBatch.from_arrays(
                    [_signed(np.concatenate([rest, x.part(x.first[chosen], x.last[chosen])])),
                     pa.array(np.concatenate([place, np.full(len(chosen), -1)]).astype(np.int32)),
                     ids.take(pa.array(x.text[line] + at)), pa.array(x.line_no[line].astype(np.int32))],
                    ["key", "place", "doc_id", "line_no"],
                )

    return docs.mapInArrow(keys, "key long, place int, doc_id long, line_no int")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per line to remove: (doc_id, line_no, distance, kept_doc_id, kept_line_no); line_no counts from 0.

    The kept line is the earliest one that is alike; distance is 0 or 1 words.
    """
    here = F.struct("doc_id", "line_no")
    scratch = Scratch(docs.sparkSession, "lines")
    lines = scratch.keep(_line_table(docs, min_words), "lines")
    texts = scratch.keep(
        lines.groupBy("line").agg(F.min(here).alias("first"), F.first("head").alias("head"), F.first("tail").alias("tail")), "texts"
    )
    shared = [
        texts.where(F.col(end).isNotNull()).groupBy(end).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(end)
        for end in ("head", "tail")
    ]
    able = texts.join(shared[0], "head", "left_semi").select("first").union(
        texts.join(shared[1], "tail", "left_semi").select("first")
    )
    wanted = able.groupBy(F.col("first.doc_id").alias("_id")).agg(F.collect_set("first.line_no").alias("wanted"))
    asked = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, F.col("doc_id") == F.col("_id")).drop("_id")

    keys = scratch.keep(_neighbour_keys(asked, min_words), "keys")
    met = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.when(F.col("place") < 0, here)).alias("whole"),
        F.min(F.when(F.col("place") >= 0, here)).alias("longer"),
    ).where("_n > 1").drop("_n")
    meeting = scratch.keep(keys.join(met, "key"), "meeting")
    scratch.drop("keys")
    replaced = meeting.where("place >= 0").groupBy("key", "place").agg(F.min(here).alias("same_place"))
    earlier = F.least(
        *[F.when(other < here, other) for other in (
            F.col("same_place"), F.when(F.col("place") >= 0, F.col("whole")), F.when(F.col("place") < 0, F.col("longer")),
        )]
    )
    near = meeting.join(replaced, ["key", "place"], "left").groupBy(here.alias("first")).agg(F.min(earlier).alias("near"))
    verdicts = texts.select("line", "first").join(near.where("near is not null"), "first", "left")
    removed = lines.select("doc_id", "line_no", "line").join(verdicts, "line").where(
        F.col("near").isNotNull() | (F.col("first") != here)
    )
    exact = (F.col("first") != here) & (F.col("near").isNull() | (F.col("first") < F.col("near")))
    kept = F.when(exact, F.col("first")).otherwise(F.col("near"))
    return removed.select("doc_id", "line_no", F.when(exact, 0).otherwise(1).alias("distance"), kept.alias("_kept")).select(
        "doc_id", "line_no", "distance", F.col("_kept.doc_id").alias("kept_doc_id"), F.col("_kept.line_no").alias("kept_line_no")
    )


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, least_left: float = 0.0, least_words: int = 0) -> DataFrame:
    """The documents without repeated lines; n_chars, where there is one, follows the text.

    A document that would keep less than a share of ``least_left`` of its words, or fewer than ``least_words``,
    stays whole: it is a copy of others rather than a text with repeats, and would be left as a scrap.
    """
    gone = repeated_lines(docs, min_words).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line_no").alias("_gone"))
    lines = F.split("text", "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone")
    out = docs.join(gone, docs["doc_id"] == F.col("_id"), "left").withColumn("_left", F.when(
        F.col("_gone").isNotNull(), F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")))
    if least_left or least_words:
        words = F.size(split_words("_left"))
        enough = (words >= least_words) & (words >= least_left * F.size(split_words("text")))
        out = out.withColumn("_left", F.when(enough, F.col("_left")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.length("_left").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return out.withColumn("text", F.coalesce("_left", "text")).select(docs.columns)


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the documents that repeat an earlier line."""
    return repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
