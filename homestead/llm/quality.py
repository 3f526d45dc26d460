"""Quality rules whose cutoffs are certified on labelled documents.

Every rule rejects documents in which some rate exceeds a cutoff. Labelled junk
and a fifth of the labelled good documents pick, for each language, the rules that
catch junk, best first. The other good documents test them: rules are tightened and
added one step at a time, and the last step is used for which an exact binomial test
shows that all rules together reject less than the allowed share. Each step rejects
all that the one before does, so the steps need no correction; the error rate is
split over the languages only.

A language with too few labels to show the usual share gets the smallest share that
its labels can show, up to ``most_loss``. Beyond that it stays uncertified, as do
languages without labels: only the base rule is used there.

Null texts count as empty and fail the base rule. Documents without a language
form a stratum of their own. Missing or null labels are ignored.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestead.llm.words import lookup_side, split_words
from homestead.session import cut_lineage

WINDOW = 5
#: One in so many labelled good documents helps to pick rules; the others test them.
PICKING = 5

#: Rate of a document and the cutoffs tried for it, lenient first.
RULES = {
    "symbols_per_word": (1.0, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05),
    "capitals_per_char": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1),
    "repeated_line_rate": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1),
    "repeated_word_rate": (0.18, 0.16, 0.14, 0.12, 0.1, 0.08, 0.06),
    "chars_per_word": (60.0, 40.0, 30.0, 25.0, 20.0, 16.0, 14.0, 12.0),
}


def _removed(text: Column, pattern: str) -> Column:
    """How many characters of the text the pattern covers."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def with_counts(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines and n_capitals of the whole text.

    n_dup_lines counts lines with a word that equal an earlier line; n_repeat_words the words inside any window of
    five words that occurs twice or more in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.withColumn("_words", split_words(text)).withColumn(
        "_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    )
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
    )
    counted = counted.withColumn("_windows", F.when(F.size("_words") >= WINDOW, windows))
    by_hash = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.withColumn("_sorted", F.when(repeats, by_hash))
    twice = F.filter(
        "_sorted",
        lambda s, k: (s["h"] == F.get("_sorted", k + 1)["h"]) | ((k > 0) & (s["h"] == F.get("_sorted", k - 1)["h"])),
    )
    places = F.sort_array(F.transform(twice, lambda s: s["i"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, i: F.struct((i + WINDOW).alias("end"), (acc["n"] + i + WINDOW - F.greatest(acc["end"], i)).alias("n")),
    )["n"]
    return counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": _removed(text, "[#*$%&|<>]+").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_capitals": _removed(text, "[A-Z]+").cast("long"),
    }).drop("_words", "_lines", "_windows", "_sorted")


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _rates() -> dict[str, Column]:
    per = lambda n, of: F.col(n) / F.greatest(F.col(of), F.lit(1))
    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "capitals_per_char": per("n_capitals", "word_chars"),
        "repeated_line_rate": per("n_dup_lines", "n_lines"),
        "repeated_word_rate": per("n_repeat_words", "n_words"),
        "chars_per_word": per("word_chars", "n_words"),
    }


def binomial_tail(k: Column, n: Column, p: Column | float) -> Column:
    """P(X <= k) for X of n trials with chance p, exact: terms are summed relative to the last one."""
    p = F.lit(p)
    odds = p / (1 - p)
    start = F.struct((n * F.log1p(-p)).alias("log_term"), F.lit(1.0).alias("relative"))

    def step(acc, i):
        ratio = (n - i + 1) / i * odds
        return F.struct((acc["log_term"] + F.log(ratio)).alias("log_term"), (1 + acc["relative"] / ratio).alias("relative"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(steps, start, step)
    return F.least(F.lit(1.0), F.exp(total["log_term"] + F.log(total["relative"])))


def _steps(junk: tuple, good: tuple, max_loss: float) -> list[np.ndarray]:
    """Ever stricter sets of cutoffs, as the index of each rule's cutoff (-1: not used).

    Both groups are (index of the first cutoff exceeded per rule, number of documents). The next cutoff is the one
    that gains most: share of junk caught less share of good documents lost. It has to gain more than ``max_loss``.
    """
    share = lambda group, cuts: group[1][(group[0] <= cuts).any(axis=1)].sum() / max(1, group[1].sum())
    cuts, worth, steps = np.full(len(RULES), -1), 0.0, []
    while True:
        best = (worth + max_loss, None, None)
        for rule, tried in enumerate(RULES.values()):
            for i in range(cuts[rule] + 1, len(tried)):
                trial = cuts.copy()
                trial[rule] = i
                lost = share(good, trial)
                if lost > max_loss:
                    break
                best = max(best, (share(junk, trial) - lost, rule, i), key=lambda x: x[0])
        worth, rule, last = best
        if rule is None:
            return steps
        while cuts[rule] < last:
            cuts[rule] += 1
            steps.append(cuts.copy())


def certified_cutoffs(known: DataFrame, max_loss: float = 0.01, most_loss: float = 0.05, error_rate: float = 0.05) -> DataFrame:
    """Per stratum with good documents, the certified cutoff of each rule (null: not used).

    ``known`` holds counts of labelled documents that pass the base rule, with their ``stratum`` and whether they are
    ``good``. With probability 1 - ``error_rate``, the rules together reject less than ``loss`` of the good documents
    of every stratum. ``loss`` is ``max_loss``, or more where ``n_tested`` documents can't show that; it is null for
    strata that stay uncertified.
    """
    # Only how many documents exceed the same cutoffs is needed: a table that doesn't grow with the documents.
    first = [sum((rate <= cut).cast("int") for cut in RULES[rule]).alias(rule) for rule, rate in _rates().items()]
    picks = ~F.col("good") | (F.pmod(F.xxhash64("doc_id"), F.lit(PICKING)) == 0)
    alike = known.groupBy(F.when(F.col("good"), F.col("stratum")).alias("stratum"), picks.alias("picks"), *first).count()
    groups: dict[tuple, list] = {}
    for stratum, picking, *levels, n in alike.collect():
        groups.setdefault((stratum, picking), []).append((levels, n))
    table = lambda key: (
        np.array([levels for levels, _ in groups.get(key, [])]).reshape(-1, len(RULES)), np.array([n for _, n in groups.get(key, [])], int)
    )
    strata = sorted({stratum for stratum, _ in groups if stratum is not None})
    error = error_rate / max(1, len(strata))
    tests = []
    for stratum in strata:
        levels, counts = table((stratum, False))
        n = int(counts.sum())
        # What n documents can show if none of them is rejected.
        shown = (1 - error ** (1 / n)) * (1 + 1e-9) if n else 1.0
        loss = max(max_loss, shown) if shown <= most_loss else None
        tests.append({"stratum": stratum, "step": 0, "n_tested": n, "rejected": 0, "loss": loss})
        for step, cuts in enumerate(_steps(table((None, True)), table((stratum, True)), max_loss) if loss else [], 1):
            rejected = int(counts[(levels <= cuts).any(axis=1)].sum())
            if rejected > n * loss:
                break
            used = {f"max_{rule}": tried[i] for (rule, tried), i in zip(RULES.items(), cuts) if i >= 0}
            tests.append({"stratum": stratum, "step": step, "n_tested": n, "rejected": rejected, "loss": loss} | used)
    columns = ["n_tested", "loss", *[f"max_{rule}" for rule in RULES]]
    schema = "stratum string, step int, n_tested long, rejected long, loss double, " + ", ".join(f"{c} double" for c in columns[2:])
    rows = F.from_json(F.lit(json.dumps(tests)), f"array<struct<{schema}>>")
    tested = known.sparkSession.range(1).select(F.inline(rows))
    passed = (F.col("step") == 0) | (binomial_tail(F.col("rejected"), F.col("n_tested"), F.col("loss")) <= error)
    best = tested.where(passed).groupBy("stratum").agg(F.max_by(F.struct(*columns), "step").alias("best"))
    return cut_lineage(best.select("stratum", "best.*"))


def judge(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Adds base_failed and kept to documents with counts and a ``lang``."""
    side = lookup_side(cutoffs.select(F.col("stratum").alias("_stratum"), *[f"max_{rule}" for rule in RULES]))
    judged = counted.join(side, F.coalesce("lang", F.lit("")) == F.col("_stratum"), "left")
    broken = F.lit(False)
    for rule, rate in _rates().items():
        broken = broken | F.coalesce(rate > F.col(f"max_{rule}"), F.lit(False))
    return (
        judged.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~broken)
        .drop("_stratum", *[f"max_{rule}" for rule in RULES])
    )


def learn_cutoffs(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """Certified cutoffs from documents with counts and a table of labels (doc_id, quality; 1 is good)."""
    told = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("_id")).agg((F.max("quality") == 1).alias("good"))
    known = counted.join(told, F.col("doc_id") == F.col("_id")).where(~base_failed())
    return certified_cutoffs(known.withColumn("stratum", F.coalesce("lang", F.lit(""))))


def filter_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the base rule and the certified rules keep, with their own columns."""
    counted = cut_lineage(with_counts(docs.select("doc_id", "lang", "text")).drop("text"))
    rejected = judge(counted, learn_cutoffs(counted, labels)).where("not kept").select(F.col("doc_id").alias("_id"))
    return docs.join(rejected, F.col("doc_id") == F.col("_id"), "left_anti")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    counted = cut_lineage(with_counts(docs).drop("text"))
    judged = judge(counted, learn_cutoffs(counted, spark.read.parquet(f"{folder}/labels.parquet")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
