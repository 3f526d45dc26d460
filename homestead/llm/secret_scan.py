"""Secrets in texts: known formats, and tokens that pass for random.

Passwords given a value, access keys and long hexadecimal strings are found by
their format. Any other long token with a digit and a letter is tested for
randomness: its encoding is inferred from its characters; then the use of the
alphabet (chi-squared), the runs above and below its middle and the correlation
of neighbours are compared with what uniformly random characters would give.

The tests try to show that a token is *not* random, and such tokens are
dismissed. Longer tokens make for sharper tests, so tokens are judged per
encoding and length class, with false discoveries controlled in each: at most
``dismissal_error`` of the dismissed tokens are expected to be random ones. What
isn't dismissed is reported as a span of kind ``random``.

Positions count characters (code points); ends are exclusive. Null texts count
as empty; texts without secrets have no spans. Repeated documents are searched each by
itself, and other columns of the documents don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from homestead.llm.words import lookup_side
from homestead.session import cut_lineage

_NAMES = r"(password|passwd|secret|token|api_?key)"
ASSIGN = rf"(?i){_NAMES}[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ASSIGN_HINT = rf"(?i){_NAMES}[\"']?\x20*[:=]"
#: A run of capitals and digits that is too short as a whole holds no later start that is long enough.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"

KINDS = ("assign", "access", "hex", "random")

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Encodings by the characters that a token uses, narrowest first, and their alphabets in order of value.
ENCODINGS = (
    ("hex", "^[0-9a-f]+$", "0123456789abcdef"),
    ("upper_hex", "^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", "^[A-Z2-7]+$", _LETTERS.upper() + "234567"),
    ("base36", "^[0-9a-z]+$", "0123456789" + _LETTERS),
    ("base62", "^[0-9A-Za-z]+$", "0123456789" + _LETTERS.upper() + _LETTERS),
    ("base64url", "^[0-9A-Za-z_-]+$", _LETTERS.upper() + _LETTERS + "0123456789-_"),
    ("base64", "", _LETTERS.upper() + _LETTERS + "0123456789+/_-"),
)
P_BINS_PER_DECADE = 10
#: Appending copies an array, so the matches of a text are placed in blocks of this size.
BLOCK = 256
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _spans(text: Column, pattern: str, kind: str, hint: str | None = None, value_group: int = 0) -> Column:
    """Matches of the pattern in order, as structs (start, kind order, end, value)."""
    pieces = F.filter(F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"),
    ), lambda piece: piece["match"].isNotNull())
    empty = F.array().cast(SPANS)

    def step(acc, piece):
        start = acc["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))

    def next_block(acc, pieces):
        placed = F.aggregate(pieces, F.struct(acc["at"].alias("at"), empty.alias("spans")), step)
        return F.struct(placed["at"].alias("at"), F.array_append(acc["blocks"], placed["spans"]).alias("blocks"))

    blocks = F.transform(F.array(pieces), lambda all_pieces: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_pieces), F.lit(1)), F.lit(BLOCK)), lambda first: F.slice(all_pieces, first, BLOCK)))[0]
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    found = F.flatten(F.aggregate(blocks, start, next_block)["blocks"])
    return F.when(text.rlike(hint or pattern), found).otherwise(empty)


def known_formats(text: Column) -> dict[str, Column]:
    """Spans of each known format in a text that isn't null."""
    assigned = _spans(text, ASSIGN, "assign", ASSIGN_HINT, value_group=2)
    return {
        "assign": F.filter(assigned, lambda s: F.length(s["value"]) >= 8),
        "access": _spans(text, ACCESS, "access"),
        "hex": _spans(text, HEX, "hex"),
    }


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal, by the rational approximation 26.2.17 of Abramowitz and Stegun."""
    size = F.abs(z)
    t = 1 / (1 + 0.2316419 * size)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-size * size / 2) * 0.3989422804014327 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def with_randomness(tokens: DataFrame) -> DataFrame:
    """Adds the encoding of each ``value`` and ``p``, the chance that random characters look as structured as it."""
    encoding, alphabet = F.lit(None), F.lit(None)
    for name, pattern, letters in reversed(ENCODINGS):
        encoding = F.when(F.col("value").rlike(pattern), name).otherwise(encoding)
        alphabet = F.when(F.col("value").rlike(pattern), letters).otherwise(alphabet)
    coded = tokens.withColumn("encoding", encoding).withColumn("_alphabet", alphabet).withColumn(
        "_codes", F.transform(F.split("value", ""), lambda c: F.instr(F.col("_alphabet"), c).cast("double"))
    ).withColumn("_codes", F.filter("_codes", lambda c: c > 0))
    n, k = F.size("_codes").cast("double"), F.length("_alphabet").cast("double")
    total = lambda codes, f: F.aggregate(codes, F.lit(0.0), lambda acc, c: acc + f(c))

    # Sum of squared counts = pairs of equal neighbours once sorted, so one pass is enough.
    runs_of_equal = F.aggregate(
        F.sort_array("_codes"),
        F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("squares")),
        lambda acc, c: F.struct(
            c.alias("last"), F.when(c == acc["last"], acc["run"] + 1).otherwise(1.0).alias("run"),
            (acc["squares"] + F.when(c == acc["last"], 2 * acc["run"] + 1).otherwise(1.0)).alias("squares"),
        ),
    )
    chi2 = runs_of_equal["squares"] * k / n - n
    freedom = k - 1
    cube = 2 / (9 * freedom)
    uniform_p = _upper_tail((F.pow(F.greatest(chi2, F.lit(0.0)) / freedom, 1 / 3) - (1 - cube)) / F.sqrt(cube))

    mean = total("_codes", lambda c: c) / n
    moments = F.aggregate(
        "_codes",
        F.struct(F.lit(None).cast("double").alias("last"), *[F.lit(0.0).alias(x) for x in ("runs", "high", "lag", "square")]),
        lambda acc, c: F.struct(
            c.alias("last"),
            (acc["runs"] + F.when(acc["last"].isNull() | ((c > F.col("_half")) != (acc["last"] > F.col("_half"))), 1.0)
             .otherwise(0.0)).alias("runs"),
            (acc["high"] + F.when(c > F.col("_half"), 1.0).otherwise(0.0)).alias("high"),
            (acc["lag"] + F.coalesce((c - F.col("_mean")) * (acc["last"] - F.col("_mean")), F.lit(0.0))).alias("lag"),
            (acc["square"] + (c - F.col("_mean")) * (c - F.col("_mean"))).alias("square"),
        ),
    )
    coded = coded.withColumn("_uniform_p", uniform_p).withColumn("_half", k / 2).withColumn("_mean", mean)
    coded = coded.withColumn("_m", moments)
    high, low = F.col("_m.high"), n - F.col("_m.high")
    expected = 2 * high * low / n + 1
    spread = F.sqrt((expected - 1) * (expected - 2) / (n - 1))
    runs_p = F.when(spread > 0, 2 * _upper_tail(F.abs(F.col("_m.runs") - expected) / spread)).otherwise(0.0)
    serial_p = F.when(
        F.col("_m.square") > 0, 2 * _upper_tail(F.abs(F.col("_m.lag") / F.col("_m.square")) * F.sqrt(n))
    ).otherwise(0.0)
    p = F.least(F.lit(1.0), 3 * F.least("_uniform_p", runs_p, serial_p))
    return coded.withColumn("p", p).drop("_alphabet", "_codes", "_uniform_p", "_half", "_mean", "_m")


def dismissal_limits(tested: DataFrame, dismissal_error: float = 0.05) -> DataFrame:
    """Per encoding and length class, the p up to which tokens are dismissed (Benjamini-Hochberg on a fixed grid)."""
    bins = F.floor(-F.log10(F.greatest("p", F.lit(1e-30))) * P_BINS_PER_DECADE)
    counts = tested.groupBy("encoding", "length_class", bins.alias("_bin")).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("encoding", "length_class")
    smaller = group.orderBy(F.col("_bin").desc())
    limit = F.pow(F.lit(10.0), -F.col("_bin") / P_BINS_PER_DECADE)
    return (
        counts.withColumn("_all", F.sum("_n").over(group)).withColumn("_upto", F.sum("_n").over(smaller))
        .where(F.col("_all") * limit <= F.lit(dismissal_error) * F.col("_upto"))
        .groupBy(F.col("encoding").alias("_e"), F.col("length_class").alias("_l")).agg(F.max(limit).alias("_limit"))
    )


def find_secrets(docs: DataFrame, dismissal_error: float = 0.05) -> DataFrame:
    """Per document: the spans of each known format and of random tokens, as arrays of (start, kind, end, value)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = cut_lineage(docs.select(
        "doc_id", F.monotonically_increasing_id().alias("_row"),
        *[c.alias(k) for k, c in known_formats(text).items()], _spans(text, TOKEN, "random").alias("_tokens")))
    # A token is a whole run of its characters, so it holds every key and hexadecimal string that it overlaps.
    apart = lambda t: ~t["value"].rlike(f"{ACCESS}|{HEX}") & ~F.exists(
        "assign", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    tokens = found.select("_row", F.explode(F.filter("_tokens", apart)).alias("span")).withColumn("value", F.col("span.value"))
    tested = cut_lineage(
        with_randomness(tokens).withColumn("length_class", F.floor(2 * F.log2(F.length("value")))).drop("value")
    )
    limits = lookup_side(dismissal_limits(tested, dismissal_error))
    random = (
        tested.join(limits, (F.col("encoding") == F.col("_e")) & (F.col("length_class") == F.col("_l")), "left")
        .where(F.col("_limit").isNull() | (F.col("p") > F.col("_limit")))
        .groupBy("_row").agg(F.sort_array(F.collect_list("span")).alias("random"))
    )
    return found.drop("_tokens").join(random, "_row", "left").drop("_row").withColumn(
        "random", F.coalesce("random", F.array().cast(SPANS))
    )


def _listed(*spans: str) -> Column:
    """Spans as ``kind:start:end`` by start, then kind, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    ordered = F.sort_array(F.flatten(F.array(*spans)))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by format, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(_listed(*KINDS[:3]), 256).alias("base_sha256"), _listed(*KINDS).alias("spans"),
    )
