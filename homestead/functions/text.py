"""Text normalization as native column expressions (no Python UDFs).

The exports arrive upper-cased, padded with tabs or no-break spaces, and with
empty fields as either '' or NULL. These expressions reproduce Python's
``str.strip()`` and ``str.title()``, which the registry text was built with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space Python's str.strip() removes: Unicode White_Space plus the
# information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"
# A word starts after any character that is neither upper, lower nor title case.
_WORD_START = r"(?<=[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """NULL as '', then Unicode white space cut from both ends; inner runs kept."""
    return F.regexp_replace(F.coalesce(col_(c), F.lit("")), _STRIP, "")


def title_case(c: Column | str) -> Column:
    """Python ``str.title``: every run of cased letters gets its first letter upper, the rest lower."""
    pieces = F.split(col_(c), _WORD_START)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def norm_text(c: Column | str) -> Column:
    """Strip, then title-case."""
    return title_case(strip_text(c))


def match_key(c: Column | str) -> Column:
    """Case-insensitive comparison key; accents and inner spacing stay significant."""
    return F.lower(col_(c))


def unescape_quotes(c: Column | str) -> Column:
    """Undo SQL-style doubled apostrophes found in some town lists."""
    return F.replace(col_(c), F.lit("''"), F.lit("'"))


def sql_literal(c: Column | str) -> Column:
    """A SQL text literal: single quotes around, each quote and backslash doubled; NULL bare."""
    doubled = F.replace(F.replace(col_(c), F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
    return F.coalesce(F.concat(F.lit("'"), doubled, F.lit("'")), F.lit("NULL"))


def sql_number(c: Column | str) -> Column:
    """A number as SQL text; NULL bare."""
    return F.coalesce(col_(c).cast("string"), F.lit("NULL"))


def has_word(c: Column | str, word: str) -> Column:
    """Whole-word match ignoring case, bounded by the ends or non-alphanumeric characters."""
    return F.coalesce(col_(c).rlike(rf"(?iU)(^|[^\p{{L}}\p{{N}}]){word}($|[^\p{{L}}\p{{N}}])"), F.lit(False))


def like_ci(c: Column | str, pattern: str) -> Column:
    """SQL LIKE ignoring case (% any run, _ one character, all others themselves); NULL text never matches."""
    return F.coalesce(col_(c).ilike(pattern.replace("\\", "\\\\")), F.lit(False))


def canonical_address(c: Column | str) -> Column:
    """Lower case, commas removed, each white-space run one space, ends stripped."""
    no_commas = F.replace(F.lower(col_(c)), F.lit(","), F.lit(""))
    return F.regexp_replace(F.regexp_replace(no_commas, r"(?U)\s+", " "), r"^ | $", "")
