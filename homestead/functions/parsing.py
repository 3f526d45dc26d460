"""ZIP codes, numbers and postal-lookup responses parsed with native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestead.functions.text import col_


def split_zip_hyphen(z: Column) -> tuple[Column, Column]:
    """'02903-1234…' → ('02903', '1234…'): text before the first hyphen and up to the next one.

    Anything not starting with five digits, a hyphen and four digits is kept whole
    with an empty extension. The pattern is anchored only at the start.
    """
    hyphen = z.rlike("^[0-9]{5}-[0-9]{4}")
    zip5 = F.when(hyphen, F.split_part(z, F.lit("-"), F.lit(1))).otherwise(z)
    zip4 = F.when(hyphen, F.split_part(z, F.lit("-"), F.lit(2))).otherwise(F.lit(""))
    return zip5, zip4


def split_zip_parcel(z: Column) -> tuple[Column, Column]:
    """As split_zip_hyphen, and nine leading digits also split into first five and last four characters."""
    hyphen = z.rlike("^[0-9]{5}-[0-9]{4}")
    compact = z.rlike("^[0-9]{9}")
    zip5 = (
        F.when(hyphen, F.split_part(z, F.lit("-"), F.lit(1)))
        .when(compact, F.substring(z, 1, 5))
        .otherwise(z)
    )
    zip4 = (
        F.when(hyphen, F.split_part(z, F.lit("-"), F.lit(2)))
        .when(compact, F.right(z, F.lit(4)))
        .otherwise(F.lit(""))
    )
    return zip5, zip4


_WHOLE = r"^[0-9]+(\.0*)?$"


def whole_number(stripped: Column, type_: str) -> tuple[Column, Column]:
    """(value, malformed) for stripped text: '' is NULL; digits with optional '.0…' are the number.

    Any other text, or a number too large for the type, is NULL and malformed.
    """
    digits = F.regexp_extract(stripped, r"^([0-9]+)", 1)
    parsed = F.when(stripped.rlike(_WHOLE), digits.try_cast(type_))
    malformed = (stripped != "") & parsed.isNull()
    return parsed, malformed


# Schema of a stored postal lookup response; other members are ignored.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("addressList", T.ArrayType(T.StructType([T.StructField("zip5", T.StringType())]))),
])


def parse_response(response: Column | str) -> Column:
    """The response as a struct, or NULL when it is NULL or not valid JSON."""
    return F.from_json(col_(response), RESPONSE_SCHEMA, {"mode": "PERMISSIVE"})


def _is_json(r: Column) -> Column:
    """Whether a text is JSON and nothing else; the parser itself ignores what follows the first value."""
    return F.coalesce(F.try_parse_json(r).isNotNull() & r.rlike(r"[}\]]\s*$"), F.lit(False))


def response_failure(response: Column | str) -> Column:
    """Why a response yields no first ZIP: null_response, malformed, no_list, empty_list, null_zip; else NULL.

    The list and its first element are read with ``get_json_object``, so a string
    zip5 is told apart from a number or a null.
    """
    r = col_(response)
    keys = F.json_object_keys(r)
    has_list = F.array_contains(keys, "addressList")
    list_len = F.json_array_length(F.get_json_object(r, "$.addressList"))
    first = F.get_json_object(r, "$.addressList[0]")
    first_zip = first_zip5(r)
    return (
        F.when(r.isNull(), "null_response")
        .when(~_is_json(r), "malformed")
        .when(~F.coalesce(has_list, F.lit(False)), "no_list")
        .when(F.coalesce(list_len, F.lit(0)) == 0, "empty_list")
        .when(first_zip.isNull() | first.isNull(), "null_zip")
    )


def first_zip5(response: Column | str) -> Column:
    """zip5 of the first addressList element when it is a JSON string; NULL otherwise.

    ``get_json_object`` returns a number or object as text too, so the raw
    member is also checked to begin with a quote.
    """
    r = col_(response)
    first = F.get_json_object(r, "$.addressList[0]")
    valid = _is_json(r)
    zip5 = F.get_json_object(first, "$.zip5")
    is_string = F.regexp_like(first, F.lit(r'"zip5"\s*:\s*"'))
    return F.when(valid & F.coalesce(is_string, F.lit(False)), zip5)


def candidate_count(response: Column | str) -> Column:
    """Number of addressList elements; 0 when absent, not a list or unparsable."""
    r = col_(response)
    valid = _is_json(r)
    n = F.json_array_length(F.get_json_object(r, "$.addressList"))
    return F.when(valid, F.coalesce(n, F.lit(0))).otherwise(F.lit(0)).cast("long")


def string_zips(response: Column | str) -> Column:
    """Every string zip5 of every addressList element (nulls and non-strings skipped)."""
    r = col_(response)
    elements = F.from_json(
        F.get_json_object(r, "$.addressList"), T.ArrayType(T.StringType()), {"mode": "PERMISSIVE"}
    )
    valid = _is_json(r)
    zips = F.transform(
        elements,
        lambda e: F.when(F.regexp_like(e, F.lit(r'"zip5"\s*:\s*"')), F.get_json_object(e, "$.zip5")),
    )
    return F.when(valid, F.filter(F.coalesce(zips, F.array().cast("array<string>")), lambda z: z.isNotNull()))
