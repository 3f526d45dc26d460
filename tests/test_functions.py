"""Column expressions against Python's own string methods and fixed cases."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homestead.functions.parsing import (
    candidate_count, first_zip5, response_failure, split_zip_hyphen, split_zip_parcel, string_zips, whole_number,
)
from homestead.functions.text import canonical_address, has_word, norm_text, sql_literal, strip_text, title_case, unescape_quotes

SAMPLES = [
    "12 7TH ST", "PO BOX 5", "ACME LLC", "bois d'arc", "SWAN'S ISLAND", "McCoy", "Santo Tomás",
    "o'dell", "west-quay", "\tPADDED ", "  two  spaces  ", "", "ÉCOLE ÉLÉMENTAIRE", "x1y2z", "ǅemal",
]


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_title_and_strip_match_python(spark):
    assert _one(spark, title_case, SAMPLES) == [s.title() for s in SAMPLES]
    assert _one(spark, strip_text, SAMPLES) == [s.strip() for s in SAMPLES]
    assert _one(spark, norm_text, SAMPLES + [None]) == [s.strip().title() for s in SAMPLES] + [""]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aAzZ019 '-.,\t éÉß_")), max_size=12), min_size=1, max_size=20))
def test_title_and_strip_properties(spark, values):
    assert _one(spark, title_case, values) == [v.title() for v in values]
    assert _one(spark, strip_text, values) == [v.strip() for v in values]


def test_zip_splitting(spark):
    cases = ["02903-1234", "02903-12345", "029031234", "0290312345", "2903", "02903-12", "", "02903"]
    df = spark.createDataFrame([(c,) for c in cases], "z string")
    owner = df.select(*split_zip_hyphen(F.col("z"))).collect()
    parcel = df.select(*split_zip_parcel(F.col("z"))).collect()
    assert [tuple(r) for r in owner] == [
        ("02903", "1234"), ("02903", "12345"), ("029031234", ""), ("0290312345", ""), ("2903", ""),
        ("02903-12", ""), ("", ""), ("02903", ""),
    ]
    assert [tuple(r) for r in parcel] == [
        ("02903", "1234"), ("02903", "12345"), ("02903", "1234"), ("02903", "2345"), ("2903", ""),
        ("02903-12", ""), ("", ""), ("02903", ""),
    ]


def test_whole_numbers(spark):
    cases = ["", "7", "07", "1925.0", "1925.", "n/a", "-3", "1.5", "99999999999"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    value, bad = whole_number(F.col("s"), "int")
    got = [tuple(r) for r in df.select(value, bad).collect()]
    assert got == [(None, False), (7, False), (7, False), (1925, False), (1925, False), (None, True),
                   (None, True), (None, True), (None, True)]


# Stored responses made up for the test, including broken ones.
RESPONSES = [
    ('{"resultStatus":"SUCCESS","addressList":[{"zip5":"02909"},{"zip5":"02903"},{"zip5":"02909"}]}', "02909", 3, None, ["02909", "02903", "02909"]),
    ('{"resultStatus":"ADDRESS NOT FOUND","addressList":[]}', None, 0, "empty_list", []),
    ('{"resultStatus":"SUCCESS"}', None, 0, "no_list", []),
    ('{"addressList":[{"zip5":null},{"zip5":"02903"}]}', None, 2, "null_zip", ["02903"]),
    ('{"addressList":[{"zip4":"1234"}]}', None, 1, "null_zip", []),
    ('{"addressList":[{"zip5":2903}]}', None, 1, "null_zip", []),
    ('{"addressList":[{"zip5":"0290', None, 0, "malformed", None),
    ("<html><body>Service Unavailable</body></html>", None, 0, "malformed", None),
    (None, None, 0, "null_response", None),
]


def test_response_parsing(spark):
    df = spark.createDataFrame([(r[0],) for r in RESPONSES], "r string")
    got = df.select(first_zip5("r"), candidate_count("r"), response_failure("r"), string_zips("r")).collect()
    assert [tuple(g) for g in got] == [(r[1], r[2], r[3], r[4]) for r in RESPONSES]


def test_small_text_helpers(spark):
    assert _one(spark, unescape_quotes, ["Bois d''Arc", "X''s Landing"]) == ["Bois d'Arc", "X's Landing"]
    assert _one(spark, sql_literal, ["O'Dell", "a\\b", None]) == ["'O''Dell'", "'a\\\\b'", "NULL"]
    assert _one(spark, lambda c: has_word(c, "LLC"), ["Acme Llc", "5 Llc Way", "Llcville Rd", "ACME-LLC", None]) == [
        True, True, False, True, False]
    assert _one(spark, canonical_address, ["  5 Elm St,  Unit 2 ", "5 ELM ST UNIT 2"]) == ["5 elm st unit 2"] * 2
