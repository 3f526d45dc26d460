"""Corrections that arrive late or with gaps, publishing after a failure, and odd texts in patterns and responses."""

import pytest
from pyspark.sql import functions as F

from homestead.functions.parsing import first_zip5, response_failure
from homestead.functions.text import like_ci
from homestead.operators.graph import connected_components


def test_backslash_in_a_pattern_is_itself(spark):
    df = spark.createDataFrame([("a\\b St",), ("ab St",)], "t string")
    assert [r.t for r in df.where(like_ci("t", "A\\b%")).collect()] == ["a\\b St"]


def test_responses_that_are_not_json(spark):
    good = '{"addressList":[{"zip5":"02903"}]}'
    df = spark.createDataFrame([(good,), (good + "<html>",), (good.replace('"', "'"),), ("[]",), (None,)], "r string")
    got = [tuple(r) for r in df.select(first_zip5("r"), response_failure("r")).collect()]
    assert got == [("02903", None), (None, "malformed"), (None, "malformed"), (None, "no_list"), (None, "null_response")]


def test_a_long_chain_is_one_component(spark):
    n = 20_000
    place = lambda c: (F.col(c) * 7919) % n  # 7919 shares no factor with n, so this shuffles the ids
    chain = spark.range(n - 1).select(place("id").alias("src"), ((F.col("id") + 1) * 7919 % n).alias("dst"))
    assert connected_components(chain).agg(F.count("id"), F.max("comp")).first()[:] == (n, 0)
