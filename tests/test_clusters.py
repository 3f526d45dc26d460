"""Clusters and near duplicates against union-find and all-pairs versions in plain Python."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from homestead.operators.ids import with_consecutive_ids
from homestead.schemas import ADDRESS


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def canon(text):
    if text is None:
        return None
    return re.sub(r"\s+", " ", text.lower().replace(",", "")).strip()


def link_groups(uf, groups):
    for members in groups.values():
        if len(members) > 1:
            for m in members[1:]:
                uf.union(members[0], m)


def components(uf):
    comp = defaultdict(list)
    for x in list(uf.parent):
        comp[uf.find(x)].append(x)
    return {x: (min(c), len(c)) for c in comp.values() for x in c if len(c) > 1}


def grams(t):
    return {t[i:i + 3] for i in range(len(t) - 2)}


def test_consecutive_ids(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    out = with_consecutive_ids(df, ["k"], 100, partitions=7).collect()
    assert sorted((r.k, r.id) for r in out) == [(k, 101 + k) for k in range(5000)]
    empty = with_consecutive_ids(df.where("k < 0"), ["k"], 5)
    assert empty.count() == 0


def few_addresses(spark):
    texts = ["12 Long Meadow Rd", "12 Long Meadow Rd.", "14 Short St", "9 Elm Ave", "9  Elm Ave"]
    made = [{"id": i, "city_id": 1, "address_formatted": t, "zip_code": "02860", "suffix": ""} for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(made, ADDRESS)
