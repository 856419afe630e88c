"""Joins with very frequent keys give the rows of the plain join, in small parts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from marketlake.operators import joins


def test_frequent_keys_are_spread_and_no_row_is_lost(spark):
    left = [("bulk", "S", i) for i in range(300)] + [("rare", "S", 1), ("none", "S", 2), (None, "S", 3), ("many", "S", 4), ("lonely", "S", 0)]
    left += [("bulk", "S", 7), ("bulk", "S", 7), *[("lonely", "S", i) for i in range(90)]]
    right = [("bulk", "S", f"o{i}") for i in range(200)] + [("rare", "S", "a"), ("rare", "T", "b"), (None, "S", "c")] + [("many", "S", f"m{i}") for i in range(120)]
    chats = spark.createDataFrame(left, "buyer string, shop string, chat int")
    orders = spark.createDataFrame(right, "buyer string, shop string, order string")
    keys = ["buyer", "shop"]
    found = joins.spread_left_join(chats, orders, keys, most_rows=50)
    plain = chats.join(orders, keys, "left")
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, plain.select(found.columns).collect()))
    frequent = joins.frequent_keys(chats, orders, keys, 50)
    assert sorted(r.buyer for r in frequent.collect()) == ["bulk", "many"]
    sizes = joins.parted(orders, frequent, keys, joins.RIGHT, joins.LEFT).groupBy("buyer", joins.LEFT[0], joins.RIGHT[0]).count()
    assert sizes.agg(F.max("count")).first()[0] < 100


def test_without_frequent_keys_the_join_is_the_plain_one(spark):
    left, right = spark.range(5), spark.range(3).withColumn("v", F.lit(1))
    assert sorted(map(tuple, joins.spread_left_join(left, right, ["id"]).collect())) == [(0, 1), (1, 1), (2, 1), (3, None), (4, None)]
    assert joins.spread_left_join(left.limit(0), right, ["id"]).count() == 0
