"""Relational operators on small tables built here."""

import pytest
from pyspark.sql import functions as F

from plinth.operators.relational import (cogroup_values, dominant_value, group_quantifiers,
                                         group_values, keyed_union, match_and_append, missing_keys,
                                         present_keys, rounded_means, set_difference, set_image,
                                         set_intersect, set_union, union_all)

PEOPLE = "id long, name string, age int, team string, seniority string"


# The roster rows below are made up for the tests.
@pytest.fixture
def left(spark):
    return spark.createDataFrame([(1, "Ann", 20, "APP", "new"), (2, "Bo", 150, "WEB", "old"),
                                  (3, "Cy", 200, "WEB", None), (4, "Di", 3, "APP", "old"),
                                  (5, "Ed", None, "OPS", "new")], PEOPLE)


@pytest.fixture
def right(spark):
    return spark.createDataFrame([(1, "Ann", 21, "APP", "old"), (2, "Bo", 151, "DATA", "old"),
                                  (2, "Bo", 152, "DATA", "new"), (9, "Zed", 40, "SDK", "new")], PEOPLE)


def test_match_and_append_is_not_an_upsert(left, right):
    out = match_and_append(left, right, ["id", "name"])
    ages = sorted(r["age"] for r in out.collect())
    assert ages == sorted([20, 150, 150, 21, 151, 152, 40])
    empty = left.limit(0)
    assert match_and_append(empty, right, ["id", "name"]).count() == right.count()


def test_cogroup_empty_sides(left, right):
    rows = {r["id"]: (list(r["l"]), list(r["r"])) for r in
            cogroup_values(left, right, "id", "name", "name", "l", "r").collect()}
    assert rows[2] == (["Bo"], ["Bo", "Bo"]) and rows[9] == ([], ["Zed"]) and rows[4] == (["Di"], [])


def test_semi_anti_and_sets(spark, left, right):
    assert sorted(r["id"] for r in missing_keys(left, right, "id").collect()) == [3, 4, 5]
    assert sorted(r["id"] for r in present_keys(right, left, "id").collect()) == [1, 2, 2]
    a, b = left.select("id"), right.select("id")
    assert sorted(r[0] for r in set_union(a, b).collect()) == [1, 2, 3, 4, 5, 9]
    assert sorted(r[0] for r in set_intersect(a, b).collect()) == [1, 2]
    assert sorted(r[0] for r in set_difference(a, b).collect()) == [3, 4, 5]
    assert union_all(a, b, a).count() == 14


def test_set_quantifiers_and_image(spark):
    s = spark.createDataFrame([(1,), (2,), (3,)], "value int")
    q = group_quantifiers(s.withColumn("g", F.lit(1)), "g", F.col("value") < 4, F.col("value") == 2).first()
    assert q["all"] and q["any"]
    q2 = group_quantifiers(s.withColumn("g", F.lit(1)), "g", F.col("value") < 2, F.col("value") == 4).first()
    assert not q2["all"] and not q2["any"]
    squares = sorted(r[0] for r in set_image(s, F.col("value") * F.col("value")).collect())
    assert squares == [1, 4, 9]
    collapsed = set_image(s, F.col("value") % 2)
    assert collapsed.count() == 2


def test_all_null_group_quantifiers(spark):
    df = spark.createDataFrame([("T", None), ("T", None)], "team string, age int")
    r = group_quantifiers(df, "team", F.col("age") > 0, F.col("age") > 0).first()
    assert r["all"] is True and r["any"] is False


def test_group_values_keeps_repeats(spark):
    pairs = spark.createDataFrame([(1, "z"), (1, "a"), (2, "b"), (3, "c"), (1, "a")], "k int, v string")
    got = {r["k"]: list(r["v"]) for r in group_values(pairs, "k", "v").collect()}
    assert got == {1: ["a", "a", "z"], 2: ["b"], 3: ["c"]}


def test_rounded_means_half_away_and_nulls_first(spark, left):
    out = [tuple(r) for r in rounded_means(left, ["team", "seniority"], ["age"]).collect()]
    assert out[0][0] == "APP" and ("WEB", None, 200.0) in out and ("OPS", "new", None) in out
    halves = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    assert rounded_means(halves, ["k"], ["v"]).first()["v"] == 2.0


def test_dominant_value_ties_lowest(spark):
    df = spark.createDataFrame([("g", 3), ("g", 1), ("g", 3), ("g", 1), ("g", 2)], "k string, v int")
    r = dominant_value(df, "k", "v").first()
    assert (r["v"], r["percent"], r["size"]) == (1, 40.0, 5)


def test_keyed_union_later_table_wins(spark):
    a = spark.createDataFrame([("t", "x", 1, 0), ("t", "x", 2, 1)], "text string, user string, n int, seq int")
    b = spark.createDataFrame([("t", "y", 3, 0), ("t", "y", 4, 1), ("u", "y", 5, 0)], "text string, user string, n int, seq int")
    out = {r["text"]: (r["user"], r["n"]) for r in keyed_union([a, b], "text", order="seq").collect()}
    assert out == {"t": ("y", 3), "u": ("y", 5)}
