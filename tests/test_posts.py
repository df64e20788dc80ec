"""Post feeds: reading, per-feed dedup, merging, rankings and export."""

import json
import os
import random

from pyspark.sql import Window, functions as F

from plinth.operators.ranking import global_rank

POSTS = "feed string, seq long, user string, text string, retweets double"


def test_global_rank_matches_row_number(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice([0, 0, 0, 1, 2, 5]), f"t{i:04d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "retweets int, text string").repartition(13)
    order = [F.desc("retweets"), F.asc("text")]
    got = {r["text"]: r["rank"] for r in global_rank(df, order, num_partitions=6).collect()}
    want = {r["text"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_global_rank_of_empty_table(spark):
    df = spark.createDataFrame([], "retweets int, text string")
    assert global_rank(df, [F.desc("retweets"), F.asc("text")]).count() == 0
