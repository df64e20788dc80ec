"""Mix the sources of a corpus to target weights by weighted fair queueing.

Every source offers its documents in a shuffled order, again and again up to a
limit.  A document's virtual finish time is the number of words its source has
offered by its end, divided by the source's target.  Sources progress evenly in
virtual time, and the total budget is used up at time 1: later offers are cut.
Sorting by the finish time gives the order of the mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.repeats import drop_repeats
from plinth.session import checkpoint_root
from plinth.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
# Running totals are taken within blocks of about so many documents of a source.
BLOCK_ROWS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = MAX_PASSES) -> DataFrame:
    """Words to take from every source; ``sizes`` has source and source_size, one row each.

    Sources in code-point order (null last) get the ``weights`` in turn and share
    the total size.  A target stops at ``passes`` times its source's size, and the
    excess goes to the others by weight.  Returns source, source_size and target.
    """
    everywhere = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everywhere.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size").cast("double") * passes)
               .withColumn("full_at", F.col("most") / F.col("weight")))
    by_level = everywhere.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    # The common level: what each unit of weight gets once all smaller sources are full.
    level = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    # The first source that the level doesn't fill sets it; equal sources have places of their own.
    return (weighed.withColumn("level", level).withColumn("place", F.row_number().over(by_level))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(everywhere)["level"])
            .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target")))


def fair_queue(docs: DataFrame, ident: str = "doc_id", text: str = "text", source: str = "source",
               weights: Sequence[float] = WEIGHTS, passes: int = MAX_PASSES, seed: int = 42) -> DataFrame:
    """The place of every row of ``docs`` in the mix.

    Returns id, text_key, source, size, source_size, target, taken (words the mix takes
    in all passes) and offers: per pass with any word taken, a struct of pass,
    finish (virtual finish time) and words.  The document at a source's end of
    budget is taken in part, so each source meets its target to the word.  Null
    and wordless texts have size 0 and are never offered; null is a source of its
    own.  Repeated rows are separate documents.  Reruns give the same mix.
    """
    checkpoint_root(docs.sparkSession)
    rows = (docs.select(F.col(ident).alias("id"), F.xxhash64(text).alias("text_key"), F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
            .withColumn("turn", F.xxhash64(F.lit(seed), "id", "text_key"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    blocks = max(1, rows.count() // BLOCK_ROWS)
    rows = rows.withColumn("block", F.pmod("turn", F.lit(blocks)))
    totals = rows.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, passes)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = (totals.withColumn("offset", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .select(F.col("source").alias("_source"), F.col("block").alias("_block"), "offset", "source_size", "target"))
    within = Window.partitionBy("source", "block").orderBy("turn", "row")
    running = rows.withColumn("end", F.sum("size").over(within))
    queued = (running.join(placed, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
              .withColumn("start", F.col("offset") + F.col("end") - F.col("size")))
    offer = F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), lambda k: F.struct(
        (k + 1).alias("pass"),
        ((k * F.col("source_size") + F.col("start") + F.col("size")) / F.col("target")).alias("finish"),
        F.least("size", F.round("target").cast("long") - k * F.col("source_size") - F.col("start")).alias("words")))
    return (queued.withColumn("offers", F.when((F.col("size") > 0) & (F.col("target") > 0), F.filter(offer, lambda x: x["words"] > 0)))
            .select("id", "text_key", "source", "size", "source_size", "target",
                    F.coalesce(F.aggregate("offers", F.lit(0).cast("long"), lambda n, x: n + x["words"]), F.lit(0)).alias("taken"),
                    "offers"))


def mixed_corpus(docs: DataFrame, ident: str = "doc_id", text: str = "text", source: str = "source",
                 weights: Sequence[float] = WEIGHTS, passes: int = MAX_PASSES, seed: int = 42) -> DataFrame:
    """The mix itself, range-sorted by virtual finish time.

    Each document comes once per pass that takes words of it, with its columns
    and mix_pass, mix_finish and mix_words (how many of its words to use: all but
    for the last document of each source).
    """
    queue = (fair_queue(docs, ident, text, source, weights, passes, seed).filter("taken > 0")
             .groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_text")).agg(F.flatten(F.collect_list("offers")).alias("_offers")))
    # Identical repeated rows share their offers: one row of each stands for all.
    own = drop_repeats(docs, ident, text).withColumn("_copy", F.xxhash64(text))
    joined = own.join(queue, F.col(ident).eqNullSafe(F.col("_id")) & (F.col("_copy") == F.col("_text")))
    return (joined.withColumn("_offer", F.explode("_offers"))
            .select(*docs.columns, F.col("_offer.pass").alias("mix_pass"),
                    F.col("_offer.finish").alias("mix_finish"), F.col("_offer.words").alias("mix_words"))
            .orderBy("mix_finish", ident))


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words the standard mix takes of every document."""
    return fair_queue(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
