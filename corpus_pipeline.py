"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Every stage takes the documents that its predecessor kept, is written to the shared
checkpoint folder and read again, so a lost executor costs at most one stage.

    spark-submit corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.decontaminate import remove_contaminated
from plinth.llm.mixing import mixed_corpus
from plinth.llm.ngram_join import drop_near_duplicates
from plinth.llm.quality import drop_low_quality
from plinth.llm.toxicity import drop_toxic, held_out, learn_toxicity
from plinth.session import scratch_path
from plinth.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the clause grammar does not find toxic."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return drop_toxic(docs, *learn_toxicity(docs, labels))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that keep most of their text under the line rules, without the lines that fail."""
    return drop_low_quality(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the order of the mix, as often as it takes them."""
    return mixed_corpus(docs)


STAGES = [
    ("toxicity", toxicity),
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing sources to target weights", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the mix."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
