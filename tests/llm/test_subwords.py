"""Numpy byte-pair merges against the tokenizers library, on texts of all scripts."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plinth.llm.subwords import decoded_text, read_definition, token_ids, tokens_job


def made_up_texts():
    """Odd white space, special tokens, long words and random characters of many scripts."""
    rnd = random.Random(3)
    texts = [None, "", " \t\n", "Hello  world's É ΑΣ ΑΣ. İx 12a", "a<|endoftext|>b <|startoftext|>", "<|end<|endoftext|>",
             "a\x1cb\x00 \x85c\xa0\xa0d", " ́x", "a" * 31 + " " + "ab" * 3000, "é" * 50 + " x", "don't DON'T 'S"]
    points = [*range(1, 0x3100), *range(0x1F300, 0x1F700), *map(ord, "aeiou 's're\n\t" * 300)]
    return texts + ["".join(map(chr, rnd.choices(points, k=rnd.randint(1, 300)))) for _ in range(400)]


def test_tokens_and_texts_match_the_library(spark):
    definition = read_definition()
    library = Tokenizer.from_str(definition)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = docs.withColumn("ids", token_ids(F.col("text"), definition)).withColumn("back", decoded_text(F.col("ids"), definition))
    for row in coded.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, repr(row.text)
        assert row.back == library.decode(ids, skip_special_tokens=False)


def test_job_and_empty_table(spark, sf_small, tmp_dir):
    rows = {r.doc_id: r for r in tokens_job(spark, sf_small).collect()}
    library = Tokenizer.from_str(read_definition())
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert rows[row.doc_id].n_tokens == len(ids)
        assert rows[row.doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[row.doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    docs.limit(0).write.parquet(f"{tmp_dir}/documents.parquet")
    assert tokens_job(spark, tmp_dir).count() == 0
