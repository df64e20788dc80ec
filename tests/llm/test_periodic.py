"""Runs found on the grammar against trying every period at every word."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from plinth.llm.periodic import longest_repeat, periodic_runs

DOCS = "doc_id long, text string"


def runs_by_trial(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((i, len(run), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    """Repeated stretches of all periods between random words, and copies of whole texts."""
    rnd = random.Random(7)
    texts = [None, "", " \t", "a", "a a a a a", "a a a a a a", "b " * 1000, "a b a b a b a b", "a\x0bb\na\rb a b\ta\fb c"]
    for _ in range(400):
        words, kinds = [], rnd.choice([1, 2, 3, 50])
        while len(words) < rnd.choice([10, 60, 150]):
            part = [rnd.choice("aé") + str(rnd.randrange(kinds)) for _ in range(rnd.randint(1, 12))]
            words += part * rnd.choice([1, 1, 3, 4, 6]) + part[:rnd.randint(0, len(part))]
        texts += [" ".join(words)] * rnd.choice([1, 1, 3])
    return texts


def test_runs_match_trial_of_all_periods(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).select("doc_id", periodic_runs(F.col("text")).alias("x"))
    some = 0
    for row in docs.withColumn("top", longest_repeat(F.col("x.runs"))).collect():
        words = (texts[row.doc_id] or "").split()
        expected = runs_by_trial(words)
        some += len(expected)
        assert [tuple(r) for r in row.x.runs] == expected, texts[row.doc_id]
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.x.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.x.n_words == len(words)
        assert (row.top and tuple(row.top)) == min(expected, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    assert some > 500


def test_empty_table(spark):
    assert spark.createDataFrame([], DOCS).select(periodic_runs(F.col("text"))).count() == 0
