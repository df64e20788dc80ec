"""The corpus pipeline on documents of which each stage has to reject one."""

import random

from corpus_pipeline import run


def test_stages_reject_what_they_should(spark, tmp_path):
    rnd = random.Random(4)
    words = [a + b + c for a in "bdfgklm" for b in ("ai", "ou", "i") for c in ("n", "r", "st")]

    def prose(n=60):
        return " ".join(rnd.choices(words, k=n)) + "."

    passage, story = prose(30), prose(120)
    texts = {
        1: prose(), 2: story, 3: story.replace(story.split()[50], "changed", 1), 4: prose() + " " + passage + " " + prose(),
        5: "too short", 6: "Home | News | Shop | Help\n" + prose(), 7: prose(),
        8: prose() + " You are an idiot. You are worthless scum.",  # made up for the test
        9: None}
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 5, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mix} <= {1, 2, 6, 7} and len({r.doc_id for r in mix}) >= 3
    cleaned = texts[6].split("\n")[1]
    assert all(r.text == (cleaned if r.doc_id == 6 else texts[r.doc_id]) and r.n_chars == len(r.text) for r in mix)
