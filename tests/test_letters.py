"""Signatures, anagrams, spellable words and prefix codes."""

import heapq
import random
from collections import Counter

from pyspark.sql import functions as F

from plinth.plans.letters import (anagram_classes, anagram_lookup, code_lengths, corpus_coded_size,
                                  letter_signatures, spellable_words, symbol_code_lengths,
                                  symbol_counts, symbol_frequencies)


def words(spark, ws):
    return spark.createDataFrame([(w,) for w in ws], "word string")


def test_signature_lowercases_and_keeps_non_letters(spark):
    got = {r["word"]: (r["signature"], r["length"]) for r in
           letter_signatures(words(spark, ["Robert", "robert", "it's", "Ábc", "Robert"])).collect()}
    assert got["Robert"] == ("beorrt", 6) and got["robert"] == ("beorrt", 6)
    assert got["it's"] == ("'ist", 4) and got["Ábc"] == ("bcá", 3) and len(got) == 4


def test_anagram_classes_and_lookup(spark):
    vocab = words(spark, ["ate", "eat", "tea", "married", "admirer", "parley", "pearly", "player",
                          "replay", "solo"])
    classes = {tuple(r["words"]) for r in anagram_classes(vocab).where(F.col("n") > 1).collect()}
    assert classes == {("ate", "eat", "tea"), ("admirer", "married"), ("parley", "pearly", "player", "replay")}
    probes = spark.createDataFrame([("Tea",), ("xyz",), ("ate",)], "probe string")
    got = sorted(tuple(r) for r in anagram_lookup(probes, vocab).collect())
    assert got == [("Tea", "ate"), ("Tea", "eat"), ("Tea", "tea"), ("ate", "ate"), ("ate", "eat"), ("ate", "tea")]


def _fits(word, phrase):
    pc = Counter(c for c in phrase.lower() if not c.isspace())
    wc = Counter(word.lower())
    return all(pc[c] >= n for c, n in wc.items())


def test_spellable_words_equal_brute_force(spark):
    rnd = random.Random(5)
    alphabet = "aabcdeeilnorstu"
    phrases = ["".join(rnd.choice(alphabet + " ") for _ in range(rnd.randint(3, 14))).strip() or "a"
               for _ in range(40)] + ["Ann Lee", "Ann Lee"]
    vocab = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 6))) for _ in range(300)]
    vocab += ["", "  ", "Zz", "lo ", "nal"]
    got = {tuple(r) for r in spellable_words(spark.createDataFrame([(p,) for p in phrases], "phrase string"),
                                            words(spark, vocab)).collect()}
    want = {(p, w) for p in set(phrases) for w in set(vocab) if w.strip() and _fits(w, p)}
    assert got == want


def _huffman_cost(counts):
    heap = list(counts)
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        cost += a + b
        heapq.heappush(heap, a + b)
    return cost


def test_code_lengths_cases():
    assert code_lengths([("e", 1), ("t", 2), ("x", 4)]) == {"e": 2, "t": 2, "x": 1}
    assert code_lengths([("a", 9)]) == {"a": 0}
    assert code_lengths([]) == {}
    rnd = random.Random(1)
    for _ in range(30):
        counts = [(chr(97 + i), rnd.randint(1, 50)) for i in range(rnd.randint(2, 20))]
        lengths = code_lengths(counts)
        assert sum(n * lengths[s] for s, n in counts) == _huffman_cost([n for _, n in counts])
        assert sum(2.0 ** -l for l in lengths.values()) <= 1.0 + 1e-12


def test_symbols_are_code_points(spark):
    # Made-up text with a character outside the basic plane.
    texts = spark.createDataFrame([("f", "tex\U0001F600t"), ("g", ""), ("g", "xx")], "feed string, text string")
    freq = [tuple(r) for r in symbol_frequencies(texts).collect()]
    assert freq == [("e", 1), ("\U0001F600", 1), ("t", 2), ("x", 3)]
    codes = {r["symbol"]: r["n_bits"] for r in symbol_code_lengths(texts).collect()}
    sizes = {r["feed"]: (r["chars"], r["bits"]) for r in corpus_coded_size(texts).collect()}
    assert set(sizes) == {"f", "g"}
    assert sizes["g"] == (2, 2 * codes["x"])
    total = sum(n * codes[s] for s, n in freq)
    assert sum(b for _, b in sizes.values()) == total
    assert symbol_counts(texts, by=["feed"]).where(F.col("feed") == "g").count() == 1


def test_word_list_file(spark, tmp_dir):
    import os
    from plinth.sources.text import read_word_list
    path = os.path.join(tmp_dir, "words.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("ate\nEat\n\nit's\nate\n")
    sig = {r["word"]: r["signature"] for r in letter_signatures(read_word_list(spark, path)).collect()}
    assert sig == {"ate": "aet", "Eat": "aet", "": "", "it's": "'ist"}


def _python_code(counts):
    """The merge procedure written plainly: a list of (weight, symbols) trees."""
    trees = [(n, [s]) for s, n in sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))]
    depth = {s: 0 for s in counts}
    while len(trees) > 1:
        (w1, s1), (w2, s2) = trees[0], trees[1]
        trees = trees[2:]
        for s in s1 + s2:
            depth[s] += 1
        at = next((i for i, (w, _) in enumerate(trees) if w >= w1 + w2), len(trees))
        trees.insert(at, (w1 + w2, s1 + s2))
    return depth


def test_code_jobs_match_python(spark, sf_mid):
    import os
    import pandas as pd
    from plinth.plans.letters import corpus_coded_size_job, symbol_code_lengths_job
    posts = pd.read_parquet(os.path.join(sf_mid, "posts.parquet"))
    counts, per_feed = Counter(), {}
    for feed, text in zip(posts.feed, posts.text):
        counts.update(text)
        per_feed.setdefault(feed, Counter()).update(text)
    depth = _python_code(counts)
    got = {r["symbol"]: (r["n"], r["n_bits"]) for r in symbol_code_lengths_job(spark, sf_mid).collect()}
    assert got == {s: (n, depth[s]) for s, n in counts.items()}
    sizes = {r["feed"]: (r["chars"], r["bits"]) for r in corpus_coded_size_job(spark, sf_mid).collect()}
    want = {f: (sum(c.values()), sum(n * depth[s] for s, n in c.items())) for f, c in per_feed.items() if c}
    assert sizes == want


def test_signature_lowercases_each_code_point_alone(spark):
    # A word-final capital sigma lower-cases to the plain sigma when taken alone.
    got = letter_signatures(words(spark, ["ΟΔΟΣ"])).first()["signature"]
    assert got == "".join(sorted("οδοσ"))
