"""Near duplicates and benchmark windows against plain comparisons of all texts."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from plinth.llm.decontaminate import contamination, remove_contaminated
from plinth.llm.graph import connected_components, merge_components
from plinth.llm.mixing import fair_queue, mixed_corpus
from plinth.llm.ngram_join import EARLIER_FAMILIES, _pairs_across, _sets, drop_near_duplicates, near_duplicate_groups

DOCS = "doc_id long, text string, node long, size string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def made_up_texts():
    """Copies with few and many changes, short, empty and null texts, and one shared passage."""
    rnd = random.Random(5)
    words = [a + b for a in "bdfgklm" for b in ("ai", "ou", "é", "i", "um")]
    shared = " ".join(rnd.choices(words, k=30))
    texts = [None, "", " \t\n", "one two", "One  two", "one two three", "x y z"]
    for _ in range(12):
        base = rnd.choices(words, k=rnd.randint(5, 80))
        for changes in (0, 0, 1, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[rnd.randrange(len(copy))] = rnd.choice(words).upper()
            texts.append(" ".join(copy) + (" " + shared if rnd.random() < 0.3 else ""))
    rnd.shuffle(texts)
    return texts


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_components_match_all_pairs(spark):
    texts = made_up_texts()
    sets = [shingles(t) for t in texts]
    lead = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    lead[a] = lead[b] = min(lead[a], lead[b])
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), lead[i]) for i, s in enumerate(sets)}
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(i for i, x in enumerate(lead) if i == x)


def test_rows_without_id_and_repeated_rows(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text, 1, "x"), (3, text, 1, "x"), (3, text, 1, "x"), (2, text, 1, "y"), (None, None, 1, "z")], DOCS)
    groups = near_duplicate_groups(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in groups) == [
        ("2", 4, 2), ("3", 4, 2), ("3", 4, 2), ("None", 0, None), ("None", 4, 2)]
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(docs).collect()) == ["2", "None"]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_copy_without_id(spark):
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, " ".join(words)), (None, " ".join([*words[1:], "x"])), (2, " ".join([*words[2:], "x", "y"]))], "doc_id long, text string")
    assert [r.component_id for r in near_duplicate_groups(docs).collect()] == [1, 1, 1]


def test_memory_for_shingles_does_not_follow_the_batch():
    column = pa.array([" ".join(f"w{i * k % 9973}" for k in range(20000)) for i in range(1, 41)])
    tracemalloc.start()
    sizes = [len(grams) for grams in _sets(column, 5)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sizes) == 40 and peak < 32 << 20


def test_pair_comes_once_for_all_families_that_it_shares(spark):
    members = {f: (1, 2, 3) if f % 2 else (1, 2) for f in range(EARLIER_FAMILIES)} | {-1: (3, 4), -2: (4, 5)}
    rows = [(f, n, n, n, 100, [7] * 32) for f, nodes in members.items() for n in nodes]
    texts = spark.createDataFrame(rows, "family long, node long, component long, id long, size long, sketch array<long>")
    pairs = _pairs_across(texts, ["family"], 80).select("a", "b").collect()
    assert sorted(map(tuple, pairs)) == [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5)]


def test_repeated_rows_are_kept_and_mixed_once(spark):
    rows = [(1, "a b c d e f g h", "x"), (2, "i j k l m n", "x"), (3, None, "y"), (None, "o p q r s t", "y")]
    docs = spark.createDataFrame(rows * 3, "doc_id long, text string, source string")
    assert sorted(map(str, drop_near_duplicates(docs).collect())) == sorted(map(str, spark.createDataFrame(rows, docs.schema).collect()))
    mix = mixed_corpus(docs).collect()
    queue = fair_queue(docs).collect()
    assert len(mix) == sum(len(r.offers or []) for r in queue)
    assert sum(r.mix_words for r in mix) == sum(r.taken for r in queue)


def test_connected_components_of_a_long_path(spark):
    order = list(range(40))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (101, 101)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(40), 0), 100: 100, 101: 100}


def test_components_after_further_edges(spark):
    labels = connected_components(spark.createDataFrame([(1, 2), (3, 4), (6, 5), (8, 9)], "a long, b long"))
    more = spark.createDataFrame([(4, 2), (5, 7), (10, 11), (9, 8), (12, 12), (0, 10)], "a long, b long")
    got = {r.node: r.component for r in merge_components(labels, more).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 5, 8: 8, 9: 8, 10: 0, 11: 0, 0: 0}
    assert merge_components(labels, more.limit(0)).count() == 8


@pytest.mark.parametrize("with_items", [True, False])
def test_windows_match_direct_search(spark, with_items):
    rnd = random.Random(9)
    words = [a + b for a in "bdfgklm" for b in ("ai", "é", "i")]
    items = [" ".join(rnd.choices(words, k=k)) for k in (25, 14, 10, 9, 3, 1)] + ["", None, "Rare-Word!"] if with_items else []
    texts = [None, "", "rare word", "rare, WORD"]
    for _ in range(40):
        part = rnd.choice(items or [""]) or ""
        cut = part.split()[rnd.randint(0, 3):]
        texts.append(" ".join([*rnd.choices(words, k=rnd.randint(0, 30)), *cut, "; ", *rnd.choices(words, k=5)]))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))  # the words of a text
    windows = {}
    for i, item in enumerate(items):
        own = split(item)
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[at:at + size]), set()).add(str(i))
    expected = {}
    for i, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found |= windows[tuple(own[at:at + size])]
        expected[i] = (len(own), len(hit), sorted(found))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCS)
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, table).collect()} == expected
    assert {r.doc_id for r in remove_contaminated(docs, table).collect()} == {i for i, x in expected.items() if not x[1]}
