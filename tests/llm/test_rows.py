"""Operators that judge one document or page at a time."""

import gzip
import hashlib
import io
import os
import random
import time
from importlib.resources import files

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plinth.llm.html_text import extract_text, main_text
from plinth.llm.language import identify_languages, learn_languages, read_vocabulary
from plinth.llm.license_texts import LICENSES
from plinth.llm.licenses import license_digests, scan_licenses
from plinth.llm.mixing import fair_queue, mixed_corpus, source_targets
from plinth.llm.quality import clean_text, drop_low_quality, quality
from plinth.llm.toxicity import (
    KINDS, PRIOR, compose_grammar, drop_toxic, judge_word, learn_toxicity, match_clauses, negation_transducer, report_transducer,
    target_transducer, toxicity_score)
from plinth.llm.urls import PATTERN_RULES, filter_urls, rule_table
from plinth.llm.warc import format_record, read_archives, salvage, write_archives

PROSE = "The mill by the river has stood for two hundred years. Its wheel still turns in spring."


def test_quality_counts_and_verdicts(spark):
    rows = {
        "prose": PROSE, "null": None, "empty": "", "short": "too short to keep",
        "symbols": "\n".join(["one | two | three | four | five | six"] * 2 + ["a line of words that end well."]),
        "repeats": "again and again we go " * 5, "shouting": "BUY NOW!! BEST PRICE!! ONLY TODAY!! COME IN!! DO IT!!",
    }
    docs = spark.createDataFrame([(k, v, "x") for k, v in rows.items()], "doc_id string, text string, quality string")
    got = {r.doc_id: r.quality for r in quality(docs).collect()}
    assert {k for k, q in got.items() if q.kept} == {"prose"}
    assert (got["prose"].n_words, got["prose"].n_repeat_words, got["null"].n_words) == (17, 0, 0)
    assert (got["repeats"].n_words, got["repeats"].n_repeat_words) == (25, 25)
    assert (got["symbols"].n_symbols, got["symbols"].n_dup_lines) == (10, 1)
    assert [tuple(r) for r in drop_low_quality(docs).collect()] == [("prose", PROSE, "x")]
    assert quality(docs.limit(0)).count() == 0
    cut = docs.filter("doc_id = 'symbols'").select(clean_text(F.col("text"))).first()[0]
    assert cut == "a line of words that end well."


def test_kept_documents_lose_their_failed_lines(spark):
    letter = PROSE + " We use cookies, said the miller, when we bake for guests." + " The bread is good, and there is always some left."
    docs = spark.createDataFrame([(1, f"Home | News | Shop | Help\n{PROSE}\n\nAll rights reserved.", 5), (2, letter, 6)], "doc_id long, text string, _row int")
    assert [tuple(r) for r in drop_low_quality(docs).orderBy("doc_id").collect()] == [(1, PROSE + "\n", 5), (2, letter, 6)]


def test_mix_meets_targets(spark):
    # Source a is so small that three passes cap it; null is a source of its own.
    rows = [(i, "w " * n, s) for i, (n, s) in enumerate([(5, "a"), (40, "b"), (60, "b"), (300, "c"), (0, "c"), (95, None)])] + [(9, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("offers", F.lit(1))
    queue = fair_queue(docs).collect()
    taken, targets = {}, {}
    for r in queue:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert targets["a"] <= 15 and abs(sum(targets.values()) - 500) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    mix = mixed_corpus(docs).collect()
    assert [r.mix_finish for r in mix] == sorted(r.mix_finish for r in mix)
    assert sum(r.mix_words for r in mix) == sum(taken.values())
    assert fair_queue(docs.limit(0)).count() == 0


def test_equal_sources_share_the_whole_budget(spark):
    for sizes, weights in (([1000] * 20, (1, 2, 3)), ([100, 200, 300, 100], (1, 2, 3)), ([50] * 3, (1,))):
        table = spark.createDataFrame([(f"s{i:02}", n) for i, n in enumerate(sizes)], "source string, source_size long")
        targets = [r.target for r in source_targets(table, weights).orderBy("source").collect()]
        each = sum(sizes) / sum(weights[i % len(weights)] for i in range(len(sizes)))
        assert all(abs(t - each * weights[i % len(weights)]) < 1e-6 for i, t in enumerate(targets)), targets


def test_address_rules_and_patterns(spark):
    urls = {
        "https://A.Example.org/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://casino-win.example.net/en/1": ("casino-win.example.net", "/en/1", r"^[^/]*\bcasino\b", "block"),
        "org/en": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in [*urls, "http://example.org"]], "url string, rule string")
    got = filter_urls(pages, rule_table(spark)).collect()
    assert len(got) == len(urls) + 1
    assert {r.url: tuple(r.url_filter)[:4] for r in got} == urls
    assert filter_urls(pages, rule_table(spark, [], [])).filter("url_filter.verdict = 'allow'").count() == len(got)


def test_license_spellings(spark):
    texts = ["Some words.\nReleased under the MIT Licence\nMore.", "(c) 2020 A. N. Author\nLICENSED UNDER THE APACHE LICENSE, v2.0", "The license is old.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.licenses, r.whole_text) for r in scan_licenses(docs, license_digests(spark)).collect()}
    assert got == {0: (["MIT"], None), 1: (["Apache-2.0"], "Apache-2.0"), 2: ([], None), 3: ([], None), 4: ([], None)}


def test_every_pattern_is_found_by_its_word(spark):
    # The index finds whole words only, so a pattern may fit no other form of its word.
    assert [p for p, word, _ in PATTERN_RULES if p != rf"^[^/]*\b{word}\b"] == []
    hosts = [f"best-{word}.example.com" for _, word, _ in PATTERN_RULES] + ["best-bet.example.com"]
    pages = spark.createDataFrame([(f"https://{host}/",) for host in hosts], "url string")
    assert {r.url_filter.verdict for r in filter_urls(pages, rule_table(spark)).collect()} == {"block"}


def test_whole_license_texts(spark):
    folder = files("plinth.llm").joinpath("license_files")
    texts = {x.name.removesuffix(".txt"): x.read_text("utf-8") for x in folder.iterdir()}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(texts)
    rows = [(name, text) for name, text in texts.items()]
    rows.append(("BSD-3-Clause", "Copyright (c) 2020, A. N. Author\nAll rights reserved.\n\n" + texts["BSD-3-Clause"].replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")))
    rows.append(("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 A. N. Author")))
    # No license or permission is named in this one.
    rows.append(("own", "Do as you like."))
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = scan_licenses(docs, license_digests(spark, [*LICENSES, ("own", "Do as you like!")])).collect()
    assert len(found) == len(rows) and all(r.whole_text == r.doc_id for r in found), found


def test_main_text(spark):
    long = "Running text that a reader came for, with some commas, &amp; more. " * 3
    page = (f'<body><nav><a href="/">Home</a></nav><header><h1>Site</h1></header><article><h1>Title</h1><p>{long}<p>a  <b>b</b>\n c'
            f'<ul><li>one<li>two</ul></article><div class="comments"><p>{long}</p></div><footer>end</footer>')
    docs = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "no tags, 1 < 2", "x")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_text(docs).collect()}
    assert got == {1: "\n".join(["Title", long.replace("&amp;", "&").strip(), "a b c", "one", "two"]), 2: "", 3: "", 4: "no tags, 1 < 2"}



def test_main_text_without_article_element():
    """A paragraph that is bold as a whole is no denser part of the page than its neighbours."""
    parts = ["word and word " * 50, "A short end of the story.", "More of it follows here, in plain words."]
    page = f"<body><nav><a href=/>Home</a></nav><div><h1>Title</h1><p><b>{parts[0]}</b></p><p>{parts[1]}</p><p>{parts[2]}</p></div></body>"
    assert main_text(page) == "\n".join(["Title", *(x.strip() for x in parts)])


@pytest.mark.parametrize("page", [
    "<div>" * 100_000 + "x", "<b>" * 50_000 + "</i>" * 50_000 + "x", "<h1>" * 100_000 + "x", "<td><li><dt>" * 30_000 + "x",
    "<p>" * 50_000 + "<article>x</article>" * 2, "<a '" * 100_000 + "<p>x", "<p class='a\">" * 50_001 + "x"])
def test_broken_pages_take_time_in_proportion(page):
    start = time.process_time()
    assert "x" in main_text(page)
    assert time.process_time() - start < 20  # a walk over all open elements at each tag would take minutes


def test_articles_are_never_skipped():
    long = "Running text that a reader came for, with some commas and more. " * 3
    article = f"<article><h1>Title</h1><p>{long}</p></article>"
    whole = f"Title\n{long.strip()}"
    for page in (
        f"<html><head><meta charset=utf-8><title>x</title><body>{article}",
        f"<head><title>x</title><link rel=icon href=x>{article}",
        f'<div class="content has-sidebar">{article}</div>',
        f'<div class="widget"><div>{article}</div></div>',
        f'<form action="/"><div id="sidebar">{article}</div></form>',
    ):
        assert main_text(page) == whole, page
    assert main_text(f'<head><title>x</title><body><div class="content has-sidebar"><p>{long}</p></div>') == long.strip()
    # Made-up comments, each an article of its own, as some sites mark them.
    comments = f'<div class="comments"><article class="comment-body"><p>{long}</p></article></div>'
    assert main_text(f"<main>{article}{comments}</main>") == whole
    assert main_text(f'<article><h1>Title</h1><p>{long}</p><div id="comments"><article><p>{long}</p></article></div></article>') == whole


def test_archives_round_trip_and_revisits(spark, tmp_dir):
    pages = [(1, "http://a/ b", "é" * 60), (2, None, "é" * 60), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {int(r.record_id): r for r in read_archives(write_archives(table, "file:" + os.path.join(tmp_dir, "w"))).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 2: ("revisit", "1"), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    for page, _, html in pages:
        body = (html or "").encode()
        assert (got[page].payload_length, got[page].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert page == 2 or bytes(got[page].payload) == body


def test_salvage_skips_only_broken_bytes():
    # Made-up records, deliberately damaged below.
    records = [format_record(str(i), "u", b"body %d" % i * 50, hashlib.sha256(b"body %d" % i * 50).hexdigest(), None) for i in range(4)]
    packed = [gzip.compress(r) for r in records]
    broken = [packed[0], packed[1][:60], packed[2], b"junk", packed[3]]
    found = list(salvage(pa.PythonFile(io.BytesIO(b"".join(broken)), "r")))
    assert [(r["record_type"], r.get("record_id"), r["length"]) for r in found] == [
        ("response", "0", len(packed[0])), ("quarantined", None, 60), ("response", "2", len(packed[2])), ("quarantined", None, 4), ("response", "3", len(packed[3]))]
    plain = bytearray(b"".join(records))
    plain[len(records[0]) + len(records[1]) - 20] ^= 1
    kinds = [r["record_type"] for r in salvage(pa.PythonFile(io.BytesIO(bytes(plain)), "r"))]
    assert kinds == ["response", "quarantined", "response", "response"]


def test_salvage_of_one_member_with_many_records():
    # Made-up records, deliberately damaged below.
    bodies = [hashlib.sha512(b"%d" % i).hexdigest().encode() * 20 for i in range(50)]
    records = [format_record(str(i), "u", body, hashlib.sha256(body).hexdigest(), None) for i, body in enumerate(bodies)]
    last = gzip.compress(format_record("last", "u", b"x", hashlib.sha256(b"x").hexdigest(), None))

    def ids(data):
        rows = list(salvage(pa.PythonFile(io.BytesIO(data), "r")))
        return [r.get("record_id") for r in rows]

    names = [str(i) for i in range(50)]
    plain = bytearray(b"".join(records))
    plain[len(records[0]) + len(records[1]) - 20] ^= 1
    assert ids(gzip.compress(bytes(plain)) + last) == ["0", None, *names[2:], "last"]
    for level in (0, 6):  # stored and packed
        whole = gzip.compress(b"".join(records), level)
        for damaged in (whole[:len(whole) // 2], whole[:len(whole) // 2] + b"\xff" * 40):
            got = ids(damaged + last)
            assert got[-2:] == [None, "last"] and got[:-2] == names[:len(got) - 2] and len(got) > 20, got
        assert ids(whole[:-8] + b"\0" * 8 + last) == [*names, None, "last"]
        assert ids(whole[:-100]) == [*names[:49], None]


def test_languages_on_held_out_sentences(spark):
    english = ["the house and the garden", "they were walking along the street", "this is what we thought", "nothing could be done about that"]
    german = ["das haus und der garten", "sie gingen die strasse entlang", "das ist was wir dachten", "daran war nichts zu machen"]
    docs = spark.createDataFrame([(i, t, lang) for lang, texts in (("en", english), ("de", german)) for i, t in enumerate(texts)] + [(9, None, "fr"), (9, "x", None)],
                                 "doc_id long, text string, lang string")
    pieces = read_vocabulary()
    model = learn_languages(docs, pieces)
    assert sorted(model) == ["de", "en"]
    new = spark.createDataFrame([(1, "the street and the house"), (2, "der garten und die strasse"), (3, None), (4, "12 !"), (5, ""), (6, "½ ² ①")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(new, pieces, model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "und"}
    assert {r.lang_pred for r in identify_languages(new, pieces, {}).collect()} == {"und"}


def test_clauses_and_learned_stems(spark):
    # Made-up insults; "zorp-" is a word stem that only the labels show to be toxic.
    texts = ["You are an idiot.", "What an idiot.", "You are not an idiot.", "He said you are an idiot.", "Idiotic? No.", None, ""]
    events = [r.events for r in match_clauses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert events == [[1, 0, 0, 0, 0], [0, 1, 0, 0, 0], [0, 0, 0, 1, 0], [0, 0, 0, 0, 1], [0] * 5, [0] * 5, [0] * 5]
    rows = [(i, f"some plain words number {i}" + (f" zorp{'abcdef'[i % 6]}en zorpix{i}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    stems, weights = learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert stems == ["zorp"]
    new = spark.createDataFrame([(1, "a zorpling and a zorpet"), (2, "a plain word"), (3, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_toxic(new, stems, weights).collect()) == [2, 3]
    none = learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").limit(0))
    assert none == ([], PRIOR)
    scores = match_clauses(new, stems=stems).select(toxicity_score(weights).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)


def test_composed_grammar_equals_its_parts_side_by_side():
    parts, moves, rnd = (target_transducer(), negation_transducer(), report_transducer()), compose_grammar(), random.Random(3)
    for _ in range(300):
        together = alone = (rnd.randint(0, 1), 0, 0)
        for kind in rnd.choices(KINDS, k=12):
            steps = [part[state, kind] for part, state in zip(parts, alone, strict=True)]
            alone = tuple(state for state, _ in steps)
            together, event = moves[together, kind]
            assert (together, event) == (alone, judge_word(kind, *(mark for _, mark in steps)))
