"""Toxicity scores from a weighted finite-state pattern grammar.

Three small transducers follow the words of a clause: one notes a target (you, they),
one a negation that reaches over the next words, one reported speech.  Their composition
decides what an insult or threat means where it stands: aimed at someone,
plain, negated or reported.  A document's score is a weighted sum over its matched
clauses, and the weights are fitted to labelled documents, starting from given ones.

Insults come from a word list and, for languages and slang that it lacks, from word
stems that labelled documents show to be toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.session import checkpoint_root
from plinth.sources.tables import read_table

INSULTS = """
    idiot idiots moron morons stupid loser losers scum trash clown clowns worthless pathetic disgusting
    imbecile dumbass bastard bastards asshole subhuman vermin filth
    idioten dummkopf trottel abschaum wertlos widerlich erbärmlich dreckskerl
    idiote idiotes imbécile crétin connard ordure minable répugnant débile
    idiota idiotas imbécil estúpido estúpida escoria basura patético asqueroso inútil
""".split()
THREATS = "kill murder strangle stab shoot hurt destroy töten umbringen tuer frapper matar golpear".split()
TARGETS = "you your yours they them their he she him her du dich ihr euch tu toi vous ils tú usted ustedes ellos".split()
NEGATIONS = "not never isn aren wasn kein keine nicht jamais pas nunca".split()
REPORTS = "said says called calls wrote quoted claimed sagte nannte dit appelé dijo llamó".split()
# Words over which a negation reaches.
NEGATION_REACH = 3

EVENTS = ("aimed_insult", "insult", "threat", "negated", "reported")
# Log odds of a document without events, and what each kind of clause adds, before any label is seen.
PRIOR = {"base": -3.5, "aimed_insult": 4.5, "insult": 3.5, "threat": 4.5, "negated": 0.5, "reported": 0.8}
# Labelled documents used to learn stems and fit the weights.
FIT_ROWS = 10_000
THRESHOLD = 0.7
# Lengths of word stems, and how many toxic documents must show one that the list leaves unexplained.
STEM_CHARS = range(3, 9)
STEM_DOCUMENTS = 3
# A stem must be so many times as common among toxic documents as among others.
STEM_RATIO = 15

_TOKEN = re.compile(r"[^\W_]+|[.!?;\n]")


KINDS = ("word", "target", "negation", "report", "insult", "threat")
# (state, kind of word) to (next state, mark on the word)
Transducer = dict[tuple[int, str], tuple[int, bool]]


def target_transducer() -> Transducer:
    """Marks words once the clause has shown a target."""
    return {(seen, kind): (int(seen or kind == "target"), bool(seen)) for seen in (0, 1) for kind in KINDS}


def negation_transducer(reach: int = NEGATION_REACH) -> Transducer:
    """Marks the ``reach`` words after a negation; the state is how many are left."""
    return {(left, kind): (reach if kind == "negation" else max(0, left - 1), left > 0) for left in range(reach + 1) for kind in KINDS}


def report_transducer() -> Transducer:
    """Marks words after a verb of saying."""
    return {(said, kind): (int(said or kind == "report"), bool(said)) for said in (0, 1) for kind in KINDS}


def judge_word(kind: str, aimed: bool, negated: bool, reported: bool) -> str | None:
    """The event that a word with these marks stands for."""
    if kind not in ("insult", "threat"):
        return None
    if reported or negated:
        return "reported" if reported else "negated"
    if kind == "threat":
        return "threat" if aimed else None
    return "aimed_insult" if aimed else "insult"


def compose_grammar(*parts: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str | None]]:
    """One transducer that does the work of ``parts`` (target, negation, report) and judges each word.

    Its states are the combinations of theirs: (states, kind of word) to (next states, event).
    """
    parts = parts or (target_transducer(), negation_transducer(), report_transducer())
    moves = {}
    for states in product(*(sorted({state for state, _ in part}) for part in parts)):
        for kind in KINDS:
            steps = [part[state, kind] for part, state in zip(parts, states, strict=True)]
            moves[states, kind] = tuple(after for after, _ in steps), judge_word(kind, *(mark for _, mark in steps))
    return moves


def clause_events(text: str, classes: Mapping[str, str], stems: tuple[str, ...], moves: Mapping) -> list[int]:
    """How often ``text`` has each of EVENTS, clause by clause."""
    counts = [0] * len(EVENTS)
    clause: list[str] = []
    for token in [*_TOKEN.findall(text.lower()), "."]:
        if token not in ".!?;\n":
            clause.append(classes.get(token) or ("insult" if token.startswith(stems) else "word"))
            continue
        if "insult" in clause or "threat" in clause:
            state = (int("target" in clause), 0, 0)  # an insult may stand before its target
            for kind in clause:
                state, event = moves[state, kind]
                if event:
                    counts[EVENTS.index(event)] += 1
        clause = []
    return counts


def match_clauses(docs: DataFrame, text: str = "text", stems: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``text`` replaced by an ``events`` array: matches of each of EVENTS.

    Whole texts are searched for insults, ``stems`` of further ones, and threats;
    texts with one run through the grammar.  Null and empty texts have no events.
    An existing column ``events`` is replaced.
    """
    classes = {w: kind for kind, words in (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS),
                                           ("threat", THREATS), ("insult", INSULTS)) for w in words}
    names = [c for c in docs.columns if c not in (text, "events")]
    moves = compose_grammar()
    whole = "|".join(re.escape(w) for w, kind in classes.items() if kind in ("insult", "threat"))
    grave = rf"(?:^|[^\pL\pN])(?:(?:{whole})(?:[^\pL\pN]|$)" + "".join("|" + re.escape(x) for x in stems) + ")"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            events = [[0] * len(EVENTS)] * len(column)
            found = pc.match_substring_regex(column, grave, ignore_case=True).fill_null(False)
            for i in np.flatnonzero(found.to_numpy(zero_copy_only=False)).tolist():
                events[i] = clause_events(column[i].as_py(), classes, tuple(stems), moves)
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in names), pa.array(events, pa.list_(pa.int32()))],
                                             [*names, "events"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in names)
    return docs.select(*names, text).mapInArrow(scan, f"{fields}events array<int>")


def _clauses(event: int) -> Column:
    """What the matches of one kind count: each doubling adds as much as the first match."""
    return F.log2(F.col("events")[event] + 1)


def repeated_stems(text: str, among: frozenset[str] | None = None) -> set[str]:
    """Stems of STEM_CHARS letters with which two or more words of ``text`` begin."""
    seen = Counter()
    for word, times in Counter(x for x in _TOKEN.findall(text.lower()) if len(x) > 2).items():
        for stem in {word[:k] for k in STEM_CHARS}:
            if among is None or stem in among:
                seen[stem] += times
    return {stem for stem, times in seen.items() if times > 1}


def learn_stems(sample: DataFrame) -> list[str]:
    """Stems that mark toxic documents which the word list leaves without events.

    ``sample`` has text and label.  A stem counts for a document if two words begin
    with it.  Of the stems that others hardly show, those that explain the most
    documents not yet explained are taken, so words that merely recur in copies of
    one document add nothing.
    """
    def stems_of(among: frozenset[str] | None):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [sorted(repeated_stems(x or "", among)) for x in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["stems"])
        return scan

    unexplained = match_clauses(sample.filter("label = 1").withColumn("own", F.col("text"))).filter(F.aggregate("events", F.lit(0), lambda n, x: n + x) == 0)
    unexplained = unexplained.select("own").mapInArrow(stems_of(None), "stems array<string>").checkpoint()
    toxic = {r[0]: r[1] for r in unexplained.select(F.explode("stems").alias("stem")).groupBy("stem").agg(F.count("*").alias("n"))
             .filter(F.col("n") >= STEM_DOCUMENTS).collect()}
    if not toxic:
        return []
    sizes = {r[0]: r[1] for r in sample.groupBy("label").count().collect()}
    clean = {r[0]: r[1] for r in sample.filter("label = 0").select("text").mapInArrow(stems_of(frozenset(toxic)), "stems array<string>")
             .select(F.explode("stems").alias("stem")).groupBy("stem").count().collect()}
    marks = {x for x, n in toxic.items() if n * sizes.get(0, 0) >= STEM_RATIO * clean.get(x, 0) * sizes[1]}
    open_documents = [marks.intersection(r[0]) for r in unexplained.collect()]
    stems = []
    while True:
        gain = Counter(x for found in open_documents for x in found)
        best = max(gain, key=lambda x: (gain[x], len(x), x), default=None)
        if best is None or gain[best] < STEM_DOCUMENTS:
            return sorted(stems)
        stems.append(best)
        open_documents = [found for found in open_documents if best not in found]


def learn_toxicity(docs: DataFrame, labels: DataFrame, ident: str = "doc_id", text: str = "text",
                   label: str = "toxic", rows: int = FIT_ROWS) -> tuple[list[str], dict[str, float]]:
    """Stems and weights learned from at most ``rows`` labelled documents, chosen by a hash of their ids.

    The weights come from a logistic regression held near PRIOR, so that kinds of
    clauses which no label shows keep their given weight.  Null labels and ids are
    left out; without labels the result is no stem and PRIOR.
    """
    checkpoint_root(docs.sparkSession)
    chosen = (labels.select(F.col(ident).alias("_id"), F.col(label).alias("label")).dropna()
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    sample = docs.join(F.broadcast(chosen), docs[ident] == chosen["_id"]).select("label", F.col(text).alias("text")).checkpoint()
    stems = learn_stems(sample)
    table = (match_clauses(sample, stems=stems).groupBy("label", *(_clauses(i).alias(e) for i, e in enumerate(EVENTS)))
             .agg(F.count("*").alias("n")).toArrow())
    start = np.array(list(PRIOR.values()))
    if not len(table):
        return stems, dict(PRIOR)
    y, n = (table.column(c).to_numpy().astype(float) for c in ("label", "n"))
    x = np.column_stack([np.ones(len(y)), *(table.column(e).to_numpy() for e in EVENTS)]).astype(float)
    weights = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (p - y)) + (weights - start)
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(start)), slope)
        weights -= np.clip(step, -1, 1)
    return stems, dict(zip(PRIOR, weights.tolist(), strict=True))


def toxicity_score(weights: Mapping[str, float]) -> Column:
    """Score between 0 and 1 from the ``events`` column."""
    odds = sum((_clauses(i) * float(weights[e]) for i, e in enumerate(EVENTS)), F.lit(float(weights["base"])))
    return 1 / (1 + F.exp(-odds))


def held_out(ident: str = "doc_id") -> Column:
    """Documents whose labels are never learned from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(ident).cast("string")) % 3 == 1, F.lit(False))


def drop_toxic(docs: DataFrame, stems: Sequence[str], weights: Mapping[str, float], text: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, as they are."""
    scored = match_clauses(docs.select(F.struct("*").alias("_row"), F.col(text).alias("_scan")), "_scan", stems)
    return scored.filter(toxicity_score(weights) < threshold).select("_row.*")


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the documents table, learned from two thirds of its labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    stems, weights = learn_toxicity(docs, read_table(spark, root, "labels").filter(~held_out()))
    score = toxicity_score(weights)
    return match_clauses(docs, stems=stems).select("doc_id", held_out().alias("held_out"), score.alias("score"),
                                                   (score >= THRESHOLD).cast("int").alias("predicted"), "events")
