"""Language identification by unigram word pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  The
probability of a word is the sum over all ways to cut it into pieces, which a forward
pass computes; a text gets the language that makes its words likeliest.  The piece
probabilities are learned by expectation maximisation on labelled texts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.session import checkpoint_root
from plinth.sources.tables import read_table

UNKNOWN = "und"
# Labelled texts of each language to learn from, chosen by a hash of their ids.
TEXTS_PER_LANGUAGE = 1000
ROUNDS = 3
# Added to every expected count, so that no piece is impossible.
SMOOTHING = 0.05
# A longer word is cut after so many letters, and its parts are scored as words.
MOST_LETTERS = 40
MARK = "▁"
# Texts whose distinct words are scored together.
SLICE_ROWS = 2000

_WORD = re.compile(r"[^\W\d_]{1,%d}" % MOST_LETTERS)
_SALT = np.uint64(0x9E3779B97F4A7C15)


def read_vocabulary(path: str | None = None) -> list[str]:
    """Lower-case pieces of a SentencePiece model; default: piece_bpe_32k.model in $TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    return sorted({p.lower() for p in plain if re.fullmatch(rf"{MARK}?[^\W\d_]*", p) and p})


class PieceTable:
    """Looks up pieces by the hash of their letters, for many words at a time.

    The last number stands for any single letter that is no piece.
    """

    def __init__(self, pieces: list[str]):
        keys = np.array([self.hashes(p)[-1] for p in pieces], np.uint64)
        self.keys, self.numbers, self.size = np.sort(keys), np.argsort(keys), len(pieces) + 1
        self.whole, self.begun = np.zeros(1 << 20, bool), np.zeros(1 << 20, bool)
        self.whole[self.slot(keys)] = True
        self.begun[self.slot(np.array([h for p in pieces for h in self.hashes(p)[:-1]], np.uint64))] = True

    @staticmethod
    def slot(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(44)).astype(np.int64)

    @staticmethod
    def extend(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        hashes = (hashes ^ letters) * _SALT
        return hashes ^ (hashes >> np.uint64(29))

    def hashes(self, piece: str) -> list[np.uint64]:
        """Hash of every beginning of a piece."""
        out, last = [], np.ones(1, np.uint64)
        for letter in piece:
            last = self.extend(last, np.array([ord(letter)], np.uint64))
            out.append(last[0])
        return out

    def edges(self, letters: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, words, piece numbers) of all pieces in the words, by start.

        ``letters`` has a row per word, longest first; ``sizes`` are their lengths.
        """
        for start in range(letters.shape[1]):
            rows = np.arange(np.searchsorted(-sizes, -start))
            rolled = np.ones(len(rows), np.uint64)
            end = start
            while len(rows):
                rolled = self.extend(rolled, letters[rows, end])
                end += 1
                slots = self.slot(rolled)
                maybe = np.flatnonzero(self.whole[slots])
                at = np.minimum(np.searchsorted(self.keys, rolled[maybe]), len(self.keys) - 1)
                right = self.keys[at] == rolled[maybe]
                words, found = rows[maybe[right]], self.numbers[at[right]]
                if end == start + 1:
                    numbers = np.full(len(rows), self.size - 1)
                    numbers[words] = found
                    words, found = rows, numbers
                if len(words):
                    yield start, end, words, found
                on = np.flatnonzero(self.begun[slots] & (sizes[rows] > end))
                rows, rolled = rows[on], rolled[on]


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, letters, sizes) of the words, longest first, each behind the word mark."""
    sizes = np.array([len(w) + 1 for w in words])
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    flat = np.frombuffer("".join(MARK + words[i] for i in order).encode("utf-32-le"), np.uint32)
    letters = np.zeros((len(words), sizes[0]), np.uint64)
    letters[np.arange(sizes[0]) < sizes[:, None]] = flat
    return order, letters, sizes


def word_scores(words: list[str], table: PieceTable, chances: np.ndarray) -> np.ndarray:
    """Log probability of every word in every language; ``chances`` is pieces by languages."""
    out = np.zeros((len(words), chances.shape[1]))
    if not words:
        return out
    order, letters, sizes = _letters(words)
    forward = np.zeros((letters.shape[1] + 1, len(words), chances.shape[1]))
    forward[0] = 1
    for start, end, rows, found in table.edges(letters, sizes):
        forward[end, rows] += forward[start, rows] * chances[found]
    out[order] = np.log(np.maximum(forward[sizes, np.arange(len(words))], 1e-300))
    return out


def expected_counts(words: list[str], times: np.ndarray, table: PieceTable, chances: np.ndarray) -> np.ndarray:
    """How often each piece is used in the words of one language, over all segmentations."""
    out = np.zeros(table.size)
    if not words:
        return out
    order, letters, sizes = _letters(words)
    every = np.arange(len(words))
    forward, backward = np.zeros((letters.shape[1] + 1, len(words))), np.zeros((letters.shape[1] + 1, len(words)))
    forward[0], backward[sizes, every] = 1, 1
    edges = list(table.edges(letters, sizes))
    for start, end, rows, found in edges:
        forward[end, rows] += forward[start, rows] * chances[found]
    for start, end, rows, found in reversed(edges):
        backward[start, rows] += backward[end, rows] * chances[found]
    scale = times[order] / np.maximum(forward[sizes, every], 1e-300)
    for start, end, rows, found in edges:
        out += np.bincount(found, forward[start, rows] * chances[found] * backward[end, rows] * scale[rows], table.size)
    return out


def learn_languages(docs: DataFrame, pieces: list[str], text: str = "text", lang: str = "lang", ident: str = "doc_id",
                    texts: int = TEXTS_PER_LANGUAGE, rounds: int = ROUNDS) -> dict[str, np.ndarray]:
    """Piece probabilities of every language that ``docs`` are labelled with.

    Learns from about ``texts`` whole texts a language, or all if there are fewer.  Null languages and texts
    are left out.
    """
    checkpoint_root(docs.sparkSession)
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(ident, text).alias("turn")).filter(
        "lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    # A hash of id and text picks the same rows each time, about ``texts`` of every language.
    drawn = F.pmod("turn", F.lit(1 << 20)) * F.col("n") < F.lit(texts << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = Counter(_WORD.findall(body.lower()))
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(words), pa.string()), pa.array(list(words), pa.string()),
                                                  pa.array(list(words.values()), pa.int64())], ["lang", "word", "times"])

    # One row a language, as in the model itself, so texts are not shuffled by language.
    words = (labelled.join(F.broadcast(sizes), "lang").filter(drawn).select("lang", "text").mapInArrow(count, "lang string, word string, times long")
             .groupBy("lang", "word").agg(F.sum("times").alias("times")).checkpoint())
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    table = PieceTable(pieces)
    model = {x: np.full(table.size, 1 / table.size) for x in languages}
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model: Mapping[str, np.ndarray] = model) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names = np.array(batch.column(0).to_pylist(), object)
                for language in set(names):
                    own = batch.filter(pa.array(names == language))
                    counts = expected_counts(own.column(1).to_pylist(), own.column(2).to_numpy(), table, model[language])
                    used = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                                                     ["lang", "piece", "uses"])
        uses = words.mapInArrow(expect, "lang string, piece long, uses double").groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toArrow()
        names = np.array(uses.column(0).to_pylist(), object)
        model = {}
        for language in languages:
            counts = np.full(table.size, SMOOTHING)
            own = names == language
            counts[uses.column(1).to_numpy()[own]] += uses.column(2).to_numpy()[own]
            model[language] = counts / counts.sum()
    return model


def identify_languages(docs: DataFrame, pieces: list[str], model: Mapping[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by lang_pred and score (its share of the likelihood).

    Whole texts are scored.  A text without letters, and every text if the model has
    no language, is ``und`` with score 0; so is null.  Columns named like the new ones
    are replaced.
    """
    languages = sorted(model)
    names = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    table = PieceTable(pieces)
    chances = np.column_stack([model[x] for x in languages]) if languages else np.zeros((len(pieces) + 1, 0))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, SLICE_ROWS) for i in range(0, batch.num_rows, SLICE_ROWS)):
                known: dict[str, int] = {}
                rows = [np.array([known.setdefault(w, len(known)) for w in _WORD.findall((x or "").lower())], np.int64)
                        for x in part.column(part.schema.get_field_index(text)).to_pylist()]
                scores = word_scores(list(known), table, chances)
                # Number signs such as fractions are no letters.
                lettered = np.array([any(map(str.isalpha, word)) for word in known], bool)
                best, shares = [], []
                for row in rows:
                    row = row[lettered[row]]
                    if not len(row) or not languages:
                        best.append(UNKNOWN)
                        shares.append(0.0)
                        continue
                    total = scores[row].sum(axis=0)
                    top = int(total.argmax())
                    best.append(languages[top])
                    shares.append(float(1 / np.exp(np.maximum(total - total[top], -700)).sum()))
                yield pa.RecordBatch.from_arrays([*(part.column(part.schema.get_field_index(c)) for c in names), pa.array(best, pa.string()), pa.array(shares, pa.float64())],
                                                 [*names, "lang_pred", "score"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in names)
    return docs.select(*names, text).mapInArrow(predict, f"{fields}lang_pred string, score double")


def held_out(ident: str = "doc_id") -> Column:
    """Documents whose languages are never learned from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(ident).cast("string")) % 4 == 2, F.lit(False))


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    pieces = read_vocabulary()
    model = learn_languages(docs.filter(~held_out()), pieces)
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), pieces, model)
