"""Byte-pair tokens of whole texts, merged in batches by numpy, and texts back from tokens.

A tokenizer definition (the JSON file of a published byte-level BPE vocabulary whose
words end in a marker) is read once on the driver and sent along with the tasks.  The
definition's own rules normalise and cut the distinct words of a batch.  Their symbols
then lie in one flat array: every round looks up all neighbouring pairs in the sorted
pair table by binary search and joins, in every word, the pair that was learned first.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plinth.llm.words import split_words, text_slices
from plinth.sources.tables import read_table

STANDARD_VOCABULARY = "word_bpe_49k.json"
# Words of letters, digits and signs up to the end of the Latin Extended-B block.
LATIN_END = 0x250
LATIN_WORD = "^[!-~\xa1-\u024f]+$"
NEVER = np.iinfo(np.int32).max


def read_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the word vocabulary in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], STANDARD_VOCABULARY), encoding="utf-8") as file:
        return file.read()


def gather(values: np.ndarray, begins: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``values`` with the ``chosen`` numbers in turn, and their bounds."""
    sizes = np.diff(begins)[chosen]
    ends = np.append(0, np.cumsum(sizes))
    return values[np.arange(ends[-1]) + np.repeat(begins[chosen] - ends[:-1], sizes)], ends


def joined(words: pa.Array) -> str:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_py()


class Vocabulary:
    """Merge table, symbols and token texts of one tokenizer definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, added = spec["model"], spec["added_tokens"]
        end = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not end or model.get("continuing_subword_prefix") or spec["decoder"]:
            raise ValueError("only BPE vocabularies with an end-of-word marker and no decoder are supported")
        # NFC and the white space rule leave Latin words as they are.
        if [rule["type"] for rule in spec["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("texts must be normalised by NFC, white space and lower case")
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens must match their exact text")
        self.rules = Tokenizer.from_str(definition)
        self.added = {t["content"]: t["id"] for t in added}
        ids = model["vocab"]
        self.texts = pa.array([text for text, _ in sorted((ids | self.added).items(), key=lambda x: x[1])])
        if len(self.texts) != 1 + max((ids | self.added).values()):
            raise ValueError("token ids must be numbered without gaps")

        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, made = (np.array([ids[x] for x in side], np.int64) for side in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        learned = np.full(len(self.texts), -1)
        learned[made] = np.arange(len(made))
        if (np.maximum(learned[left], learned[right]) >= np.arange(len(made))).any():
            raise ValueError("a merge uses a token that is learned later")
        keys = left << 32 | right
        order = np.argsort(keys)
        self.pairs, self.made = keys[order], made[order]
        # The last entry, found by place -1, stands for pairs that don't merge.
        self.ranks = np.append(order, NEVER).astype(np.int32)

        # The splitting pattern for Latin words; a space stands between two of them.
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        if not split["invert"] or split["behavior"] != "Removed":
            raise ValueError("the splitting pattern must match the pieces")
        pattern = split["pattern"]["Regex"]
        latin = sorted({c for x in map(chr, range(LATIN_END)) for c in x + x.lower()})
        for kind in "LN":
            pattern = pattern.replace(rf"\p{{{kind}}}", "".join(c for c in latin if unicodedata.category(c)[0] == kind))
        self.latin_pieces = re.compile(f"{pattern}| ", re.ASCII)

        # Symbols by byte, within a word and at its end.  Vocabularies write printable
        # bytes as the character of that number and the others as characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (chr(256 + i) for i in range(256))
        texts = [chr(byte) if byte in printable else next(others) for byte in range(256)]
        self.inner = np.array([ids[text] for text in texts], np.int64)
        self.final = np.array([ids[text + end] for text in texts], np.int64)

    def look_up(self, symbols: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place in the pair table of the symbols at ``at`` and after them; -1 if they don't merge."""
        following = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] << 32 | symbols[following]
        spots = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[spots] == keys) & (words[at] == words[following]) & (at != following), spots, -1)

    def merge(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the symbols of many words at once; ``words`` numbers each symbol's word, ascending."""
        spots = self.look_up(symbols, words, np.arange(len(symbols)))
        finished = []
        while len(symbols):
            ranks = self.ranks[spots]
            starts = np.flatnonzero(np.diff(words, prepend=-1))
            first = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(words)))
            left = first < NEVER
            finished.append((symbols[~left], words[~left]))
            at = np.flatnonzero(left & (ranks == first))
            # Of overlapping pairs (as in a row of equal symbols) every second one is joined.
            place = np.arange(len(at))
            row = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
            at = at[(place - row) % 2 == 0]
            symbols[at] = self.made[spots[at]]
            left[at + 1] = False
            moved = np.cumsum(left)[at] - 1
            symbols, words, spots = symbols[left], words[left], spots[left]
            stale = np.concatenate([moved, moved[moved > 0] - 1])
            spots[stale] = self.look_up(symbols, words, stale)
        if not finished:
            return symbols, words
        symbols, words = (np.concatenate(part) for part in zip(*finished))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def cut_latin(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pieces of words of common Latin characters, and each piece's word."""
        pieces = pa.array(self.latin_pieces.findall(joined(words).lower()), pa.string())
        gaps = pc.equal(pieces, " ").to_numpy(zero_copy_only=False)
        return pieces.filter(pa.array(~gaps)), np.cumsum(gaps)[~gaps]

    def cut_other(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The same for words of any characters, as the definition's own rules cut them."""
        normal = [self.rules.normalizer.normalize_str(word) for word in words.to_pylist()]
        begins = np.cumsum([0, *(len(word) + 1 for word in normal)])
        text = " ".join(normal)
        spans = [span for _, span in self.rules.pre_tokenizer.pre_tokenize_str(text)]
        return (pa.array([text[first:end] for first, end in spans], pa.string()),
                np.searchsorted(begins, np.array([first for first, _ in spans], np.int64), "right") - 1)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all ``words`` in one array, and where each word's begin (one bound more)."""
        added = pc.index_in(words, pa.array(list(self.added), pa.string())).fill_null(-1).to_numpy()
        latin = pc.match_substring_regex(words, LATIN_WORD).to_numpy(zero_copy_only=False)
        special = np.flatnonzero(added >= 0)
        cut = []
        for method, chosen in ((self.cut_latin, latin), (self.cut_other, ~latin)):
            chosen = np.flatnonzero(chosen & (added < 0))
            pieces, owner = method(words.take(pa.array(chosen)))
            cut.append((pieces, chosen[owner]))
        coded = pa.concat_arrays([pieces for pieces, _ in cut]).dictionary_encode()
        tokens, begins = self.encode_pieces(coded.dictionary)
        # Special tokens follow as pieces of their own.
        piece = np.append(coded.indices.to_numpy(), len(begins) - 1 + np.arange(len(special)))
        tokens = np.append(tokens, np.array(list(self.added.values()), np.int64)[added[special]])
        begins = np.append(begins, begins[-1] + 1 + np.arange(len(special)))
        owner = np.concatenate([*(own for _, own in cut), special])
        order = np.argsort(owner, kind="stable")
        tokens, ends = gather(tokens, begins, piece[order])
        return tokens, ends[np.searchsorted(owner[order], np.arange(len(words) + 1))]

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1) if len(pieces) else np.zeros(1, np.int32)
        data = np.frombuffer(pieces.buffers()[2], np.uint8)[:bounds[-1]] if bounds[-1] else np.zeros(0, np.uint8)
        symbols = self.inner[data]
        symbols[bounds[1:] - 1] = self.final[data[bounds[1:] - 1]]
        tokens, piece = self.merge(symbols, np.repeat(np.arange(len(pieces)), np.diff(bounds)))
        return tokens, np.searchsorted(piece, np.arange(len(pieces) + 1))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed token ids (little-endian unsigned 32-bit integers) of every text."""
        for token in self.added:
            texts = pc.replace_substring(texts, token, f" {token} ")
        words, bounds = split_words(texts)
        coded = words.dictionary_encode()
        tokens, begins = self.encode_words(coded.dictionary)
        flat, ends = gather(tokens.astype("<u4"), begins, coded.indices.to_numpy())
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends[bounds] * 4), pa.py_buffer(flat)])

    def decode(self, packed: pa.Array) -> pa.Array:
        """Token texts joined by spaces, as the definition has no decoder of its own."""
        packed = packed.cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset:packed.offset + len(packed) + 1]
        raw = packed.buffers()[2]
        ids = np.frombuffer(raw, "<u4", (bounds[-1] - bounds[0]) // 4, bounds[0]) if raw else np.zeros(0, "<u4")
        lists = pa.LargeListArray.from_arrays(pa.array((bounds - bounds[0]) // 4), self.texts.take(pa.array(ids)))
        return pc.binary_join(lists.cast(pa.list_(pa.string())), " ")


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def token_ids(text: Column, definition: str) -> Column:
    """Tokens of a text as packed little-endian unsigned 32-bit integers, the layout of training shards.

    Null and empty texts have no tokens.  Special tokens written out in a text count as
    such.  Texts are worked through in slices, so memory follows the longest one.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        parts = [vocabulary(definition).encode(texts.slice(row, len(bounds) - 1)) for row, _, bounds in text_slices(texts)]
        return pa.concat_arrays(parts).cast(pa.binary()) if parts else pa.array([], pa.binary())
    return encode(text)


def decoded_text(ids: Column, definition: str) -> Column:
    """The text of packed tokens; null and no tokens give an empty text."""
    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        return vocabulary(definition).decode(packed)
    return decode(ids)


def tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Length and digests of every document's tokens and of the text they decode to."""
    definition = read_definition()
    coded = read_table(spark, root, "documents").select("doc_id", token_ids(F.col("text"), definition).alias("ids"))
    return (coded.withColumn("decoded", decoded_text(F.col("ids"), definition))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))
