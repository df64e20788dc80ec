"""Benchmark decontamination: which documents repeat passages of test items.

A test item is cut into windows of ten consecutive words.  Finding a window in a
document is a set join with full containment, so one shingle of the window is a
sufficient prefix: its rarest one in the corpus.  Documents are joined on those
prefix shingles, the shingle's place bounds where the window can lie, and the
words there are then compared one by one.

Documents are hashed once.  A bitmap of fixed size holds the shingles of all
items, so only stretches that items may share leave the scan; the join is exact
whatever the bitmap lets through, and neither side has to fit into memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.words import ALPHANUMERIC, gram_hashes, hash_words, list_column, text_slices
from plinth.session import checkpoint_root
from plinth.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 4
# Bits of the bitmap that preselects stretches of documents (8 MB).
BITMAP_BITS = 1 << 26


def _rows(column: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(column):
        words, bounds = hash_words(data, offsets, ALPHANUMERIC)
        for i in range(len(bounds) - 1):
            yield words[bounds[i]:bounds[i + 1]]


def _windows(size: int, shingle: int) -> Callable:
    """One row per item, window and shingle of the window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, windows, grams, places = [], [], [], []
            for item, words in zip(batch.column(0).to_pylist(), _rows(batch.column(1)), strict=True):
                if not len(words):
                    continue
                length = min(size, len(words))
                hashed = gram_hashes(words, min(shingle, length))
                for start in range(len(words) - length + 1):
                    for place in range(length - min(shingle, length) + 1):
                        items.append(item)
                        windows.append(words[start:start + length])
                        grams.append(int(hashed[start + place].view(np.int64)))
                        places.append(place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, batch.schema.field(0).type), list_column(windows), pa.array(grams, pa.int64()), pa.array(places, pa.int32())],
                ["item", "window", "gram", "place"])
    return cut


def _stretches(bitmap: np.ndarray, lengths: list[int]) -> Callable:
    """Per document its word count and the stretches of words that may lie in items."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, starts, parts, per_row = [], [], [], [0]
            for _, data, offsets in text_slices(batch.column(2)):
                words, bounds = hash_words(data, offsets, ALPHANUMERIC)
                counts.append(np.diff(bounds))
                edge = np.zeros(len(words) + 2, np.int32)
                row_end = np.repeat(bounds[1:], np.diff(bounds))
                for n in lengths:
                    grams = gram_hashes(words, n)
                    slot = grams & np.uint64(BITMAP_BITS - 1)
                    found = np.flatnonzero((bitmap[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1))
                    found = found[found + n <= row_end[found]]
                    np.add.at(edge, found, 1)
                    np.add.at(edge, found + n, -1)
                covered = np.cumsum(edge)[:len(words)] > 0
                fresh = np.zeros(len(words) + 1, bool)
                fresh[bounds] = True
                first = np.flatnonzero(covered & (fresh[:-1] | ~np.append(False, covered[:-1])))
                last = np.flatnonzero(covered & (fresh[1:] | ~np.append(covered[1:], False))) + 1
                owner = np.searchsorted(bounds, first, "right") - 1
                starts.extend((first - bounds[owner]).tolist())
                parts.extend(words[a:b] for a, b in zip(first, last, strict=True))
                per_row.extend((per_row[-1] + np.cumsum(np.bincount(owner, minlength=len(bounds) - 1))).tolist())
            runs = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), list_column(parts)], ["start", "words"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), pa.ListArray.from_arrays(pa.array(per_row, pa.int32()), runs)],
                ["id", "text_key", "n_words", "runs"])
    return scan


def _places(lengths: list[int], reach: int) -> Callable:
    """Every shingle of every stretch, with the words up to ``reach`` - 1 around it."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, spots, grams, before, near = [], [], [], [], []
            for row, start, values in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                words = np.array(values, np.int64).view(np.uint64)
                for n in lengths:
                    if len(words) < n:
                        continue
                    for at, gram in enumerate(gram_hashes(words, n).view(np.int64).tolist()):
                        rows.append(row)
                        spots.append(start + at)
                        grams.append(gram)
                        before.append(min(at, reach - 1))
                        near.append(words[max(0, at - reach + 1):at + reach])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(spots, pa.int64()), pa.array(grams, pa.int64()), pa.array(before, pa.int32()), list_column(near)],
                ["row", "spot", "gram", "before", "near"])
    return spread


def contamination(docs: DataFrame, items: DataFrame, ident: str = "doc_id", text: str = "text",
                  item_ident: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """How far each row of ``docs`` repeats the test ``items``.

    Returns one row per row of ``docs``: its id, n_words, n_hit (words inside any
    occurrence of a window), items (sorted ids, as strings, of the items with an
    occurring window) and text_key.  An item shorter than a window is one window;
    null and wordless items have none.  Null texts have no words.  Items without
    an id count for n_hit but are not listed.  Repeated rows are judged alike, and
    with no items every document is clean.
    """
    checkpoint_root(docs.sparkSession)
    shingle = min(SHINGLE_WORDS, window)
    id_type = docs.schema[ident].dataType.simpleString()
    item_type = items.schema[item_ident].dataType.simpleString()
    cut = (items.select(F.col(item_ident).alias("item"), F.col(item_text).alias("text"))
           .mapInArrow(_windows(window, shingle), f"item {item_type}, window array<long>, gram long, place int").checkpoint())
    lengths = sorted(r[0] for r in cut.select(F.least(F.size("window"), F.lit(shingle))).distinct().collect())
    slot = F.col("gram").bitwiseAND(F.lit(BITMAP_BITS - 1))
    filled = (cut.groupBy(F.shiftright(slot, 6).alias("at"))
              .agg(F.expr("bit_or(shiftleft(1L, CAST(gram & 63 AS INT)))").alias("bits")).toArrow())
    bitmap = np.zeros(BITMAP_BITS // 64, np.uint64)
    bitmap[filled.column(0).to_numpy().astype(np.int64)] = filled.column(1).to_numpy().astype(np.int64).view(np.uint64)

    base = (docs.select(F.col(ident).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
            .mapInArrow(_stretches(bitmap, lengths),
                        f"id {id_type}, text_key long, n_words long, runs array<struct<start:long,words:array<long>>>")
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    places = (base.filter(F.size("runs") > 0).select("row", F.explode("runs").alias("run"))
              .select("row", "run.start", "run.words")
              .mapInArrow(_places(lengths, window), "row long, spot long, gram long, before int, near array<long>").checkpoint())

    # The prefix of a window: its rarest shingle.  A shingle no document holds rules the window out.
    held = places.groupBy("gram").agg(F.count("*").alias("n"))
    prefixes = (cut.select("window", "gram", "place").distinct().join(held, "gram", "left")
                .groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram", "place")).alias("p"))
                .filter("p.n > 0").select("window", "p.gram", "p.place"))
    found = (places.join(prefixes, "gram")
             .filter((F.col("before") >= F.col("place"))
                     & (F.size("near") - F.col("before") >= F.size("window") - F.col("place")))
             .filter(F.expr("slice(near, before - place + 1, size(window)) = window"))
             .select("row", (F.col("spot") - F.col("place")).alias("start"), F.size("window").alias("length"), "window")
             .checkpoint())
    hits = (found.select("row", F.explode(F.expr("sequence(start, start + length - 1)")).alias("word")).distinct()
            .groupBy("row").agg(F.count("*").alias("n_hit")))
    listed = (found.select("row", "window").distinct().join(cut.select("window", "item").distinct(), "window")
              .groupBy("row").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")))
    return (base.select("row", "id", "text_key", "n_words").join(hits, "row", "left").join(listed, "row", "left")
            .select(F.col("id").alias(ident), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), "text_key"))


def remove_contaminated(docs: DataFrame, items: DataFrame, ident: str = "doc_id", text: str = "text",
                        item_ident: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no window of a test item occurs."""
    hit = (contamination(docs, items, ident, text, item_ident, item_text).filter("n_hit > 0")
           .select(F.col(ident).alias("_hit_id"), F.col("text_key").alias("_hit_text")))
    return docs.join(hit, docs[ident].eqNullSafe(hit["_hit_id"])
                     & (F.xxhash64(docs[text]) == hit["_hit_text"]), "left_anti")


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of the documents table by the benchmark table."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "items")
