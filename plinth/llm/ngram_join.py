"""Near-duplicate texts by an exact Jaccard join over word n-grams.

The n-grams of the corpus have one global order: rare ones by their hash, then
the most frequent ones by rising document count.  That order is cut vertically
into fragments.  A text's rarest n-grams (its prefix) find the pairs that can
reach the threshold; the fragments of both texts are then intersected
separately, and the partial overlaps are summed per pair.

Work follows the number of different texts, not of pairs:

* texts with equal sets are one node, so exact copies are never paired;
* n-grams that the same texts share count once, as one family of texts;
* the texts of a family are first compared with one of them only, and what turns
  out to be linked becomes one component;
* texts of families that still touch several components are compared with another
  member of each family, and linked to the likeliest of these;
* only what is left after that is paired, and only
  across components: first the likeliest pair of each two components, then all
  pairs of those still apart.  That step is complete, so no component misses a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.graph import connected_components, merge_components
from plinth.llm.repeats import drop_repeats
from plinth.llm.words import SPACED, hash_words, list_column, mix, shingle_set, text_slices
from plinth.session import checkpoint_root
from plinth.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
# Size of the table of frequent n-grams; it only shapes the order, so any size gives the same links.
FREQUENT_NGRAMS = 1 << 19
FRAGMENTS = 8
# Most rows of the broadcast tables of hashed ids that preselect rows for a join.
ID_SLOTS = 1 << 21
SKETCH_WORDS = 32
FIRST_WORDS = 6
# Texts of so many n-grams fill that sketch, so they have a wide one as well.
LONG_TEXT = 2048
WIDE_SKETCH_WORDS = 512
# A task hands on fragments of about so many n-grams at once.
HELD_NGRAMS = 1 << 18
# So many earlier families of a text are remembered to tell whether a pair has been met.
EARLIER_FAMILIES = 32


def _sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(column):
        words, bounds = hash_words(data, offsets, SPACED)
        for i in range(len(bounds) - 1):
            yield shingle_set(words[bounds[i]:bounds[i + 1]], n)


def _all_sets(column: pa.Array, n: int) -> np.ndarray:
    """The sets of all texts one after another, held in memory only once."""
    # A word and its separator take two bytes at least; memory that stays unused is never taken.
    out, used = np.empty(column.nbytes // 2 + len(column), np.uint64), 0
    for grams in _sets(column, n):
        out[used:used + len(grams)] = grams
        used += len(grams)
    return out[:used]


def _node(grams: np.ndarray) -> int | None:
    """Identity of a set: a hash of its sorted members."""
    if not len(grams):
        return None
    spread = mix(grams ^ np.uint64(0x5851F42D4C957F2D))
    return int(mix(np.array([spread.sum(dtype=np.uint64) + np.uint64(len(grams))]))[0].view(np.int64))


def _sketch(grams: np.ndarray, words: int) -> np.ndarray:
    """One bit per hash slot: whether an odd number of n-grams falls there."""
    if not words:
        return np.zeros(0, np.uint64)
    slots = (grams >> np.uint64(7)).astype(np.int64) & (64 * words - 1)
    return np.packbits((np.bincount(slots, minlength=64 * words) & 1).astype(np.uint8)).view(np.uint64)


def _hint(frequent: np.ndarray) -> np.ndarray:
    """Which leading bits frequent n-grams have, to spare most others the search."""
    hint = np.zeros(1 << 22, bool)
    hint[(frequent >> np.uint64(42)).astype(np.int64)] = True
    return hint


def _ordered(grams: np.ndarray, frequent: np.ndarray, rank: np.ndarray, hint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The set in the global order, and its keys in that order."""
    keys = grams >> np.uint64(1)
    maybe = np.flatnonzero(hint[(grams >> np.uint64(42)).astype(np.int64)])
    if len(maybe):
        at = np.minimum(np.searchsorted(frequent, grams[maybe]), len(frequent) - 1)
        known = frequent[at] == grams[maybe]
        keys[maybe[known]] = rank[at[known]] + np.uint64(1 << 63)
    order = np.argsort(keys, kind="stable")
    return grams[order], keys[order]


def frequent_ngrams(docs: DataFrame, text: str, n: int, most: int = FREQUENT_NGRAMS) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams (sorted) and their ranks by document count.

    Every text is counted.  An n-gram that only one text of a batch holds is left
    out of that batch's count, which keeps the table of counts small.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = _all_sets(batch.column(0), n)
            grams.sort()
            grams = grams[1:][grams[1:] == grams[:-1]]  # lets go of all others before the next copy is made
            grams, more = np.unique(grams, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(more.astype(np.int64) + 1)], ["gram", "texts"])

    top = (docs.select(F.col(text)).mapInArrow(count, "gram long, texts long")
           .groupBy("gram").agg(F.sum("texts").alias("texts"))
           .orderBy(F.desc("texts"), "gram").limit(most).select("gram").toArrow())
    grams = top.column(0).to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], np.arange(len(grams), 0, -1).astype(np.uint64)[order]


def _profiles(order: Broadcast, n: int, percent: int) -> Callable:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, rank = order.value
        hint = _hint(frequent)
        for batch in batches:
            sizes, nodes, prefixes, sketches, wides = [], [], [], [], []
            for grams in _sets(batch.column(1), n):
                size = len(grams)
                ordered, _ = _ordered(grams, frequent, rank, hint)
                sizes.append(size)
                nodes.append(_node(grams))
                prefixes.append(ordered[:size - (size * percent + 99) // 100 + 1] if size else grams)
                sketches.append(_sketch(grams, SKETCH_WORDS))
                wides.append(_sketch(grams, WIDE_SKETCH_WORDS if size >= LONG_TEXT else 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 list_column(prefixes), list_column(sketches), list_column(wides)],
                ["id", "text_key", "size", "node", "prefix", "sketch", "wide"])
    return profile


def _fragments(order: Broadcast, n: int) -> Callable:
    cuts = (np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 63) // (FRAGMENTS - 1)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, rank = order.value
        hint = _hint(frequent)
        nodes, numbers, parts, held = [], [], [], 0

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(numbers, pa.int32()), list_column(parts)], ["node", "fragment", "grams"])

        for batch in batches:
            for grams in _sets(batch.column(0), n):
                ordered, keys = _ordered(grams, frequent, rank, hint)
                node = _node(grams)
                for i, part in enumerate(np.split(ordered, np.searchsorted(keys, cuts))):
                    if len(part):
                        nodes.append(node)
                        numbers.append(i)
                        parts.append(part)
                held += len(grams)
                if held > HELD_NGRAMS:
                    yield table()
                    nodes, numbers, parts, held = [], [], [], 0
        yield table()
    return cut


def _flipped(i: int) -> Column:
    return F.bit_count(F.col("sa")[i].bitwiseXOR(F.col("sb")[i]))


def _apart(a: str = "sa", b: str = "sb") -> Column:
    """The least number of n-grams that only one of a and b has.

    Every n-gram flips one bit of its text's sketch, so two sketches differ in at
    most as many bits as the sets have n-grams apart.
    """
    flipped = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(flipped, F.lit(0), lambda total, bits: total + bits)


def _distance() -> Column:
    return (_apart() / (F.col("na") + F.col("nb"))).alias("distance")


def _near(apart: Column, percent: int) -> Column:
    return apart * (100 + percent) <= (F.col("na") + F.col("nb")) * (100 - percent)


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches of a and b still allow the threshold.

    The first words of the sketches settle most pairs.  Only these are written out
    one by one: a longer condition would be too large for the JVM to compile.
    """
    first = sum((_flipped(i) for i in range(1, FIRST_WORDS)), _flipped(0))
    return ((F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent)
            & _near(first, percent) & _near(_apart(), percent))


def _narrowed(pairs: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """The pairs less those of long texts whose wide sketches rule a link out."""
    wide = facts.filter(F.size("wide") > 0)
    return (pairs.join(wide.select(F.col("node").alias("a"), F.col("wide").alias("wa")), "a", "left")
            .join(wide.select(F.col("node").alias("b"), F.col("wide").alias("wb")), "b", "left")
            .filter(F.coalesce(_near(_apart("wa", "wb"), percent), F.lit(True))).select(*pairs.columns))


def _pairs_across(texts: DataFrame, family: list[str], percent: int) -> DataFrame:
    """The pairs of texts from different components that share a family and may link.

    Two texts often share dozens of families.  Their pair comes from the first of
    them only; it can come again where a text is in over EARLIER_FAMILIES families.
    """
    in_order = Window.partitionBy("node").orderBy("key").rowsBetween(-EARLIER_FAMILIES, -1)
    texts = texts.withColumn("key", F.xxhash64(*family)).withColumn("earlier", F.collect_list("key").over(in_order))

    def side(x: str) -> DataFrame:
        return texts.select(*family, *(F.col(name).alias(short + x) for name, short in (
            ("node", ""), ("component", "c"), ("id", "i"), ("size", "n"), ("sketch", "s"), ("earlier", "e"))))

    return (side("a").join(side("b"), family)
            .filter((F.col("ca") < F.col("cb")) & _may_link(percent) & ~F.arrays_overlap("ea", "eb"))
            .select("ca", "cb", _distance(), "a", "b", "na", "nb", "ia", "ib"))


def _verified(docs: DataFrame, ident: str, text: str, pairs: DataFrame, cut: Callable, percent: int) -> DataFrame:
    """The pairs (a, b, na, nb, ia, ib) that reach the threshold."""
    ids = pairs.select(F.explode(F.array("ia", "ib")).alias("id"))
    slots = ids.select(F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS)).alias("slot")).distinct()
    parts = (docs.select(F.col(text).alias("text"), F.pmod(F.xxhash64(F.col(ident)), F.lit(ID_SLOTS)).alias("slot"))
             .join(F.broadcast(slots), "slot", "left_semi").select("text")
             .mapInArrow(cut, "node long, fragment int, grams array<long>"))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    parts = parts.join(nodes, "node", "left_semi").dropDuplicates(["node", "fragment"]).checkpoint()
    left = parts.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("ga"))
    right = parts.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("gb"))
    return (pairs.join(left, "a").join(right, ["b", "fragment"])
            .groupBy("a", "b", "na", "nb").agg(F.sum(F.size(F.array_intersect("ga", "gb"))).alias("both"))
            .filter(F.col("both") * 100 >= (F.col("na") + F.col("nb") - F.col("both")) * percent)
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, ident: str = "doc_id", text: str = "text",
                          n: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row per row of ``docs``: its id, n_shingles, component_id and text_key.

    Two texts are linked when the Jaccard similarity of their sets of n-word
    shingles is at least ``percent`` / 100; component_id is the smallest id that
    links lead to.  A text of fewer than n words is one shingle.  Null and
    wordless texts have no shingles and stand alone.  Repeated rows fall into one
    component; a row without an id takes its component's id, or null if it has
    none.  Only ``ident`` and ``text`` are read, so other columns can't clash.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    # At most FREQUENT_NGRAMS entries at every corpus size, sent to the workers once for all steps.
    order = spark.sparkContext.broadcast(frequent_ngrams(docs, text, n))
    id_type = docs.schema[ident].dataType.simpleString()
    base = (docs.select(F.col(ident).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
            .mapInArrow(_profiles(order, n, percent),
                        f"id {id_type}, text_key long, size long, node long, prefix array<long>, sketch array<long>, wide array<long>")
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    whole = (base.filter("node is not null").groupBy("node")
             .agg(F.min("id").alias("id"), F.min("size").alias("size")))
    # One profile per node.  Only rows that may have exact copies are moved to find it.
    copied = (base.filter("node is not null").groupBy("node").agg(F.min("row").alias("kept"), F.count("*").alias("n"))
              .filter("n > 1").select("node", "kept"))
    slot = F.pmod("node", F.lit(ID_SLOTS))
    slots = copied.select(slot.alias("slot")).distinct()
    profiles = base.filter("node is not null").withColumn("slot", slot).select("slot", "node", "row", "prefix")
    held = (profiles.join(F.broadcast(slots), "slot", "left_anti").select("node", "prefix")
            .unionByName(profiles.join(F.broadcast(slots), "slot", "left_semi").join(copied, "node", "left")
                         .filter("kept is null or kept = row").select("node", "prefix")))
    by_gram = Window.partitionBy("gram")
    family = ["first", "last", "texts"]
    shared = (held.select("node", F.explode("prefix").alias("gram"))
              .withColumn("first", F.min("node").over(by_gram)).withColumn("last", F.max("node").over(by_gram))
              .withColumn("texts", F.bit_xor(F.xxhash64("node")).over(by_gram))
              .filter(F.col("first") != F.col("last")).select(*family, "node").distinct().checkpoint())
    facts = base.filter("node is not null").select("node", "id", "size", "sketch", "wide").join(
        whole.select(F.col("node").alias("_node"), F.col("id").alias("_id")),
        (F.col("node") == F.col("_node")) & F.col("id").eqNullSafe(F.col("_id")), "left_semi").dropDuplicates(["node"])
    facts = facts.join(shared.select("node").distinct(), "node", "left_semi").checkpoint()
    one = facts.select(F.col("node").alias("a"), F.col("id").alias("ia"), F.col("size").alias("na"), F.col("sketch").alias("sa"))
    two = facts.select(F.col("node").alias("b"), F.col("id").alias("ib"), F.col("size").alias("nb"), F.col("sketch").alias("sb"))
    wanted = ["a", "b", "na", "nb", "ia", "ib"]
    cut = _fragments(order, n)

    stars = shared.filter("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    stars = stars.join(one, "a").join(two, "b").filter(_may_link(percent)).select(*wanted)
    stars = _narrowed(stars, facts, percent).checkpoint()
    labels = connected_components(_verified(docs, ident, text, stars, cut, percent))

    by_family = Window.partitionBy(*family)

    def still_open() -> DataFrame:
        """The texts of families that touch several components."""
        return (shared.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
                .withColumn("low", F.min("component").over(by_family))
                .withColumn("high", F.max("component").over(by_family))
                .filter("low != high").select(*family, "node", "component"))

    texts = still_open()
    drawn = F.min_by(F.struct("node", "component"), F.xxhash64("node")).alias("centre")
    found = (texts.join(texts.groupBy(*family).agg(drawn), family).filter("component != centre.component")
             .select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct()
             .join(one, "a").join(two, "b").filter(_may_link(percent))
             .groupBy("b").agg(F.min(F.struct(_distance(), *wanted)).alias("pair")).select("pair.*").select(*wanted))
    found = _narrowed(found, facts, percent).checkpoint()
    labels = merge_components(labels, _verified(docs, ident, text, found, cut, percent))

    rest = (_pairs_across(still_open().join(facts.drop("wide"), "node"), family, percent).distinct()
            .join(stars.select("a", "b"), ["a", "b"], "left_anti")
            .join(stars.select(F.col("a").alias("b"), F.col("b").alias("a")), ["a", "b"], "left_anti"))
    rest = _narrowed(rest, facts, percent).checkpoint()
    if not rest.isEmpty():
        likely = (rest.groupBy("ca", "cb").agg(F.min(F.struct("distance", *wanted)).alias("pair"))
                  .select("pair.*").select(*wanted).checkpoint())
        labels = merge_components(labels, _verified(docs, ident, text, likely, cut, percent))
        rest = (rest.select(*wanted).join(likely, ["a", "b"], "left_anti")
                .join(labels.select(F.col("node").alias("a"), F.col("component").alias("ca")), "a", "left")
                .join(labels.select(F.col("node").alias("b"), F.col("component").alias("cb")), "b", "left")
                .filter(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select(*wanted).checkpoint())
    if not rest.isEmpty():
        labels = merge_components(labels, _verified(docs, ident, text, rest, cut, percent))

    smallest = (whole.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
    ids = smallest.groupBy("component").agg(F.min("id").alias("component_id"))
    member = smallest.join(ids, "component").select("node", "component_id")
    return (base.select("id", "text_key", "size", "node").join(member, "node", "left")
            .select(F.col("id").alias(ident), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"), "text_key"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def drop_near_duplicates(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` less all but one document of each near-duplicate group.

    The document with the group's smallest id stays.  Rows without words stay:
    they are linked with nothing.  Of rows repeated with one id and text, one stays.
    Otherwise a group in which no row has an id stays whole, for lack of a document to keep.
    """
    spare = (near_duplicate_groups(docs, ident, text)
             .filter(F.col("component_id").isNotNull() & ~F.col(ident).eqNullSafe(F.col("component_id")))
             .select(F.col(ident).alias("_spare_id"), F.col("text_key").alias("_spare_text")))
    once = drop_repeats(docs, ident, text)
    return once.join(spare, F.col(ident).eqNullSafe(F.col("_spare_id"))
                     & (F.xxhash64(F.col(text)) == F.col("_spare_text")), "left_anti")
