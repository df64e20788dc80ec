"""A manifest of a dataset as a tree of digests, and checks of single rows against its root.

Rows are the leaves.  Each source has a tree of its own: every 16 consecutive nodes hash to
one, level by level, until one is left; the sources' roots are joined in the same way.  A row is
checked by folding its digest up this tree.  Parents keep a copy of the hash state before
each child, so folding resumes there and hashes only the replacement and what follows it.

Blocks of 4,096 consecutive nodes are worked through as one row each, three levels at a time:
no task holds a whole source, and a source of any size takes a few small stages.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.operators.ranking import global_rank
from plinth.session import checkpoint_root

FAN = 16
LEVELS = 3
BLOCK = FAN ** LEVELS
SIBLINGS = "array<struct<before:string,after:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of all fields in turn: ``-`` for null, else the length in bytes, a colon and the value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


class Subtree:
    """The levels above up to 4,096 digests, with the hash state before every node."""

    def __init__(self, digests: list[str], whole: bool):
        """``whole``: the nodes are a whole tree, which ends at one node; else three levels are built."""
        self.nodes, self.states = [list(digests)], []
        while len(self.nodes[-1]) > 1 if whole else len(self.states) < LEVELS:
            states, parents = [], []
            for at in range(0, len(self.nodes[-1]), FAN):
                state = sha256()
                for digest in self.nodes[-1][at:at + FAN]:
                    states.append(state.copy())
                    state.update(digest.encode())
                parents.append(state.hexdigest())
            self.states.append(states)
            self.nodes.append(parents)

    def siblings(self, at: int) -> list[tuple[str, str]]:
        """Per level, the digests before and after the node that leads to leaf ``at``."""
        out = []
        for nodes in self.nodes[:-1]:
            first = at - at % FAN
            out.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + FAN])))
            at //= FAN
        return out

    def fold(self, at: int, digest: str, siblings: list[tuple[str, str]]) -> str:
        """The top node if leaf ``at`` had this digest."""
        for states, (_, after) in zip(self.states, siblings):
            digest = resume(states[at], digest, after)
            at //= FAN
        return digest


def resume(state, digest: str, after: str) -> str:
    state = state.copy()
    state.update(digest.encode())
    state.update(after.encode())
    return state.hexdigest()


def top_node(digests: list[str], whole: bool) -> str:
    return Subtree(digests, whole).nodes[-1][0]


def ways_up(digests: list[str], whole: bool, above: list) -> list[list[tuple[str, str]]]:
    """For each node its siblings on all levels up to the root."""
    tree = Subtree(digests, whole)
    above = [(level["before"], level["after"]) for level in above]
    return [tree.siblings(at) + above for at in range(len(digests))]


def folded(digests: list[str], found: list[str], whole: bool, above: list) -> list[tuple[str, str]]:
    """For each leaf the digest of its siblings and the root that its found digest leads to."""
    tree = Subtree(digests, whole)
    resumed = [(sha256(level["before"].encode()), level["after"]) for level in above]
    beyond = "".join(level["before"] + level["after"] for level in above).encode()
    out = []
    for at, digest in enumerate(found):
        siblings = tree.siblings(at)
        proof = sha256("".join(before + after for before, after in siblings).encode())
        proof.update(beyond)
        digest = tree.fold(at, digest, siblings)
        for state, after in resumed:
            digest = resume(state, digest, after)
        out.append((proof.hexdigest(), digest))
    return out


def in_blocks(nodes: DataFrame, *more: str) -> DataFrame:
    """Rows of up to 4,096 consecutive nodes of one tree; ``nodes`` has tree, place (from 0), size (of the tree) and digest."""
    return (nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "size")
            .agg(F.array_sort(F.collect_list(F.struct("place", "digest", *more))).alias("nodes"))
            .withColumn("whole", F.col("size") <= BLOCK).checkpoint())


def climb(blocks: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of all stages up to one node a tree, and these nodes; ``largest`` is the size of the largest tree."""
    stages = [blocks]
    while True:
        nodes = stages[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                                  F.udf(top_node, "string", useArrow=True)("nodes.digest", "whole").alias("digest"))
        largest = -(-largest // BLOCK)
        if largest <= 1:
            return stages, nodes
        stages.append(in_blocks(nodes))


def descend(stages: list[DataFrame], ways: DataFrame, *more: str) -> DataFrame:
    """The siblings above every node of the lowest stage; ``ways`` has those above the trees' top nodes."""
    up = F.udf(ways_up, f"array<{SIBLINGS}>", useArrow=True)
    for blocks in reversed(stages):
        ways = (blocks.join(ways.withColumnRenamed("place", "block"), ["tree", "block"])
                .withColumn("node", F.explode(F.arrays_zip("nodes", up("nodes.digest", "whole", "above").alias("ways"))))
                .select("tree", F.col("node.nodes.place").alias("place"), F.col("node.nodes.digest").alias("digest"),
                        F.col("node.ways").alias("above"), *more))
    return ways


def verified_rows(rows: DataFrame) -> DataFrame:
    """Check every row of a dataset against the root of its manifest.

    ``rows`` has ident, source, leaf (the digest listed in the manifest) and found (the
    row's digest now).  Leaves stand by ident within their source, sources by name; nulls come first, and equal
    idents stand by leaf.  Returns ident, leaf, subroot (of the source), root, proof (digest
    of all siblings up to the root), folded_root (what ``found`` leads to) and
    verified: whether that is the root.  No rows give no rows.
    """
    checkpoint_root(rows.sparkSession)
    ranked = global_rank(rows.select("ident", "source", "leaf", "found"), [F.col(c).asc_nulls_first() for c in ("source", "ident", "leaf", "found")])
    sources = ranked.groupBy("source").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = global_rank(sources, [F.col("first")], "tree").withColumnRenamed("source", "name")
    count, largest = sources.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    leaves = (ranked.join(sources, F.col("source").eqNullSafe(F.col("name")))
              .select("tree", (F.col("rank") - F.col("first")).alias("place"), "size", F.col("leaf").alias("digest"), "ident", "found"))
    stages, subroots = climb(in_blocks(leaves, "ident", "found"), largest)
    over, root = climb(in_blocks(subroots.select(
        F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(count).alias("size"), "digest")), count)
    ways = descend(over, root.select("tree", "place", F.col("digest").alias("root"), F.array().cast(SIBLINGS).alias("above")), "root")
    ways = ways.select((F.col("place") + 1).alias("tree"), F.lit(0).alias("place"), F.col("digest").alias("subroot"), "root", "above")
    ways = descend(stages[1:], ways, "subroot", "root").select("tree", F.col("place").alias("block"), "subroot", "root", "above")
    fold = F.udf(folded, "array<struct<proof:string,folded_root:string>>", useArrow=True)
    return (stages[0].join(ways, ["tree", "block"])
            .withColumn("row", F.explode(F.arrays_zip("nodes", fold("nodes.digest", "nodes.found", "whole", "above").alias("checks"))))
            .select(F.col("row.nodes.ident").alias("ident"), F.col("row.nodes.digest").alias("leaf"), "subroot", "root",
                    F.col("row.checks.proof").alias("proof"), F.col("row.checks.folded_root").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
