"""The tree of digests against one built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from plinth.llm.manifest import record_digest, verified_rows

ROWS = "ident long, source string, leaf string, found string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels_above(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def fold(levels, at, node, siblings):
    for level in levels[:-1]:
        first = at - at % 16
        before, after = level[first:at], level[at + 1:first + 16]
        siblings += before + after
        node, at = digest("".join([*before, node, *after])), at // 16
    return node


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 2, "": 1, "B": 16, "a": 17, "é": 300}, {"a": 5000, "b": 4096, "c": 4097}])
def test_every_row_matches_a_plain_tree(spark, sizes):
    rows = {source: [(i, source, digest(f"{source}{i}"), digest(f"{source}{i}" + "x" * (i % 5 == 0))) for i in range(n)] for source, n in sizes.items()}
    trees = {source: levels_above([r[2] for r in own]) for source, own in rows.items()}
    over = levels_above([trees[source][-1][0] for source in sizes])
    expected = set()
    for place, source in enumerate(sizes):
        for at, (ident, _, leaf, found) in enumerate(rows[source]):
            siblings = []
            top = fold(over, place, fold(trees[source], at, found, siblings), siblings)
            root = over[-1][0]
            expected.add((ident, leaf, trees[source][-1][0], root, digest("".join(siblings)), top, top == root))
    table = spark.createDataFrame([r for own in rows.values() for r in reversed(own)], ROWS)
    assert {tuple(r) for r in verified_rows(table).collect()} == expected


def test_repeated_rows_nulls_and_empty_tables(spark):
    same = digest("x")
    rows = [(None, None, same, same), (1, None, same, same), (1, None, same, same), (1, "s", same, digest("y"))]
    got = verified_rows(spark.createDataFrame(rows, ROWS)).collect()
    assert len({r.root for r in got}) == 1
    assert sorted((str(r.ident), r.verified) for r in got) == [("1", False), ("1", True), ("1", True), ("None", True)]
    assert verified_rows(spark.createDataFrame([], ROWS)).count() == 0


def test_record_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(7, None, "-", "é:1")], "a long, b string, c string, d string").select(record_digest(*map(F.col, "abcd"))).first()
    assert row[0] == digest("1:7-1:-4:é:1")
