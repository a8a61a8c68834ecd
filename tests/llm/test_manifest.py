"""The manifest and its proofs against trees that are built whole in memory."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bolla.llm.manifest import LEVELS, NODE, proof_digest, row_digest, verify, write_manifest


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The root over ``nodes`` and, for each, its siblings from the bottom up."""
    siblings, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [range(k, min(k + 2, len(nodes))) for k in range(0, len(nodes), 2)]
        for pair in pairs:
            for k in pair:
                for leaf in owners[k]:
                    siblings[leaf] += [nodes[other] for other in pair if other != k]
        owners = [sum((owners[k] for k in pair), []) for pair in pairs]
        nodes = [digest(*(nodes[k] for k in pair)) for pair in pairs]
    return nodes[0], siblings


def checked(spark, folder, rows, altered=()):
    """Verified rows (group, id), those in ``altered`` arriving with another digest."""
    leaves = [(g, i, digest(repr((g, i))), digest(repr((g, i)), "!" * ((g, i) in altered)), "x") for g, i in rows]
    table = spark.createDataFrame(leaves, "group string, id bigint, leaf string, received string, digest string")
    found = verify(spark, folder, write_manifest(table, folder)).withColumn("proof", proof_digest(F.col("way")))
    return found.collect()


def expected(rows):
    """(leaf, subroot, root, digest over the siblings) of every row."""
    groups = defaultdict(list)
    for group, i in rows:
        groups[group].append(i)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for group in order:
        leaves = [digest(repr((group, i))) for i in sorted(groups[group], key=lambda i: (i is not None, i or 0))]
        trees[group] = leaves, *tree(leaves)
    root, above = tree([trees[g][1] for g in order])
    return sorted(
        (leaf, trees[g][1], root, digest(*siblings, *rest))
        for g, rest in zip(order, above, strict=True)
        for leaf, siblings in zip(trees[g][0], trees[g][2], strict=True)
    )


@pytest.mark.parametrize(
    "sizes", [{"a": 1}, {None: 2, "": 1, "é": 3, "z": 5, "Z": 1}, {"a": (1 << LEVELS) + 1, None: 1 << LEVELS, "b": 2 * (1 << LEVELS) + 7}]
)
def test_proofs_equal_whole_trees(spark, tmp_path, sizes):
    rows = [(group, 3 * i - 5) for group, count in sizes.items() for i in range(count)]
    altered = set(rows[::5])
    found = checked(spark, str(tmp_path / "manifest"), rows, altered)
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == expected(rows)
    by_leaf = {digest(repr(row)): row for row in rows}
    assert all(r.verified == (by_leaf[r.leaf] not in altered) == (r.folded_root == r.root) for r in found)
    assert all(len(step.replace(NODE, "")) in (0, 64) for r in found[:20] for step in r.way)


def test_null_and_repeated_ids(spark, tmp_path):
    rows = [("a", None), ("a", 1), ("a", 1), ("a", 1), ("b", None)]
    found = checked(spark, str(tmp_path / "manifest"), rows)
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == expected(rows) and all(r.verified for r in found)


def test_a_missing_digest_is_not_verified(spark, tmp_path):
    table = spark.createDataFrame([("a", 1, digest("x"), None), ("a", 2, digest("y"), digest("y"))], "group string, id int, leaf string, received string")
    found = verify(spark, str(tmp_path / "m"), write_manifest(table, str(tmp_path / "m"))).collect()
    assert {(r.id, r.verified) for r in found} == {(1, False), (2, True)}


def test_empty_table(spark, tmp_path):
    assert checked(spark, str(tmp_path / "manifest"), []) == []


def test_row_digest(spark):
    row = spark.createDataFrame([(7, None, "é:1")], "a int, b string, c string")
    assert row.select(row_digest([F.col(c) for c in "abc"])).first()[0] == digest("1:7", "-", "4:é:1")
