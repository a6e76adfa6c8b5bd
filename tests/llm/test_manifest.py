"""The manifest against a tree built in one piece; the rows are made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketlens.llm import manifest
from marketlens.llm.manifest import dataset_manifest, row_digest


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def _folded(levels, place, node):
    """Siblings of a node up to the root, and the root if ``node`` stood there."""
    siblings = []
    for level in levels[:-1]:
        first = place // 16 * 16
        run, slot = level[first : first + 16], place - first
        siblings += run[:slot] + run[slot + 1 :]
        node = _digest(*run[:slot], node, *run[slot + 1 :])
        place //= 16
    return siblings, node


@pytest.mark.parametrize("sizes", [{None: 1, "é": 5000, "a": 17, "Z": 16}, {"only": 300}, {"one": 1}, {f"s{i:02}": 1 for i in range(40)}])
def test_manifest_equals_one_tree(spark, sizes):
    leaves = {s: [_digest(str(s), str(i)) for i in range(n)] for s, n in sizes.items()}
    rows = [(i, s, leaf, _digest("changed") if i % 7 == 3 else leaf) for s in leaves for i, leaf in enumerate(leaves[s])]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, found string").repartition(5, "leaf")
    trees = {s: _tree(leaves[s]) for s in sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))}
    top = _tree([t[-1][0] for t in trees.values()])
    expected = {}
    for place, (source, tree) in enumerate(trees.items()):
        for i, leaf in enumerate(leaves[source]):
            inner, node = _folded(tree, i, _digest("changed") if i % 7 == 3 else leaf)
            outer, node = _folded(top, place, node)
            expected[leaf] = (i, tree[-1][0], top[-1][0], _digest(*inner, *outer), node, inner + outer)
    found = dataset_manifest(table).collect()
    assert len(found) == len(rows)
    assert {r.leaf: (r.doc_id, r.subroot, r.root, r.proof_sha256, r.folded_root, r.proof) for r in found} == expected


def test_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(1, "s", "a" * 64, "a" * 64)] * 3, "doc_id long, source string, leaf string, found string")
    found = dataset_manifest(table).collect()
    assert [(r.doc_id, r.folded_root == r.root) for r in found] == [(1, True)] * 3
    assert dataset_manifest(table.limit(0)).count() == 0


def test_row_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, "é"), (2, None), (3, "-")], "id long, text string")
    found = {r[0]: r[1] for r in rows.select("id", row_digest(F.col("id"), F.col("text"))).collect()}
    assert found == {1: _digest("1:1", "2:é"), 2: _digest("1:2", "-"), 3: _digest("1:3", "1:-")}


def test_a_parent_resumes_before_the_changed_child():
    children = [_digest(str(i)) for i in range(5)]
    parent = manifest.Parent("".join(children).encode())
    for slot in range(5):
        changed = [*children[:slot], _digest("new"), *children[slot + 1 :]]
        assert parent.with_child(slot, _digest("new").encode()).decode() == _digest(*changed)
