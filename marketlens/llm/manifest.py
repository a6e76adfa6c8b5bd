"""A Merkle manifest of a dataset: one root that changes with any row, and a proof for each row.

Rows are the leaves of a tree for each source, and the roots of the sources are
the leaves of a last tree.  A parent keeps a copy of its hash state from before
each child.  To see what a changed child makes of the parent, hashing resumes
from that state with the new child and those to its right; what lies to the left
is never hashed again.

A tree is built from groups of neighbouring nodes, three levels at a time.  So a
group never holds more than 4,096 nodes, however many rows a source has, and
going up leaves one node for each group.  Going down, each group is told the path
from its top to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.storage import checkpointed

FANOUT = 16
#: Levels that one group builds.
LEVELS = 3
GROUP = FANOUT**LEVELS
_HEX = 64
_NODE = "tree string, place long, n long, hash string"
_PATH = "array<struct<slot:int,children:binary>>"


class Parent:
    """A node over up to ``FANOUT`` children, given by their digests in hexadecimal."""

    def __init__(self, children: bytes):
        self.children, self.states = children, []
        state = sha256()
        for i in range(0, len(children), _HEX):
            self.states.append(state.copy())
            state.update(children[i : i + _HEX])
        self.digest = state.hexdigest().encode()

    def with_child(self, slot: int, child: bytes) -> bytes:
        """The digest if ``child`` stood at ``slot``."""
        state = self.states[slot].copy()
        state.update(child + self.children[(slot + 1) * _HEX :])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return self.children[: slot * _HEX] + self.children[(slot + 1) * _HEX :]


def _levels(hashes: list[bytes], n: int) -> list[list[Parent]]:
    """The levels over the nodes of a group, in a tree whose lowest level has ``n`` nodes."""
    levels: list[list[Parent]] = []
    while n > 1 and len(levels) < LEVELS:
        levels.append([Parent(b"".join(hashes[i : i + FANOUT])) for i in range(0, len(hashes), FANOUT)])
        hashes, n = [p.digest for p in levels[-1]], -(-n // FANOUT)
    return levels


def _path(levels: list[list[Parent]], place: int) -> list[tuple[int, Parent]]:
    """From a node of the group upward: its slot, and the parent that it is in."""
    return [(place // FANOUT**i % FANOUT, parents[place // FANOUT ** (i + 1)]) for i, parents in enumerate(levels)]


def _group(table: pa.Table) -> tuple[pa.Table, list[bytes], int]:
    table = table.sort_by("place")
    return table, [h.encode() for h in table["hash"].to_pylist()], table["n"][0].as_py()


def _top(table: pa.Table) -> pa.Table:
    """The node that a group leaves for the next levels."""
    table, hashes, n = _group(table)
    levels = _levels(hashes, n)
    top = levels[-1][0].digest if levels else hashes[0]
    row = {"tree": table["tree"][0].as_py(), "place": table["place"][0].as_py() // GROUP, "n": -(-n // GROUP), "hash": top.decode()}
    return pa.Table.from_pylist([row])


def _grouped(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / GROUP).alias("group"))


def _built(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, and those that its groups leave, again and again until each tree has one."""
    tables, most = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        tables.append(checkpointed(_grouped(tables[-1]).applyInArrow(_top, _NODE)))
        most = -(-most // GROUP)
    return tables


def _told(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``(tree, place, hash, path)`` of each node, given the paths of the nodes that its groups leave."""

    def told(group: pa.Table, top: pa.Table) -> pa.Table:
        table, hashes, n = _group(group)
        levels, rest = _levels(hashes, n), top["path"][0].as_py()
        paths = [[{"slot": s, "children": p.children} for s, p in _path(levels, i)] + rest for i in range(len(hashes))]
        kind = pa.list_(pa.struct([("slot", pa.int32()), ("children", pa.binary())]))
        return table.select(["tree", "place", "hash"]).append_column("path", pa.array(paths, kind))

    groups = above.select(F.col("tree").alias("tree"), F.col("place").alias("group"), "path").groupBy("tree", "group")
    return checkpointed(_grouped(nodes).cogroup(groups).applyInArrow(told, f"tree string, place long, hash string, path {_PATH}"))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, from 0, in each ``tree`` by ``order``, and the tree's number of rows ``n``.

    Rows are dealt in ranges, so no tree has to fit into a task; only the sizes
    of the ranges are added up.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = checkpointed(ranges.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}))
    starts = ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    numbered = ranges.join(starts, ["tree", "part"])
    return numbered.withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in text)), 256)


def dataset_manifest(rows: DataFrame, with_proofs: bool = True) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof_sha256, folded_root, proof)`` for every row.

    ``rows(doc_id, source, leaf, found)`` holds the digest of each row as it was
    recorded, ``leaf``, and as it is found now.  Leaves are ordered by doc_id in
    each source (repeated ids by digest), sources by their UTF-8 bytes with null
    first.  ``proof`` lists the siblings on the way to the root, and
    ``proof_sha256`` is their digest.  ``folded_root`` is what the row, as found,
    makes of the root; it equals ``root`` if the row is unchanged.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    leaves = _numbered(rows.select(tree, "doc_id", F.col("leaf").alias("hash"), "found"), "doc_id", "hash", "found")
    leaves = checkpointed(leaves)
    by_source = _built(leaves)
    tops = by_source[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash")
    tops = checkpointed(_numbered(tops, "source"))
    over_all = _built(tops)

    above = over_all[-1].select("tree", "place", "hash", F.array().cast(_PATH).alias("path"))
    root = (above.first() or {"hash": None})["hash"]
    for nodes in over_all[-2::-1]:
        above = _told(nodes, above)
    above = above.join(tops.select("place", "source", F.col("hash").alias("subroot")), "place")
    subroots = above.select(F.col("source").alias("tree"), "subroot")
    above = above.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "path")
    for nodes in by_source[-2:0:-1]:
        above = _told(nodes, above)
    above = above.join(subroots, "tree")

    def proved(group: pa.Table, top: pa.Table) -> pa.Table:
        table, hashes, n = _group(group)
        levels, subroot = _levels(hashes, n), top["subroot"][0].as_py()
        rest = [(step["slot"], Parent(step["children"])) for step in top["path"][0].as_py()]
        out = []
        for i, (doc_id, leaf, found) in enumerate(zip(*(table[c].to_pylist() for c in ("doc_id", "hash", "found")))):
            folded, siblings = found.encode(), []
            for slot, parent in _path(levels, i) + rest:
                folded = parent.with_child(slot, folded)
                siblings.append(parent.siblings(slot))
            proof = b"".join(siblings)
            listed = [proof[j : j + _HEX].decode() for j in range(0, len(proof), _HEX)] if with_proofs else None
            out.append((doc_id, leaf, subroot, sha256(proof).hexdigest(), folded.decode(), listed))
        names = ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root", "proof"]
        types = [pa.int64(), *[pa.string()] * 4, pa.list_(pa.string())]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, zip(*out), types)})

    result = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string, proof array<string>"
    groups = above.groupBy("tree", F.col("place").alias("group"))
    found = _grouped(leaves).cogroup(groups).applyInArrow(proved, result)
    found = found.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", "proof")
    return found if with_proofs else found.drop("proof")
