"""Approximate nearest neighbours by cosine: a graph built by NN-descent and searched greedily.

Equal vectors are one node.  A first graph comes from random projections, which
deal the nodes into cells that are compared inside.  Then neighbours of
neighbours are joined, round by round: all nodes around a centre meet there,
and each learns of its nearest.  Only what is new since the last round is
compared, and only what a node's list has room for is passed on.  A search starts at the query's own node, and
each hop opens the best nodes found so far, until all of them are open.  All of
this runs on vectors of one byte per component, which cannot tell nearly equal
vectors apart.  So each query is also compared with the original vectors of all
nodes in its cells, and all that was found is ranked by exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.storage import checkpointed

DEGREE = 24
CELL = 1600
PROJECTIONS = 12
#: Rounds of joining end when no more than this share of the graph's links is new.
SETTLED = 0.001
BEAM = 160
#: In how many of the projections queries meet the original vectors of their cells.
EXACT_PROJECTIONS = 3
#: Decimals of a cosine; what differs beyond them is rounding, as between a vector and a multiple of it.
DIGITS = 12
#: The same for cosines of byte codes.
_CODE_DIGITS = 5
_QUERIES = 256
#: How many of a centre's other nodes each node there learns of.
_TOLD = 8
_LISTS = "node long, near array<long>, sim array<float>, opened array<boolean>"


def _whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of a partition sorted by ``key``, cut so that no key is spread over two frames."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        start = int(np.searchsorted(rest[key].to_numpy(), rest[key].iloc[-1])) if len(rest) else 0
        if start:
            yield rest.iloc[:start]
            rest = rest.iloc[start:]
    if rest is not None and len(rest):
        yield rest


def _by(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key)


def _unit(codes: pd.Series) -> np.ndarray:
    """Unit vectors of byte codes, a row each."""
    x = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1).astype(np.float32)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _lists(node: np.ndarray, near: np.ndarray, sim: np.ndarray, opened: np.ndarray) -> pd.DataFrame:
    """One row per run of equal nodes."""
    cuts = np.flatnonzero(np.diff(node)) + 1
    first = node[np.append(0, cuts)]
    return pd.DataFrame({"node": first} | {k: np.split(v, cuts) for k, v in (("near", near), ("sim", sim), ("opened", opened))})


def _nearest_of(lists: DataFrame, size: int) -> DataFrame:
    """Merge all lists of each node and keep the ``size`` nearest; among equally near ones, those already opened."""

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, "node"):
            node = np.repeat(rows["node"].to_numpy(), [len(x) for x in rows["near"]])
            near, sim, opened = (np.concatenate(list(rows[c])) for c in ("near", "sim", "opened"))
            order = np.lexsort((~opened.astype(bool), near, node))
            node, near, sim, opened = (v[order] for v in (node, near, sim, opened))
            once = np.ones(len(node), bool)
            once[1:] = (node[1:] != node[:-1]) | (near[1:] != near[:-1])
            node, near, sim, opened = (v[once] for v in (node, near, sim, opened))
            order = np.lexsort((near, ~opened.astype(bool), -sim, node))
            node, near, sim, opened = (v[order] for v in (node, near, sim, opened))
            starts = np.flatnonzero(np.diff(node, prepend=node[:1] - 1))
            rank = np.arange(len(node)) - np.repeat(starts, np.diff(np.append(starts, len(node))))
            best = rank < size
            yield _lists(*(v[best] for v in (node, near, sim, opened)))

    return _by(lists, "node").mapInPandas(merged, _LISTS)


def _told(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Compare all ``rows(node, code)`` and list for each its nearest others."""
    node, x = rows["node"].to_numpy(), _unit(rows["code"])
    sim = x @ x.T
    np.fill_diagonal(sim, -2)
    most = min(most, len(node) - 1)
    best = np.argpartition(-sim, max(most - 1, 0), axis=1)[:, :most]
    values = np.take_along_axis(sim, best, axis=1).round(_CODE_DIGITS)
    return pd.DataFrame(
        {"node": node, "near": list(node[best]), "sim": list(values), "opened": list(np.zeros(best.shape, bool))}
    )


def _placed(codes: DataFrame, projections: int, cell: int) -> DataFrame:
    """``(projection, cell, node, code, parts, part)``: nodes on the same side of a few random planes share a cell.

    Crowded cells have several parts, to which nodes are dealt by hash.
    """
    bits = max(0, ceil(log2(max(codes.count(), 1) / cell)))

    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _unit(batch["code"])
                planes = np.random.default_rng(0).normal(size=(x.shape[1], projections * bits)).astype(np.float32)
                side = (x @ planes > 0).reshape(len(x), projections, bits) @ (1 << np.arange(bits))
                for p in range(projections):
                    yield batch.assign(projection=p, cell=side[:, p].astype(np.int64))

    placed = codes.mapInPandas(sides, "node long, code binary, projection int, cell long")
    sizes = placed.groupBy("projection", "cell").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.select("projection", "cell", F.ceil(F.col("size") / (2 * cell)).alias("parts"))
    part = F.pmod(F.xxhash64("node", "projection"), F.col("parts"))
    return placed.join(sizes, ["projection", "cell"]).withColumn("part", part)


def _projected(codes: DataFrame, projections: int, cell: int, degree: int) -> DataFrame:
    """First lists: the nodes in each part of a cell are compared."""
    return _placed(codes, projections, cell).groupBy("projection", "cell", "part").applyInPandas(
        lambda rows: _told(rows, degree), _LISTS
    )


def _in_cells(nodes: DataFrame, codes: DataFrame, starts: DataFrame, most: int, cell: int = CELL) -> DataFrame:
    """``(node, other)``: the ``most`` nearest of all nodes that share a cell with each of ``starts(node)``, by original vectors.

    A start meets every part of its cell, so a crowded cell is searched whole.
    """
    placed = _placed(codes, EXACT_PROJECTIONS, cell).drop("code").join(nodes.select("node", "embedding"), "node")
    members = placed.select("projection", "cell", "part", "node", "embedding", F.lit(False).alias("asks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    asking = placed.join(starts, "node").select("projection", "cell", every, "node", "embedding", F.lit(True).alias("asks"))

    def nearest(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy(bool)
        x = np.stack(rows["embedding"])
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        node, other = rows["node"].to_numpy()[asks], rows["node"].to_numpy()[~asks]
        by_id = np.argsort(other)
        other, queries, members = other[by_id], x[asks], x[~asks][by_id]
        found = [pd.DataFrame({"node": node[:0], "other": node[:0], "sim": np.zeros(0)})]
        for i in range(0, len(queries), _QUERIES):
            sim = (queries[i : i + _QUERIES] @ members.T).round(DIGITS)
            best = np.argsort(-sim, axis=1, kind="stable")[:, :most]  # ties stay in order of id
            values = np.take_along_axis(sim, best, axis=1).ravel()
            found.append(pd.DataFrame({"node": np.repeat(node[i : i + _QUERIES], best.shape[1]), "other": other[best].ravel(), "sim": values}))
        return pd.concat(found, ignore_index=True)

    met = members.unionAll(asking).groupBy("projection", "cell", "part").applyInPandas(nearest, "node long, other long, sim double")
    met = met.groupBy("node", "other").agg(F.max("sim").alias("sim"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("sim"), "other"))
    return met.withColumn("rank", rank).filter(F.col("rank") <= most).select("node", "other")


def _all_opened(lists: DataFrame) -> DataFrame:
    return lists.withColumn("opened", F.transform("near", lambda _: F.lit(True)))


def _unopened(lists: DataFrame) -> tuple[int, int]:
    """How many entries are not opened, and how many there are."""
    new = F.size(F.filter("opened", lambda o: ~o))
    return tuple(lists.agg(F.coalesce(F.sum(new), F.lit(0)), F.coalesce(F.sum(F.size("near")), F.lit(0))).first())


def _around(graph: DataFrame, codes: DataFrame, degree: int) -> DataFrame:
    """``(centre, new, node, code, ...)``: the neighbours of each node and the nearest of those that it is a neighbour of.

    ``new`` tells whether the link between the two is not opened; what else ``codes`` has of a node follows.
    """
    edges = graph.select(F.col("node").alias("centre"), F.explode(F.arrays_zip("near", "sim", "opened")).alias("e"))
    edges = edges.select("centre", F.col("e.near").alias("node"), F.col("e.sim").alias("sim"), (~F.col("e.opened")).alias("new"))
    back = edges.select(F.col("node").alias("centre"), F.col("centre").alias("node"), "sim", "new")
    rank = F.row_number().over(Window.partitionBy("centre").orderBy(F.desc("sim"), "node"))
    back = back.withColumn("rank", rank).filter(F.col("rank") <= degree)
    both = edges.select("centre", "node", "new").unionAll(back.select("centre", "node", "new"))
    return both.join(codes, "node").select("centre", "new", *codes.columns)


def _met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the nodes of ``(centre, new, node, code, bound)`` around each centre and list what they learn.

    Two nodes that are both not new have met there before.  A node learns of
    up to ``_TOLD`` others, and only of those more similar than its ``bound``.
    """
    for rows in _whole_groups(batches, "centre"):
        centre, node, new = (rows[c].to_numpy() for c in ("centre", "node", "new"))
        order = np.lexsort((~new.astype(bool), node, centre))
        once = np.ones(len(order), bool)
        once[1:] = (np.diff(centre[order]) != 0) | (np.diff(node[order]) != 0)
        rows = rows.iloc[order[once]]
        centre, node, new, bound = (rows[c].to_numpy() for c in ("centre", "node", "new", "bound"))
        new, x = new.astype(bool), _unit(rows["code"])
        cuts = np.append(np.flatnonzero(np.diff(centre, prepend=centre[0] - 1)), len(centre))
        found = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a < 2 or not new[a:b].any():
                continue
            sim = (x[a:b] @ x[a:b].T).round(_CODE_DIGITS)
            sim[~(new[a:b, None] | new[a:b])] = -2
            np.fill_diagonal(sim, -2)
            best = np.argpartition(-sim, min(_TOLD, b - a - 1) - 1, axis=1)[:, :_TOLD]
            values = np.take_along_axis(sim, best, axis=1)
            who, which = np.nonzero(values > bound[a:b, None])
            found.append((node[a + who], node[a + best[who, which]], values[who, which]))
        told, near, sim = (np.concatenate(v) for v in zip(*found)) if found else (node[:0],) * 3
        if len(told):
            yield _lists(told, near, sim, np.zeros(len(told), bool))


def _descend(graph: DataFrame, codes: DataFrame, degree: int) -> DataFrame:
    """One round: nodes that share a neighbour are compared.  Links that are not new count as opened."""
    # what is no more similar than the last of a full list has no place in it
    bound = F.when(F.size("near") >= degree, F.array_min("sim")).alias("bound")
    bounded = codes.join(graph.select("node", bound), "node", "left").fillna(-2.0, "bound")
    told = _by(_around(graph, bounded, degree), "centre").mapInPandas(_met, _LISTS)
    return _nearest_of(_all_opened(graph).unionAll(told), degree)


def neighbour_graph(
    codes: DataFrame, degree: int = DEGREE, cell: int = CELL, projections: int = PROJECTIONS, settled: float = SETTLED
) -> DataFrame:
    """``(node, near, sim, opened)``: about the ``degree`` nearest nodes of each row of ``codes(node, code)``."""
    graph = checkpointed(_nearest_of(_projected(codes, projections, cell, degree), degree))
    new, links = _unopened(graph)
    while new > settled * links:
        graph = checkpointed(_descend(graph, codes, degree))
        new, links = _unopened(graph)
    return graph


def _search(graph: DataFrame, codes: DataFrame, starts: DataFrame, degree: int, beam: int) -> DataFrame:
    """Lists of the nearest nodes found from each of ``starts(node)``."""
    around = _around(graph, codes, degree).groupBy("centre")
    links = around.agg(F.collect_list("node").alias("near"), F.collect_list("code").alias("codes"))
    links = checkpointed(links.repartition("centre"))
    starts = checkpointed(starts.join(codes, "node"))
    opened = F.array(F.lit(False)).alias("opened")
    state = starts.select("node", F.array("node").alias("near"), F.array(F.lit(1.0).cast("float")).alias("sim"), opened)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            query = _unit(rows["code"]) if len(rows) else None
            sims = [(_unit(c) @ x).round(_CODE_DIGITS) for c, x in zip(rows["codes"], query)] if len(rows) else []
            yield pd.DataFrame(
                {"node": rows["node"], "near": rows["near"], "sim": sims, "opened": [np.zeros(len(s), bool) for s in sims]}
            )

    while _unopened(state)[0]:
        entries = state.select("node", F.explode(F.arrays_zip("near", "opened")).alias("e"))
        frontier = entries.filter("not e.opened").select("node", F.col("e.near").alias("centre"))
        asked = frontier.join(starts, "node").join(links, "centre").select("node", "code", "near", "codes")
        state = checkpointed(_nearest_of(_all_opened(state).unionAll(asked.mapInPandas(compared, _LISTS)), beam))
    return state


def _cosine(a: Column, b: Column) -> Column:
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def _bytes(embedding: Column) -> Column:
    """One signed byte per component, the largest at 127."""

    @F.pandas_udf("binary")
    def coded(vectors: pd.Series) -> pd.Series:
        return pd.Series([np.rint(v / np.abs(v).max() * 127).astype(np.int8).tobytes() for v in vectors], dtype=object)

    return coded(embedding)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, beam: int = BEAM) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest others of each row where ``is_query`` holds.

    ``vectors(vec_id, embedding)``; nearness is the cosine, ties go to the
    smaller vec_id; cosines that differ only by rounding are ties.  Vectors that are null, zero, of another length than most,
    or hold a null or non-finite component take no part.  Equal vectors are
    found through one node, which names as many of them as a result can hold.
    """
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    # adding zero makes -0.0 and 0.0 equal
    values = vectors.select("vec_id", is_query.alias("asks"), F.transform("embedding", lambda v: v.cast("double") + 0.0).alias("embedding"))
    values = values.filter(~F.exists("embedding", bad) & F.exists("embedding", lambda v: v != 0))
    length = values.agg(F.mode(F.size("embedding"), True)).first()[0]
    values = values.filter(F.size("embedding") == (length or 0))

    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    copies = values.withColumn("copy", rank).filter(F.col("copy") <= k + 1)
    nodes = copies.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("members"))
    nodes = checkpointed(nodes)
    codes = checkpointed(nodes.select("node", _bytes(F.col("embedding")).alias("code")))
    asked = values.filter("asks").join(nodes, "embedding").select(F.col("vec_id").alias("query_id"), "node")
    asked = checkpointed(asked)

    graph = neighbour_graph(codes)
    starts = asked.select("node").distinct()
    found = _search(graph, codes, starts, DEGREE, beam).select("node", F.explode("near").alias("other"))
    near = found.unionAll(_in_cells(nodes, codes, starts, k + 1)).distinct()
    own = nodes.select("node", F.col("embedding").alias("x"))
    others = nodes.select(F.col("node").alias("other"), F.col("embedding").alias("y"), "members")
    scored = near.join(own, "node").join(others, "other")
    scored = scored.select("node", _cosine(F.col("x"), F.col("y")).alias("score"), F.explode("members").alias("vec_id"))
    nearest_first = F.round("score", DIGITS).desc(), F.col("vec_id")
    best = F.row_number().over(Window.partitionBy("node").orderBy(*nearest_first))
    scored = scored.withColumn("place", best).filter(F.col("place") <= k + 1)
    results = asked.join(scored, "node").filter(F.col("query_id") != F.col("vec_id"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(*nearest_first))
    return results.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
