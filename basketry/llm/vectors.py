"""Near-duplicate embeddings by search in a robust-pruned neighbour graph.

Vectors fall into small cells around centroids, each into its two nearest, so
neighbouring cells overlap.  Every cell builds a graph of its own: a vector
keeps its nearest neighbours, less those that a closer neighbour already leads
to.  The union of a vector's neighbour lists joins the cells into one graph.
Every vector then searches it from the medoids nearest to it, and once near its
target goes on through all vectors in range, however many there are.  Cosines
are confirmed in double precision, and a sample of searches is audited against
a comparison with all vectors; a poor recall repeats the search with a wider beam,
and in the end compares each vector with all in the parts within reach.

A task holds one graph, so a graph has a bounded number of vectors.  Larger
tables are divided by coarse centroids, and a vector searches every part that
can hold a neighbour, by the angles involved.  Graphs are stored as rows, and a
shuffle brings them together with the vectors that search them, so the driver
holds centroids and sizes only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.batches import emit_rows
from basketry.operators.components import component_labels
from basketry.session import read_table, written

COSINE = 0.9
#: Vectors in one graph, about 800 bytes each at 64 dimensions.
PART = 100_000
#: Vectors that a cell should have and the most that one task takes; larger cells are dealt out at random.
CELL, LARGEST_CELL = 1_000, 4_000
#: Neighbours that a vector keeps in a cell, candidates for them, and how much shorter a detour must be to replace one.
DEGREE, CANDIDATES, DETOUR = 24, 96, 1.2
#: Vectors that the centroids are fitted on, and searches that are audited.
SAMPLE, AUDITED = 20_000, 200
BEAMS, RECALL = (16, 64, 256), 0.98

#: Vectors in a stored row of a graph, and the fewest searches that a graph is sent to a task for.
BLOCK, SEARCHES = 4_096, 5_000

UNIT = "vec_id long, unit array<double>"
#: Rows of a graph, or of searches in it where neighbours is null; numbers as arrays' bytes.
BLOCKS = "part long, block int, ids binary, vectors binary, neighbours binary, many binary, medoids binary"


def unit_vectors(table: DataFrame) -> DataFrame:
    """vec_id, unit: vectors of length one; null and zero vectors and those with null or non-finite parts are left out."""

    def start():
        def compute(ids, vectors):
            rows = []
            for vec_id, vector in zip(ids, vectors, strict=True):
                if vector and None not in vector:
                    v = np.array(vector, float)
                    largest = np.abs(v).max()
                    if np.isfinite(largest) and largest > 0:
                        v = v / largest
                        rows.append((vec_id, v / np.sqrt(v @ v)))
            return zip(*rows, strict=True) if rows else ([], [])

        return compute

    return emit_rows(table, ["vec_id", "embedding"], UNIT, start)


def centroids(sample: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of a sample by spherical k-means."""
    chosen = sample[np.random.default_rng(0).permutation(len(sample))[:k]]
    for _ in range(rounds):
        home = (sample @ chosen.T).argmax(axis=1)
        sums = np.zeros_like(chosen)
        np.add.at(sums, home, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        chosen = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), chosen)
    return chosen


def pruned_neighbours(vectors: np.ndarray) -> list[np.ndarray]:
    """Positions of each vector's neighbours: nearest first, without those that a kept one already leads to."""
    n, found = len(vectors), []
    width = min(CANDIDATES, n - 1)
    if width < 1:
        return [np.zeros(0, np.int64)] * n
    for begin in range(0, n, 128):
        rows = np.arange(begin, min(begin + 128, n))
        near = vectors[rows] @ vectors.T
        near[np.arange(len(rows)), rows] = -np.inf
        near_ids = np.argpartition(-near, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, near_ids, axis=1)
        order = np.argsort(-near, axis=1)
        near_ids, near = np.take_along_axis(near_ids, order, axis=1), np.take_along_axis(near, order, axis=1)
        far = np.sqrt(np.maximum(2 - 2 * near, 0))
        own = vectors[near_ids]
        between = np.sqrt(np.maximum(2 - 2 * own @ own.transpose(0, 2, 1), 0))
        open_, kept = np.ones_like(near_ids, bool), np.zeros_like(near_ids, bool)
        at = np.arange(len(rows))
        for _ in range(DEGREE):
            pick, some = open_.argmax(axis=1), open_.any(axis=1)
            kept[at[some], pick[some]] = True
            open_ &= DETOUR * between[at, pick] > far
            open_[at, pick] = False
        found += [ids[keep] for ids, keep in zip(near_ids, kept, strict=True)]
    return found


@dataclass
class Graph:
    """One searchable part: vectors, their neighbours' positions one after the other, and the medoids where searches start."""

    ids: np.ndarray
    vectors: np.ndarray
    neighbours: np.ndarray
    #: Where each vector's neighbours begin, and the end of the last.
    begins: np.ndarray
    medoids: np.ndarray

    @classmethod
    def joined(cls, blocks: list[tuple[bytes, ...]]) -> Graph:
        """The graph stored in rows, each (ids, vectors, neighbours, many, medoids)."""
        ids, vectors, neighbours, many, medoids = (
            np.concatenate([np.frombuffer(one, kind) for one in column])
            for column, kind in zip(zip(*blocks, strict=True), (np.int64, float, np.int32, np.int32, np.int64), strict=True)
        )
        return cls(ids, vectors.reshape(len(ids), -1), neighbours.astype(np.int64), np.concatenate([[0], np.cumsum(many, dtype=np.int64)]), medoids)

    def around(self, at: np.ndarray) -> np.ndarray:
        """Distinct neighbours of the vectors at some positions."""
        many = self.begins[at + 1] - self.begins[at]
        first = self.begins[at] - np.cumsum(many) + many
        return np.unique(self.neighbours[np.repeat(first, many) + np.arange(many.sum())])

    def search(self, query: np.ndarray, beam: int | None, seen: np.ndarray) -> np.ndarray:
        """Positions of all vectors found within range of ``query``, without a beam by comparing all; ``seen`` is scratch space, all False."""
        if beam is None:
            return np.flatnonzero(self.vectors @ query >= COSINE)
        starts = self.medoids[np.argsort(-(self.vectors[self.medoids] @ query))[:4]]
        found, scores, open_ = starts, self.vectors[starts] @ query, np.ones(len(starts), bool)
        seen[starts] = True
        while True:
            best = np.sort(scores)[-beam] if len(scores) > beam else -np.inf
            ahead = open_ & (scores >= min(best, COSINE - 0.05))
            ahead &= (scores >= best) | (scores >= COSINE - 0.05)
            if not ahead.any():
                break
            open_[ahead] = False
            reached = self.around(found[ahead])
            new = reached[~seen[reached]]
            seen[new] = True
            found = np.concatenate([found, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            open_ = np.concatenate([open_, np.ones(len(new), bool)])
        seen[found] = False
        return found[scores >= COSINE]


def _cells(parts: DataFrame, sizes: DataFrame) -> dict[int, np.ndarray]:
    """Centroids of the cells of each part, fitted on a sample of it."""

    def fit(pdf):
        import pandas as pd

        sample = np.vstack(pdf.sort_values("vec_id")["unit"].to_numpy())
        cells = centroids(sample, max(1, -(-int(pdf["n"].iloc[0]) // CELL)))
        return pd.DataFrame({"part": pdf["part"].iloc[:1].to_numpy(), "cells": [cells.tobytes()], "k": [len(cells)]})

    share = F.ceil(F.lit(SAMPLE) / F.col("n") * 1_000_000)
    sample = parts.join(F.broadcast(sizes.select("part", "n")), "part").where(F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(1_000_000)) < share)
    fitted = sample.select("part", "n", "vec_id", "unit").groupBy("part").applyInPandas(fit, "part long, cells binary, k int")
    return {r["part"]: np.frombuffer(bytes(r["cells"])).reshape(r["k"], -1) for r in fitted.collect()}


def _build(parts: DataFrame, sizes: DataFrame) -> DataFrame:
    """The graphs over all parts, stored as rows of ``BLOCKS``."""
    held = parts.sparkSession.sparkContext.broadcast(_cells(parts, sizes))

    def assign():
        def compute(ids, parts, units):
            if not ids:
                return [], [], [], []
            vectors, own, rows, cells = np.array(units), np.array(parts), [], []
            for part in np.unique(own):
                at = np.flatnonzero(own == part)
                two = np.argsort(-(vectors[at] @ held.value[part].T), axis=1)[:, :2]
                rows.append(np.repeat(at, two.shape[1]))
                cells.append(two.ravel())
            at = np.concatenate(rows)
            return np.array(ids)[at], own[at], np.concatenate(cells), [units[k] for k in at]

        return compute

    schema = "vec_id long, part long, cell int, unit array<double>"
    members = written(emit_rows(parts, ["vec_id", "part", "unit"], schema, assign), "cells")
    deals = members.groupBy("part", "cell").agg(F.ceil(F.count(F.lit(1)) / LARGEST_CELL).alias("deals"))
    dealt = members.join(F.broadcast(deals), ["part", "cell"]).withColumn("deal", F.pmod(F.xxhash64("vec_id", "cell"), "deals"))

    def link(pdf):
        import pandas as pd

        ids = pdf["vec_id"].to_numpy()
        lists = pruned_neighbours(np.vstack(pdf["unit"].to_numpy()))
        return pd.DataFrame({"part": pdf["part"].to_numpy(), "vec_id": ids, "near": [ids[near] for near in lists]})

    lists = dealt.groupBy("part", "cell", "deal").applyInPandas(link, "part long, vec_id long, near array<long>")
    union = lists.groupBy("part", "vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def assemble(pdf):
        import pandas as pd

        pdf = pdf.sort_values("vec_id")
        part, ids, vectors = int(pdf["part"].iloc[0]), pdf["vec_id"].to_numpy(), np.vstack(pdf["unit"].to_numpy())
        one = np.repeat(np.arange(len(ids)), pdf["near"].map(len))
        other = np.searchsorted(ids, np.concatenate([np.zeros(0, np.int64), *pdf["near"]]))
        # Edges lead both ways: a vector that is nobody's neighbour could not be reached.
        edges = np.unique(np.concatenate([one * len(ids) + other, other * len(ids) + one]))
        begins = np.searchsorted(edges, np.arange(len(ids) + 1) * len(ids))
        neighbours, many = (edges % len(ids)).astype(np.int32), np.diff(begins).astype(np.int32)
        medoids = np.unique((vectors @ held.value[part].T).argmax(axis=0)).astype(np.int64)
        rows = []
        for block, a in enumerate(range(0, len(ids), BLOCK)):
            b = min(a + BLOCK, len(ids))
            arrays = ids[a:b], vectors[a:b], neighbours[begins[a] : begins[b]], many[a:b], medoids[: 0 if a else None]
            rows.append((part, block, *(array.tobytes() for array in arrays)))
        return pd.DataFrame(rows, columns=["part", "block", "ids", "vectors", "neighbours", "many", "medoids"])

    whole = parts.select("part", "vec_id", "unit").join(union, ["part", "vec_id"])
    return written(whole.groupBy("part").applyInPandas(assemble, BLOCKS), "vector-graphs")


def _sampled(units: DataFrame, size: int, most: int) -> np.ndarray:
    share = min(1.0, most / max(size, 1))
    rows = units.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(np.ceil(share * 1_000_000))).select("unit").collect()
    return np.array([r["unit"] for r in (rows or units.limit(1).collect())])


FOUND = "vec_id long, n long, u long, v long"


def _search(units: DataFrame, size: int, graphs: DataFrame, reach: list[tuple[int, np.ndarray, float]], beam: int | None) -> DataFrame:
    """vec_id, n: neighbours of each vector in a graph; u, v: edges that join them, no more than connect them.

    ``reach`` has each part's number, its centre and the cosine to it below
    which nothing has a neighbour there.  The searches in a part are dealt out
    over several tasks, each with a copy of the graph.
    """
    context = units.sparkSession.sparkContext
    each = min(PART, max(SEARCHES, size * len(reach) // (2 * context.defaultParallelism)))
    copies = -(-size // each)
    held = context.broadcast(reach)

    def send():
        def compute(ids, units):
            rows = []
            if ids:
                ids, vectors = np.array(ids, np.int64), np.array(units)
                for part, centre, least in held.value:
                    within = np.flatnonzero(vectors @ centre >= least)
                    for copy in range(min(copies, len(within))):
                        at = within[copy::copies]
                        rows.append((part * copies + copy, 2**31 - 1, ids[at].tobytes(), vectors[at].tobytes(), None, None, None))
            return zip(*rows, strict=True) if rows else [[]] * 7

        return compute

    def start():
        group, blocks, graph = None, [], None
        seen = parent = np.zeros(0)

        def roots(at: np.ndarray) -> np.ndarray:
            while True:
                up = parent[at]
                if (up == at).all():
                    return at
                at = up

        def compute(groups, *columns):
            nonlocal group, blocks, graph, seen, parent
            rows = []
            for own, ids, vectors, *rest in zip(groups, *columns, strict=True):
                if own != group:
                    group, blocks, graph = own, [], None
                if rest[0] is not None:
                    blocks.append((ids, vectors, *rest))
                    continue
                if graph is None:
                    graph, blocks = Graph.joined(blocks), []
                    seen, parent = np.zeros(len(graph.ids), bool), np.arange(len(graph.ids))
                ids = np.frombuffer(ids, np.int64)
                for vec_id, query in zip(ids.tolist(), np.frombuffer(vectors).reshape(len(ids), -1), strict=True):
                    near = graph.search(query, beam, seen)
                    near = near[graph.ids[near] != vec_id]
                    if len(near):
                        rows.append((vec_id, len(near), vec_id, int(graph.ids[near[0]])))
                        tops = np.unique(roots(near))
                        parent[near] = parent[tops] = tops[0]
                        rows += [(vec_id, 0, int(graph.ids[tops[0]]), int(graph.ids[top])) for top in tops[1:]]
            return zip(*rows, strict=True) if rows else ([], [], [], [])

        return compute

    copied = graphs.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    copied = copied.withColumn("part", F.col("part") * copies + F.col("copy")).drop("copy")
    both = copied.unionByName(emit_rows(units, ["vec_id", "unit"], BLOCKS, send))
    met = both.repartitionByRange(len(reach) * copies, "part").sortWithinPartitions("part", "block")
    return emit_rows(met, ["part", "ids", "vectors", "neighbours", "many", "medoids"], FOUND, start)


def audited_recall(units: DataFrame, counts: DataFrame, size: int) -> float:
    """Share of its links that was found for a vector, against a comparison with every vector: the mean over a sample.

    Each vector counts alike, so a large group's many links do not hide what small groups lose.
    """
    share = int(np.ceil(min(1.0, AUDITED / max(size, 1)) * 1_000_000))
    sample = units.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_000)) < share)
    rows = sample.join(counts, "vec_id", "left").select("vec_id", "unit", F.coalesce("n", F.lit(0)).alias("n")).collect()
    if not rows:
        return 1.0
    held = units.sparkSession.sparkContext.broadcast(np.array([r["unit"] for r in rows]))

    def start():
        def compute(units):
            if not units:
                return [], []
            linked = (np.array(units) @ held.value.T >= COSINE).sum(axis=0)
            return np.arange(len(linked), dtype=np.int32), linked

        return compute

    true = emit_rows(units, ["unit"], "at int, n long", start).groupBy("at").agg(F.sum("n").alias("n")).collect()
    shares = [min(1.0, rows[r["at"]]["n"] / (r["n"] - 1)) for r in true if r["n"] > 1]
    return float(np.mean(shares)) if shares else 1.0


def near_duplicate_vectors(table: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id, kept: vectors linked by a cosine of 0.9 or more.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest vec_id that links lead to, and ``kept`` marks that vector.
    Vectors that are null, zero or hold null or non-finite parts link with
    nothing.  All must have one dimension; ``vec_id`` is unique.  Other columns
    are ignored.
    """
    units = written(unit_vectors(table), "unit-vectors")
    size = units.count()
    alone = table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not size:
        return alone
    parts = written(_parts(units, size), "vector-parts")
    sizes = written(parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("cosine").alias("low"), F.first("centre").alias("centre")), "part-sizes")
    reach = []
    for row in sizes.collect():
        widest = min(np.pi, np.arccos(np.clip(row["low"], -1, 1)) + np.arccos(COSINE) + 1e-6)
        reach.append((row["part"], np.array(row["centre"]), float(np.cos(widest)) - 1e-9))
    graphs = _build(parts, sizes)
    for beam in (*BEAMS, None):
        found = written(_search(units, size, graphs, reach, beam), "vector-links")
        counts = written(found.groupBy("vec_id").agg(F.sum("n").alias("n")), "link-counts")
        if beam is None or audited_recall(units, counts, size) >= RECALL:
            break
    labels = component_labels(found.select("u", "v"))
    component = F.coalesce("component", "vec_id")
    return (
        table.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(labels.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )


def _parts(units: DataFrame, size: int) -> DataFrame:
    """Adds part, centre and cosine (to it): parts around coarse centroids, the too large ones dealt out."""
    coarse = centroids(_sampled(units, size, SAMPLE), -(-size // PART))
    held = units.sparkSession.sparkContext.broadcast(coarse)

    def start():
        def compute(ids, units):
            if not ids:
                return [], [], [], [], []
            cosines = np.array(units) @ held.value.T
            part = cosines.argmax(axis=1)
            return ids, units, part, list(held.value[part]), cosines.max(axis=1)

        return compute

    schema = UNIT + ", part long, centre array<double>, cosine double"
    placed = emit_rows(units, ["vec_id", "unit"], schema, start)
    deals = placed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / PART).alias("deals"))
    deal = F.pmod(F.xxhash64("vec_id"), "deals")
    return placed.join(F.broadcast(deals), "part").withColumn("part", F.col("part") + deal * len(coarse)).drop("deals")


def run_near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
