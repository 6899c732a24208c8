"""Groups of similar embeddings: exact k-means that skips the centroids a vector can't be nearest to.

All arithmetic is on whole numbers, so the result depends neither on the
order of the rows nor on how they are partitioned.  Centroids live on the
driver with their whole history.  A vector keeps its distance to its own
centroid and to the second nearest, and the round in which each was measured.
In a later round those distances can be wrong by no more than the straight
line from where a centroid was then to where it is now, which is shorter than
the sum of its steps.  Where even that can't change the nearest centroid, the
vector stays; any other vector is measured again, first against its own
centroid and then against all.

Every round stores the vectors with their clusters in the shared folder.  Only
vectors that moved count in the new centroids: they are added to one cluster's
sum and taken from another's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from basketry.session import read_table, written

#: Components are cut to this size either way, so that a squared distance fits 64 bits.
LARGEST = 1 << 27
#: Below this size, sums of squares are exact in double precision, up to 1,000 dimensions.
EXACT = 1 << 20
FAR = np.iinfo(np.int64).max
#: Share by which a bound has to hold, well above what rounding takes from a square root.
MARGIN = 1e-9

#: A vector, its cluster now and before, and its squared distances to the nearest and second nearest centroid with the rounds they date from.
STATE = (
    "vec_id long, point array<int>, cluster int, before int, "
    "distance long, distance_round int, second long, second_round int"
)


def whole_points(vectors: DataFrame, dimensions: int = 64, scale: int = 256) -> DataFrame:
    """vec_id, point: floor(scale * x) of every component; vectors of other lengths or with null or non-finite components are left out.

    Components of 2^27 or more count as 2^27, so that distances stay whole 64-bit numbers.
    """
    x = F.col("embedding")
    usable = ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    scaled = F.transform(
        x, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    )
    return vectors.where(F.size(x) == dimensions).where(usable).select("vec_id", scaled.alias("point"))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every centroid, as 64-bit whole numbers."""
    if max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) < EXACT:
        p, c = points.astype(float), centroids.astype(float)
        return ((p * p).sum(axis=1)[:, None] - 2 * (p @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class Assignment:
    """Assigns points to the last of a history of centroids, given what earlier rounds measured."""

    def __init__(self, history: np.ndarray):
        self.centroids, self.now = history[-1], len(history) - 1
        #: From round r to now, centroid c moved moved[r, c], and some centroid other than c moved others[r, c].
        self.moved = np.sqrt(((history.astype(float) - history[-1]) ** 2).sum(axis=2))
        self.others = np.zeros_like(self.moved)
        for c in range(history.shape[1]):
            self.others[:, c] = np.delete(self.moved, c, axis=1).max(axis=1, initial=0)

    def unsure(self, cluster, distance, distance_round, second, second_round) -> np.ndarray:
        """Points that another centroid could have come as near to as their own."""
        upper = np.sqrt(distance) + self.moved[distance_round, cluster]
        lower = np.sqrt(second) - self.others[second_round, cluster]
        return upper * (1 + MARGIN) + MARGIN >= lower * (1 - MARGIN)

    def measure_own(self, points, cluster, distance, distance_round, rows) -> None:
        distance[rows] = ((points[rows] - self.centroids[cluster[rows]]) ** 2).sum(axis=1)
        distance_round[rows] = self.now

    def update(self, points, cluster, distance, distance_round, second, second_round, settle: bool) -> None:
        """Brings the arrays up to date in place; with ``settle``, every distance to the own centroid as well."""
        open_ = np.flatnonzero(self.unsure(cluster, distance, distance_round, second, second_round))
        self.measure_own(points, cluster, distance, distance_round, np.arange(len(points)) if settle else open_)
        open_ = open_[self.unsure(*(a[open_] for a in (cluster, distance, distance_round, second, second_round)))]
        if len(open_):
            every = squared_distances(points[open_], self.centroids)
            nearest = every.argmin(axis=1)
            at = np.arange(len(open_))
            cluster[open_], distance[open_] = nearest, every[at, nearest]
            every[at, nearest] = FAR
            second[open_] = every.min(axis=1)
            distance_round[open_] = second_round[open_] = self.now


def assigned(state: DataFrame, history: np.ndarray, settle: bool = False) -> DataFrame:
    """``state`` with every vector in the cluster of its nearest centroid, the smaller number on a tie."""
    schema = to_arrow_schema(_parse_datatype_string(STATE))
    dimensions = history.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assignment = Assignment(history)
        for batch in batches:
            points = batch.column("point").flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)
            cluster, *measured = (
                batch.column(name).to_numpy(zero_copy_only=False).copy()
                for name in ("cluster", "distance", "distance_round", "second", "second_round")
            )
            before = cluster.copy() if assignment.now else np.full_like(cluster, -1)
            assignment.update(points, cluster, *measured, settle)
            columns = [batch.column("vec_id"), batch.column("point"), *map(pa.array, (cluster, before, *measured))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return state.mapInArrow(run, STATE)


def add_moves(state: DataFrame, sums: np.ndarray, counts: np.ndarray) -> None:
    """Adds the vectors that changed their cluster to its sums and counts and takes them from those of the one before."""
    clusters, dimensions = sums.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row for each cluster, its last column the number of vectors; a last row takes what came from nowhere.
        change = np.zeros((clusters + 1, dimensions + 1), np.int64)
        for batch in batches:
            points = batch.column("point").flatten().to_numpy().reshape(-1, dimensions)
            for name, sign in (("cluster", 1), ("before", -1)):
                to = batch.column(name).to_numpy()
                np.add.at(change[:, :-1], to, sign * points.astype(np.int64))
                np.add.at(change[:, -1], to, sign)
        cluster, component = np.nonzero(change[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(component), pa.array(change[cluster, component])], names=["cluster", "component", "change"]
        )

    moved = state.where("cluster <> before").select("point", "cluster", "before")
    changes = moved.mapInArrow(run, "cluster long, component long, change long")
    for cluster, component, change in changes.groupBy("cluster", "component").agg(F.sum("change")).collect():
        if component == dimensions:
            counts[cluster] += change
        else:
            sums[cluster, component] += change


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The points whose ids have the smallest hashes; all of them if there are fewer than ``clusters``."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r[0] for r in points.orderBy(order, "point").limit(clusters).select("point").collect()], np.int64)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, dimensions: int = 64, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every usable vector, stored, and the final centroids.

    ``vectors`` has vec_id and embedding; further columns are ignored.  See
    ``whole_points`` for what is usable.  Repeated rows count as often as they
    occur.  Centroids are as many as ``clusters``, or as the usable vectors if
    those are fewer; one that no vector is nearest to stays where it is.  The
    driver holds clusters * (rounds + 1) centroids and no vectors.
    """
    points = whole_points(vectors, dimensions, scale)
    centroids = first_centroids(points, clusters, seed)
    zero, long_zero = F.lit(0).cast("int"), F.lit(0).cast("long")
    state = points.select(
        "vec_id", "point", zero.alias("cluster"), zero.alias("before"), long_zero.alias("distance"),
        zero.alias("distance_round"), long_zero.alias("second"), zero.alias("second_round"),
    )
    if not len(centroids):
        return state.select("vec_id", "cluster", "distance"), np.zeros((0, dimensions), np.int64)
    history = centroids[None]
    sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
    for _ in range(rounds):
        state = written(assigned(state, history), "clusters")
        add_moves(state, sums, counts)
        means = sums // np.maximum(counts, 1)[:, None]
        history = np.concatenate([history, np.where(counts[:, None] > 0, means, history[-1])[None]])
    last = assigned(state, history, settle=True).select("vec_id", "cluster", "distance")
    return written(last, "clustered"), history[-1]


def run_cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster and distance, with the sum of distances and a digest of the centroid."""
    found, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    # One row a centroid, so small at any number of vectors.
    about = spark.createDataFrame(
        [(i, sums.get(i), sum(sums.values()), ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid string",
    )
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )
