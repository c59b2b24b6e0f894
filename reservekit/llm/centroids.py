"""Clusters of vectors around centroids, in exact integers.

Every vector keeps its dot products with all centroids beside it. When a round
has moved the centroids, only the components that changed are multiplied again
and added to the stored products, from which the nearest centroid follows. All
numbers are integers, so results do not depend on how rows are spread over tasks.

What passes through the Spark driver is one row of sums per centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservekit.llm.storing import shuffles_removed, store

#: Components beyond this could carry a squared distance of 64 of them out of 64 bits.
LARGEST = 2**27
_EXACT = 2**53  # doubles hold all integers up to here


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int, column: str = "embedding") -> DataFrame:
    """(vec_id, components): whole-number vectors of the rows with exactly ``dimensions`` finite numbers.

    Each number x becomes floor(scale * x). Rows with a null vector, another length, a null or
    a number that is not finite are left out; a finite one beyond :data:`LARGEST` is an error.
    """
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))

    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        too_large = F.raise_error(F.concat(F.lit("component too large for exact distances: "), x.cast("string")))
        return F.when(F.abs(x.cast("double") * scale) < LARGEST, scaled.cast("int")).otherwise(too_large.cast("int"))

    kept = vectors.where((F.size(column) == dimensions) & finite)
    return kept.select("vec_id", F.transform(column, whole).alias("components"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id, in the order of the hashes."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(draw, "components").limit(clusters).select("components").collect()
    return np.array([r[0] for r in rows], np.int64)


def _times(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact matrix product; in doubles where no sum can leave their whole numbers."""
    reach = np.abs(vectors).max(initial=0) * np.abs(other).max(initial=0) * max(1, vectors.shape[1])
    if reach < _EXACT:
        return (vectors.astype(float) @ other.astype(float)).astype(np.int64)
    return vectors @ other


def update_products(vectors: np.ndarray, products: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Dot products after the centroids moved by ``change`` [centroid, component]."""
    products = products.copy()
    for centroid in np.flatnonzero(change.any(axis=1)):
        moved = np.flatnonzero(change[centroid])
        products[:, centroid] += _times(vectors[:, moved], change[centroid, moved])
    return products


def _assigned(vectors: DataFrame, centroids: np.ndarray, change: np.ndarray) -> DataFrame:
    """Bring the stored products up to date and give every vector its nearest centroid."""
    count, width = centroids.shape
    lengths = (centroids**2).sum(axis=1)
    started = "products" in vectors.columns

    def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.column("components").flatten().to_numpy().reshape(-1, width).astype(np.int64)
            products = np.zeros((len(rows), count), np.int64)
            if started:
                products = batch.column("products").flatten().to_numpy().reshape(-1, count)
            products = update_products(rows, products, change)
            away = lengths - 2 * products
            nearest = away.argmin(axis=1)  # the first of equal ones
            distance = away[np.arange(len(rows)), nearest] + (rows**2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    lists(rows, pa.int32()),
                    lists(products, pa.int64()),
                    pa.array(nearest, pa.int32()),
                    pa.array(distance, pa.int64()),
                ],
                ["vec_id", "components", "products", "cluster", "distance"],
            )

    kept = vectors.select("vec_id", "components", *(["products"] if started else []))
    schema = "vec_id bigint, components array<int>, products array<bigint>, cluster int, distance bigint"
    return kept.mapInArrow(run, schema)


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    sums = [F.sum(F.col("components")[i]) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    with shuffles_removed(assigned.sparkSession):
        for cluster, count, *total in assigned.groupBy("cluster").agg(F.count("*"), *sums).collect():
            moved[cluster] = [t // count for t in total]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Per vector of ``vectors`` (vec_id, embedding): its cluster and how well clusters fit.

    Returns vec_id, cluster, distance (squared, to the cluster's centroid), cluster_inertia and
    inertia (distances summed over the cluster and over all) and centroid_sha256, the digest of
    the centroid's components joined by commas. Equal distances go to the smaller cluster number.
    See :func:`integer_vectors` for rows that are left out. Repeated rows each count; fewer vectors
    than ``clusters`` make fewer clusters, and none an empty result. Other columns are ignored.
    """
    rows = store(integer_vectors(vectors, dimensions, scale))
    centroids = first_centroids(rows, clusters, seed)
    if not len(centroids):
        return rows.selectExpr(
            "vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256"
        )
    change = centroids
    for _ in range(rounds):
        rows = store(_assigned(rows, centroids, change))
        moved = _means(rows, centroids)
        centroids, change = moved, moved - centroids
    rows = store(_assigned(rows, centroids, change).select("vec_id", "cluster", "distance"))
    spread = {r[0]: int(r[1]) for r in rows.groupBy("cluster").agg(F.sum("distance")).collect()}
    of_cluster = [
        (k, inertia, sum(spread.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for k, inertia in sorted(spread.items())
    ]
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    facts = vectors.sparkSession.createDataFrame(of_cluster, schema)  # one row per cluster
    return rows.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])
