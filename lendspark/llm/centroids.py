"""Clusters of vectors around centroids, in whole numbers and built-in expressions only.

Vectors become integers, so that sums and distances are exact and a result does
not depend on the order in which a cluster adds up its rows.  A round is one
pass over the vectors: each measures its distance to the centroids, which stand
in the plan as constant arrays, and the new centroids are column sums, added up
before they leave a task.  Only the centroids come back to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lendspark.llm.shared import stage

SCALE = 256


def whole_vectors(rows: DataFrame, length: int, vector: str = "embedding") -> DataFrame:
    """`vec_id` and `v`, each component x as floor(256 * x).

    Left out are null vectors, those of another length and those with a null,
    infinite or undefined component.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where((F.size(vector) == length) & usable).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("v"))


def _constant(centroid: list[int]) -> Column:
    return F.expr(f"cast(array({','.join(map(str, centroid))}) as array<bigint>)")


def nearest(centroids: list[list[int]], v: str = "v") -> Column:
    """`distance` (squared) and `cluster` of the nearest centroid; of equally near ones the smallest number."""
    return F.array_min(F.array(*[
        F.struct(F.aggregate(F.zip_with(v, _constant(c), lambda x, y: (x - y) * (x - y)),
                             F.lit(0).cast("bigint"), lambda total, d: total + d).alias("distance"),
                 F.lit(k).alias("cluster"))
        for k, c in enumerate(centroids)]))


def _first_centroids(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes; each of several rows of one id may serve."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r["v"] for r in vectors.orderBy(order.asc_nulls_last(), "v").limit(count).collect()]


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The centroids after each has gone to the mean of its vectors, rounded down; those without any stay."""
    sums = [F.sum(F.get("v", F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0]))]
    moved = list(centroids)
    for r in (vectors.select("v", nearest(centroids)["cluster"].alias("cluster"))
              .groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect()):
        moved[r["cluster"]] = [r[f"s{i}"] // r["n"] for i in range(len(sums))]
    return moved


def cluster_vectors(rows: DataFrame, clusters: int = 40, rounds: int = 5, length: int = 64, seed: int = 2,
                    vector: str = "embedding") -> DataFrame:
    """The cluster of every usable vector (see `whole_vectors`) after a fixed number of rounds.

    Returns `vec_id`, `cluster`, `distance` (squared, to the final centroid),
    `cluster_inertia` and `inertia` (distances added up over the cluster and
    over all), and `centroid_sha256`, a digest of the centroid's components as
    decimal numbers joined by commas.

    Repeated rows are clustered as often as they occur.  With fewer vectors
    than clusters there is one cluster per vector; equal ones share the
    smallest number.  Without any usable vector the result is empty.  A
    distance beyond 64 bits (components above some hundred million) ends the
    job with an overflow error.  The number of clusters is small: all centroids
    are part of the plan.
    """
    vectors = stage(whole_vectors(rows, length, vector), "vectors")
    centroids = _first_centroids(vectors, clusters, seed)
    if not centroids:
        return vectors.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia",
                                  "'' as centroid_sha256")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    found = stage(vectors.select("vec_id", nearest(centroids).alias("best")).select("vec_id", "best.cluster",
                                                                                   "best.distance"), "clusters")
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = found.sparkSession.createDataFrame(
        [(k, total, sum(inertia.values()), ",".join(map(str, centroids[k]))) for k, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
