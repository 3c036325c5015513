"""K-means by Lloyd's method, with the vectors cut into blocks of columns.

A shard is a range of columns.  It holds that part of every vector and of every
centroid, so neither a vector nor a centroid has to fit anywhere as a whole.  In each
round the shards compute their part of all squared distances, the parts are added up by
vector and the nearest centroid is taken, and each shard moves its part of the centroids
to the mean of the vectors they won.  Everything is computed in integers, so the result
does not depend on the order of additions or on how the rows are spread.

Vectors travel in packs, one row for each pack and shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relform.runtime import materialize
from relform.sources.tables import read_table

PACK = 1024
#: Largest component, so that a sum of squared differences of up to 128 columns fits in 64 bits.
_LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, vector: str, columns: int, scale: int) -> DataFrame:
    """Rows whose ``vector`` has ``columns`` finite components, with these as ``components``: floor(scale * x)."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return vectors.where((F.size(vector) == columns) & ~bad).withColumn("components", scaled)


def _packs(vectors: DataFrame, shards: list[slice]) -> DataFrame:
    """(pack, shard, ids, part): the columns of one shard for up to ``PACK`` vectors; ids stand with shard 0."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, count = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, PACK):
                rows = batch.slice(start, PACK)
                ids = rows["id"]
                matrix = rows["components"].flatten().to_numpy().reshape(len(ids), -1)
                if np.abs(matrix).max() > _LARGEST:
                    raise ValueError("a component is too large for exact distances; use a smaller scale")
                yield pa.RecordBatch.from_pydict({
                    "pack": pa.array([(task << 33) + count] * len(shards), pa.int64()),
                    "shard": pa.array(range(len(shards)), pa.int32()),
                    "ids": pa.array([ids.to_pylist(), *[None] * (len(shards) - 1)], pa.list_(pa.int64())),
                    "part": pa.array([matrix[:, s].astype(np.int32).tobytes() for s in shards], pa.binary()),
                })
                count += 1

    return materialize(vectors.mapInArrow(cut, "pack bigint, shard int, ids array<bigint>, part binary"))


def _matrix(part: bytes, shard: slice) -> np.ndarray:
    return np.frombuffer(part, np.int32).reshape(-1, shard.stop - shard.start).astype(np.int64)


def _nearest(packs: DataFrame, centroids: np.ndarray, shards: list[slice]) -> DataFrame:
    """(pack, nearest, distances) of every vector: each shard's exact partial distances, added up by pack."""
    slices = [centroids[:, s] for s in shards]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, shard, part in zip(*(batch[c].to_pylist() for c in ("pack", "shard", "part")), strict=True):
                rows, own = _matrix(part, shards[shard]), slices[shard]
                distances = (rows**2).sum(1)[:, None] - 2 * rows @ own.T + (own**2).sum(1)
                width = np.int32 if distances.max() < 1 << 31 else np.int64
                yield pa.RecordBatch.from_pydict({
                    "pack": [pack], "wide": [width is np.int64], "partial": [distances.astype(width).tobytes()]})

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, np.int64 if wide else np.int32).astype(np.int64)
                    for wide, part in zip(group["wide"].to_pylist(), group["partial"].to_pylist(), strict=True))
        total = total.reshape(-1, len(centroids))
        nearest = total.argmin(1)  # the first of equal ones
        return pa.table({"pack": group["pack"][:1], "nearest": pa.array([nearest.tolist()], pa.list_(pa.int32())),
                         "distances": pa.array([total.min(1).tolist()], pa.list_(pa.int64()))})

    parts = packs.select("pack", "shard", "part").mapInArrow(partial, "pack bigint, wide boolean, partial binary")
    return parts.groupBy("pack").applyInArrow(add, "pack bigint, nearest array<int>, distances array<bigint>")


def _moved(packs: DataFrame, nearest: DataFrame, centroids: np.ndarray, shards: list[slice]) -> np.ndarray:
    """Centroids at the mean of their vectors, rounded down; each shard sums its own columns."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for shard, part, won_by in zip(*(batch[c].to_pylist() for c in ("shard", "part", "nearest")), strict=True):
                rows = _matrix(part, shards[shard])
                total, count = totals.setdefault(
                    shard, (np.zeros((len(centroids), rows.shape[1]), np.int64), np.zeros(len(centroids), np.int64)))
                np.add.at(total, won_by, rows)
                count += np.bincount(won_by, minlength=len(centroids))
        for shard, (total, count) in totals.items():
            won = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard] * len(won), pa.int32()), "cluster": pa.array(won, pa.int32()),
                "count": count[won], "total": pa.array(total[won].tolist(), pa.list_(pa.int64()))})

    added = packs.join(nearest.select("pack", "nearest"), "pack").select("shard", "part", "nearest").mapInArrow(
        sums, "shard int, cluster int, count bigint, total array<bigint>")
    column = added.select("shard", "cluster", "count", F.posexplode("total").alias("column", "total"))
    means = column.groupBy("shard", "cluster", "column").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("count").alias("count"))
    moved = centroids.copy()
    for row in means.collect():  # one number for each centroid and column
        moved[row["cluster"], shards[row["shard"]].start + row["column"]] = int(row["total"]) // row["count"]
    return moved


def lloyd(
    vectors: DataFrame, first: DataFrame, rounds: int = 5, shards: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors(id bigint, components array<bigint>)`` around the rows of ``first(components)``.

    Returns (id, cluster, distance) for every vector, where ``distance`` is squared, and
    the final centroids, one row each.  ``first`` gives the starting centroids in order; it
    is small and is read by the driver.  A vector belongs to the nearest centroid, of equally
    near ones to the first.  Centroids that win no vector stay.

    All vectors must have the same number of components.  Rows that repeat an id are
    clustered one by one, and so are those without one.  An empty table gives no rows.
    """
    centroids = np.array([r["components"] for r in first.select("components").collect()], np.int64)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "id bigint, cluster int, distance bigint"), centroids
    bounds = np.linspace(0, centroids.shape[1], min(shards, centroids.shape[1]) + 1).astype(int).tolist()
    columns = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
    packs = _packs(vectors.select(F.col("id").cast("bigint").alias("id"), "components"), columns)
    for _ in range(rounds):
        centroids = _moved(packs, _nearest(packs, centroids, columns), centroids, columns)
    found = packs.where("shard = 0").join(_nearest(packs, centroids, columns), "pack")
    return found.select(F.explode(F.arrays_zip("ids", "nearest", "distances")).alias("v")).select(
        F.col("v.ids").alias("id"), F.col("v.nearest").alias("cluster"), F.col("v.distances").alias("distance")), centroids


def smallest_hashes(vectors: DataFrame, clusters: int, seed: int) -> DataFrame:
    """The ``clusters`` vectors whose id, behind the seed, has the smallest SHA-256."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return vectors.orderBy(order.asc_nulls_last(), "components").limit(clusters)


def embedding_clusters(spark: SparkSession, data_dir: str, clusters: int = 40, seed: int = 2) -> DataFrame:
    """Clusters of all whole embeddings, with the spread of each cluster and of all."""
    kept = whole_vectors(read_table(spark, data_dir, "embeddings"), "embedding", columns=64, scale=256).select(
        F.col("vec_id").alias("id"), "components")
    found, centroids = lloyd(kept, smallest_hashes(kept, clusters, seed))
    found = materialize(found)
    inertia = materialize(found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    schema = T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("components", T.StringType())])
    written = spark.createDataFrame([(k, ",".join(map(str, c))) for k, c in enumerate(centroids.tolist())], schema)
    of_cluster = inertia.join(written, "cluster").select(
        "cluster", "cluster_inertia", F.lit(total).cast("bigint").alias("inertia"), F.sha2("components", 256).alias("centroid_sha256"))
    return found.join(F.broadcast(of_cluster), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
