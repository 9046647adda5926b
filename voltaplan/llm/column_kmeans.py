"""Exact centroid clustering of integer vectors, sharded by dimension.

Vectors are stored as tiles of rows, and each tile as blocks of columns. In every round a task
that holds some columns adds up squared differences to its slice of the centroids. The partial
distances of a tile's blocks are summed, and the nearest centroid is taken. The blocks then learn
the labels of their tile and replace their own slice of the centroids. No task ever holds whole
vectors, so the length of a vector is not bounded by memory. All arithmetic is in 64-bit integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaplan.llm.common import read_table
from voltaplan.session import new_run_dir

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
BLOCK = 32
# Larger components could overflow a 64-bit distance.
LARGEST = 1 << 26


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes of the smallest fitting width, which the first byte tells."""
    top = int(np.abs(values).max(initial=0))
    width = next(w for w in (1, 2, 4, 8) if top < 1 << (8 * w - 1))
    return bytes([width]) + values.astype(f"<i{width}").tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).astype(np.int64)


def whole_vectors(rows: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``vector``, the components as doubles, of the usable rows of ``rows``.

    Null vectors, those of another length and those with a null, NaN or infinite component are
    left out. Repeated rows all stay. Other columns are dropped.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter((F.size(v) == dimensions) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), v.alias("vector"))


def to_integers(values: np.ndarray) -> np.ndarray:
    """floor(64 x) of every component."""
    scaled = np.floor(SCALE * values)
    if np.abs(scaled).max(initial=0) >= LARGEST:
        raise ValueError(f"a vector component is larger than {LARGEST // SCALE}")
    return scaled.astype(np.int64)


def column_blocks(vectors: DataFrame, dimensions: int, block: int = BLOCK) -> DataFrame:
    """Tiles of rows cut into blocks of columns; the first block of a tile also has its ids."""
    def cut(batches):
        tile = TaskContext.get().partitionId() << 33
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            x = to_integers(flat.reshape(-1, dimensions))
            starts = range(0, dimensions, block)
            ids = [batch.column(0).to_pylist()] + [None] * (len(starts) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([tile] * len(starts)), pa.array(starts, pa.int32()), pa.array(ids, pa.list_(pa.int64())),
                 pa.array([pack(x[:, c:c + block]) for c in starts], pa.binary())],
                ["tile", "start", "ids", "cells"])
            tile += 1

    return vectors.mapInArrow(cut, "tile long, start int, ids array<long>, cells binary")


def nearest(blocks: DataFrame, centroids: np.ndarray, block: int = BLOCK) -> DataFrame:
    """Per tile the number of the nearest centroid of each row, and the squared distance to it.

    Of equally near centroids the one with the smaller number wins.
    """
    k = len(centroids)

    def partial(batches):
        for batch in batches:
            sums = []
            for start, cells in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                part = centroids[:, start:start + block]
                x = unpack(cells).reshape(-1, part.shape[1])
                sums.append(pack(np.stack([((x - c) ** 2).sum(axis=1) for c in part], axis=1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.binary())], ["tile", "sums"])

    def best(table: pa.Table) -> pa.Table:
        total = sum(unpack(x.as_py()) for x in table["sums"]).reshape(-1, k)
        label = total.argmin(axis=1)
        return pa.table({"tile": table["tile"][:1], "label": pa.array([pack(label)], pa.binary()),
                         "distance": pa.array([pack(total[np.arange(len(total)), label])], pa.binary())})

    return blocks.select("tile", "start", "cells").mapInArrow(partial, "tile long, sums binary") \
        .groupBy("tile").applyInArrow(best, "tile long, label binary, distance binary")


def moved_centroids(blocks: DataFrame, labels: DataFrame, centroids: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """The centroids replaced, slice by slice, by the rounded-down mean of their vectors.

    A centroid without vectors stays.
    """
    k, dimensions = centroids.shape

    def add(batches):
        sums = np.zeros((k, dimensions), np.int64)
        counts = np.zeros((k, dimensions), np.int64)
        for batch in batches:
            for start, cells, label in zip(*(c.to_pylist() for c in batch.columns)):
                own = slice(start, min(start + block, dimensions))
                x, at = unpack(cells).reshape(-1, own.stop - own.start), unpack(label)
                np.add.at(sums[:, own], at, x)
                counts[:, own] += np.bincount(at, minlength=k)[:, None]
        cluster, column = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(column), pa.array(sums[cluster, column]), pa.array(counts[cluster, column])],
            ["cluster", "dimension", "total", "n"])

    slices = blocks.select("tile", "start", "cells").join(labels.select("tile", "label"), "tile") \
        .select("start", "cells", "label").mapInArrow(add, "cluster long, dimension long, total long, n long") \
        .groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in slices.collect():  # clusters times dimensions
        moved[row["cluster"], row["dimension"]] = row["total"] // row["n"]
    return moved


def cluster_vectors(rows: DataFrame, dimensions: int = DIMENSIONS, clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, block: int = BLOCK) -> DataFrame:
    """Cluster the usable vectors of ``rows`` (columns ``vec_id`` and ``embedding``).

    The first centroids are the vectors whose ids have the smallest SHA-256 of ``1:<vec_id>``; with
    fewer vectors there are fewer centroids. Returns ``vec_id``, ``cluster``, ``distance``, the
    sums of the distances within the cluster and over all vectors, and the SHA-256 of the
    cluster's centroid. See :func:`whole_vectors` for rows that are left out.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, dimensions)
    draw = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = to_integers(np.array([r["vector"] for r in first], float).reshape(-1, dimensions))
    path = f"{new_run_dir(spark, 'clusters')}/blocks"
    column_blocks(vectors, dimensions, block).write.parquet(path)
    blocks = spark.read.parquet(path)
    for _ in range(rounds if len(first) else 0):
        centroids = moved_centroids(blocks, nearest(blocks, centroids, block), centroids, block)
    return _placed(blocks, nearest(blocks, centroids, block), centroids)


def _placed(blocks: DataFrame, labels: DataFrame, centroids: np.ndarray) -> DataFrame:
    """One row per vector with its cluster's figures."""
    spark = blocks.sparkSession
    schema = "vec_id long, cluster int, distance long"

    def rows(batches):
        for batch in batches:
            for ids, label, distance in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(unpack(label).astype(np.int32)), pa.array(unpack(distance))],
                    ["vec_id", "cluster", "distance"])

    path = f"{new_run_dir(spark, 'clusters')}/placed"
    blocks.filter("ids is not null").select("tile", "ids").join(labels, "tile") \
        .select("ids", "label", "distance").mapInArrow(rows, schema).write.parquet(path)
    placed = spark.read.schema(schema).parquet(path)
    sums = {r["cluster"]: r["s"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    total = sum(sums.values())
    figures = spark.createDataFrame(
        [(c, s, total, hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, s in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_cluster_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Cluster all embeddings of 64 components into 16 clusters in three rounds."""
    return cluster_vectors(read_table(spark, base, "embeddings"))
