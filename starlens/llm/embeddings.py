"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random sign flips and fast Hadamard transforms, and hashed to the signed axis
it lies closest to. Several such hashes together name a bucket of a table. Each vector also enters
the buckets next to its own, one for each hash, where the second-closest axis stands in. Vectors that
share a bucket are compared exactly, so no pair below the threshold is ever linked.

Equal vectors are compared once and counted as often as they occur. Buckets are compared in blocks of
bounded size, spread over the cluster, and a pair that shares several buckets counts in one of them.
Blocks give back link counts and connecting links for each vector, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.components import connected_components
from starlens.llm.storage import written
from starlens.session import ship_package

MIN_COSINE = 0.95
ROTATIONS = 3
# Hashes for each bucket and tables; at a cosine of 0.95 a pair is missed about once in 5,000.
LEAST_HASHES = 3
LEAST_TABLES = 8
# Vectors of a bucket in one block; two blocks at a time are compared in a task.
BLOCK = 512
HASHED_AT_A_TIME = 2048

LINKS_TYPE = "array<struct<key:long,links:long,other:long>>"
LINKS_ARROW = pa.list_(pa.struct([("key", pa.int64()), ("links", pa.int64()), ("other", pa.int64())]))


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows


def closest_axes(rows: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Closest and second-closest signed axis of each rotated row, and how much closer the first is."""
    for flips in signs:
        rows = hadamard(rows * flips) / math.sqrt(rows.shape[1])
    size = np.abs(rows)
    top = np.argpartition(-size, 1, axis=1)[:, :2]
    reach = np.take_along_axis(size, top, 1)
    top = np.where(reach[:, :1] < reach[:, 1:], top[:, ::-1], top)
    axes = 2 * top + (np.take_along_axis(rows, top, 1) > 0)
    return axes[:, 0], axes[:, 1], np.abs(reach[:, 0] - reach[:, 1])


def bucket_codes(vectors: np.ndarray, hashes: int, tables: int) -> np.ndarray:
    """Bucket numbers of each row: its own and its neighbours in every table."""
    n, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :size] = vectors
    random = np.random.default_rng(size)
    found = []
    for table in range(tables):
        own = np.full(n, size * tables + table, np.int64)
        shifts = []
        for _ in range(hashes):
            first, second, _ = closest_axes(padded, random.choice([-1.0, 1.0], (ROTATIONS, width)))
            own = own * (2 * width) + first
            shifts = [s * (2 * width) for s in shifts] + [second - first]
        found += [own, *[own + s for s in shifts]]
    return np.stack(found, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # norms neither overflow nor vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _buckets(embedding: Column, hashes: int, tables: int) -> Column:
    @F.arrow_udf("array<long>")
    def of_batch(batch: pa.Array) -> pa.Array:
        sizes = np.diff(batch.offsets.to_numpy())
        flat = batch.values.to_numpy(zero_copy_only=False).astype(np.float64)
        starts = batch.offsets.to_numpy()[:-1]
        codes = np.empty((len(batch), tables * (hashes + 1)), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for i in range(0, len(rows), HASHED_AT_A_TIME):
                part = rows[i:i + HASHED_AT_A_TIME]
                codes[part] = bucket_codes(_unit(flat[starts[part, None] + np.arange(size)]), hashes, tables)
        return pa.array(list(codes), pa.list_(pa.int64()))

    return of_batch(embedding)


def block_links(bucket: int, keys: np.ndarray, counts: np.ndarray, blocks: np.ndarray, vectors: np.ndarray,
                codes: np.ndarray, across: bool, min_cosine: float) -> list[dict]:
    """Links among the vectors of a block that no lower bucket has: their number, and a tree over them."""
    unit = _unit(vectors)
    linked = unit @ unit.T >= min_cosine
    np.fill_diagonal(linked, False)
    if across:
        linked &= blocks[:, None] != blocks[None, :]
    if not linked.any():
        return []
    lower, at = np.unique(np.where(codes < bucket, codes, -1), return_inverse=True)
    if len(lower) > 1:
        member = np.zeros((len(keys), len(lower)), np.float32)
        np.put_along_axis(member, at.reshape(codes.shape), 1, axis=1)
        member = member[:, (member.sum(axis=0) > 1) & (lower >= 0)]
        linked &= member @ member.T == 0
    links, found = linked @ counts, []
    waiting = links > 0
    while waiting.any():
        first = int(np.argmax(waiting))
        reached = np.zeros(len(keys), bool)
        edge = np.array([first])
        reached[first] = True
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & ~reached)
            reached[edge] = True
        found += [{"key": int(keys[i]), "links": int(links[i]), "other": int(keys[first])}
                  for i in np.flatnonzero(reached)]
        waiting &= ~reached
    return found


def _compared(min_cosine: float) -> object:
    @F.arrow_udf(LINKS_TYPE)
    def of_batch(buckets: pa.Array, across: pa.Array, members: pa.Array) -> pa.Array:
        found = []
        for bucket, both, row in zip(buckets.to_pylist(), across.to_pylist(), members, strict=True):
            block = row.values
            n = len(block)
            column = lambda name, block=block: block.field(name).to_numpy(zero_copy_only=False)
            lists = lambda name, block=block, n=n: block.field(name).flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
            found.append(block_links(bucket, column("key"), column("n"), column("block"),
                                     lists("embedding").astype(np.float64), lists("codes"), both, min_cosine))
        return pa.array(found, LINKS_ARROW)

    return of_batch


def _comparable(embedding: str) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def embedding_components(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                         min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors found at a cosine of ``min_cosine`` or more. ``component_id`` is
    the smallest id reachable over links, and ``kept`` marks the vector that has it. Vectors that are
    null, empty, zero or hold null or non-finite numbers have no links, and vectors of different length
    are never linked. Repeated rows are vectors of their own. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("embedding"))
    # Keys are fixed by writing them.
    distinct = written(rows.where(_comparable("embedding")).groupBy("embedding")
                           .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                           .withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")
    n, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    # More vectors need finer buckets, and finer buckets more tables for the same recall.
    hashes = max(LEAST_HASHES, math.ceil(math.log(8 * n + 1, 2 * (width or 1) + 2)))
    tables = LEAST_TABLES + 4 * (hashes - LEAST_HASHES)
    hashed = written(distinct.select("key", "n", "embedding", _buckets(F.col("embedding"), hashes, tables).alias("codes")),
                     "hashed-vectors")

    entries = hashed.select("key", F.explode("codes").alias("bucket"))
    shared = (entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
                     .select("bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    placed = entries.join(shared, "bucket").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    pairs = placed.select("key", "bucket", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
    members = (pairs.join(hashed, "key").groupBy("bucket", F.least("block", "with").alias("low"),
                                                 F.greatest("block", "with").alias("high"))
                    .agg(F.collect_list(F.struct("key", "n", "block", "embedding", "codes")).alias("members")))
    compare = _compared(min_cosine)
    links = written(members.select(F.explode(compare("bucket", F.col("low") != F.col("high"), "members")).alias("l"))
                           .select("l.*"), "vector-links")

    components = connected_components(links, "key", "other")
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    found = (distinct.join(counts, "key", "left").join(components, F.col("key") == F.col("node"), "left")
                     .select("embedding", "first_id", F.coalesce("component", "key").alias("component"),
                             (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links")))
    smallest = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = found.join(smallest, "component").select("embedding", "n_links", "component_id")
    component = F.coalesce("component_id", "id")
    return rows.join(named, "embedding", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
