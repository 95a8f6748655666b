"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A document's 64-bit fingerprint is the bitwise majority of its word shingles' XXH64 hashes. Two
fingerprints are linked when they differ in at most ``max_distance`` bits.

Candidates come from a covering family of bit masks. Every bit position gets a non-zero vector of
``max_distance + 1`` binary digits, and every non-zero vector ``v`` defines a table that keeps the
positions whose vector has an odd product with ``v``. At most ``max_distance`` vectors never span
the whole space, so some ``v`` is orthogonal to all of them: for every pair within the distance
there is a table whose kept bits are all equal. No pair is missed by chance.

A fingerprint that collides nowhere has no links. Those that collide are matched at midpoints:
two fingerprints within distance ``r`` both reach some common value by flipping ``a`` and ``b``
bits with ``a + b <= r``. Grouping by that value gives groups of bounded size however many near
copies there are, and linking each member to the one with the fewest flips keeps all components
intact without listing the pairs. Exact copies share one fingerprint and are compared once.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.components import connected_components
from starlens.llm.storage import written
from starlens.session import ship_package

BITS = 64
HASH_SEED = 42
# Shingles hashed at a time, which bounds memory for very long texts.
SHINGLE_CHUNK = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Unsigned fingerprint of UTF-8 ``text``; zero for no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    last = len(words) - width + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, last, SHINGLE_CHUNK):
        stop = min(start + SHINGLE_CHUNK, last)
        shingles = map(b" ".join, zip(*(words[start + i:stop + i] for i in range(width)), strict=True))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
                             dtype="<u8", count=stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        values = np.fromiter((text_fingerprint(t, shingle_words) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return of_batch(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(max_distance: int) -> list[int]:
    """Masks, as signed integers, of which one ignores any given ``max_distance`` positions."""
    vectors = range(1, 1 << (max_distance + 1))
    of_position = [i % len(vectors) + 1 for i in range(BITS)]
    return [_signed(sum(1 << i for i, p in enumerate(of_position) if (p & v).bit_count() % 2))
            for v in vectors]


def link_fingerprints(values: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``value`` rows within ``max_distance`` bits.

    Every link is a pair within the distance, and every such pair is joined by a path of links.
    """
    tables = F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("value").bitwiseAND(F.lit(mask)).alias("kept"))
        for i, mask in enumerate(covering_masks(max_distance))]))
    entries = values.select("value", tables.alias("t")).select("value", "t.table", "t.kept")
    shared = (entries.groupBy("table", "kept").agg(F.min("value").alias("low"), F.max("value").alias("high"))
                     .where("low < high").select("table", "kept"))
    colliding = entries.join(shared, ["table", "kept"]).select("value").distinct()

    reach = (max_distance + 1) // 2
    flips = [(n, _signed(sum(1 << i for i in positions)))
             for n in range(reach + 1) for positions in combinations(range(BITS), n)]
    around = colliding.select("value", F.explode(F.array(*[
        F.struct(F.lit(n).alias("flips"), F.lit(bits).alias("bits")) for n, bits in flips])).alias("f"))
    midpoints = (around.groupBy(F.col("value").bitwiseXOR(F.col("f.bits")).alias("midpoint"))
                       .agg(F.array_sort(F.collect_list(F.struct("f.flips", "value"))).alias("near"))
                       .where(F.size("near") > 1))
    pairs = midpoints.select(F.col("near")[0].alias("centre"), F.explode("near").alias("member"))
    return (pairs.where((F.col("centre.flips") + F.col("member.flips") <= max_distance)
                        & (F.col("centre.value") != F.col("member.value")))
                 .select(F.col("centre.value").alias("a"), F.col("member.value").alias("b")).distinct())


def simhash_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over links, the document
    itself included. Null and blank texts have fingerprint zero and link like any other. Repeated
    rows are repeated in the result; rows with a null id join their component without naming it,
    and a component of such rows alone has a null ``component_id``. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    marked = written(docs.select(F.col(id_column).alias("id"),
                                 fingerprint(text_column, shingle_words).alias("value")), "fingerprints")
    values = written(marked.groupBy("value").agg(F.min("id").alias("first_id")), "fingerprint-values")
    components = connected_components(link_fingerprints(values, max_distance), "a", "b")
    placed = written(values.join(components, F.col("value") == F.col("node"), "left")
                           .select("value", "first_id", F.coalesce("component", "value").alias("component")),
                     "fingerprint-components")
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("value", "component_id")
    return marked.join(named, "value").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_component(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without near copies: one row of each component stays, that with the smallest id.

    Columns are unchanged. Rows are told apart by id and text, so different texts may share an id or have
    none; a row without an id only stays if its whole component has none.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)
    row = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), digest.alias("digest"))
    marked = written(docs.select(row.alias("row"), fingerprint(text_column, shingle_words).alias("value")), "fingerprints")
    values = written(marked.groupBy("value").agg(F.min("row").alias("first")), "fingerprint-values")
    components = connected_components(link_fingerprints(values.select("value"), max_distance), "a", "b")
    placed = written(values.join(components, F.col("value") == F.col("node"), "left")
                           .select("value", "first", F.coalesce("component", "value").alias("component")),
                     "fingerprint-components")
    kept = placed.groupBy("component").agg(F.min("first").alias("kept"))
    copies = marked.join(placed.join(kept, "component").select("value", "kept"), "value").where(
        ~F.col("row").eqNullSafe(F.col("kept"))).select(
        F.col("row.id").alias("_copy_id"), F.col("row.digest").alias("_copy_digest")).distinct()
    rows = docs.withColumn("_digest", digest)
    return rows.join(copies, F.col(id_column).eqNullSafe(F.col("_copy_id")) & (F.col("_digest") == F.col("_copy_digest")),
                     "left_anti").dropDuplicates([id_column, "_digest"]).drop("_digest")
