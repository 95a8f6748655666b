"""Mixing sources to target weights by systematic sampling.

Each source gets a target share of all words. Every document of a source then expects the same
number of copies, target over size. The expected copies are summed along the source's documents,
a random offset is added, and a document is taken once for each whole number its sum crosses. So the
copies of a source differ from what is expected by less than one.

Documents are ordered by size class, which spreads the sample evenly over short and long texts,
and within a class by a hash of the id into parts. Running sums over the small table of parts give
each part its place, so documents are only ever ordered inside a part, however large their source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.storage import written

# Longest repetition of a source, as a multiple of its size.
MAX_REPEATS = 3
# Hash parts of each source and size class.
PARTS = 256
# Expected copies are whole multiples of 1 / UNIT, so sums are exact in any order.
UNIT = 1 << 24


def word_count(text: str = "text") -> Column:
    """Number of stretches without ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_weight(position: Column) -> Column:
    """Weights 1, 2, 3, repeating, for sources at 0-based positions."""
    return (position % 3 + 1).cast("double")


def source_targets(sized: DataFrame, weight=rotating_weight, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: ``source_size`` and ``target`` words, from rows with ``source`` and ``size``.

    Sources are placed by code point, null last, and ``weight`` turns the place into a weight. The
    targets add up to all words. None exceeds ``max_repeats`` times its source; the excess goes to
    the others by weight. The running sums go over one row for each source.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = sizes.withColumn("weight", weight(
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1))
    limit = F.col("source_size").cast("double") * max_repeats
    # Sources reach their limit in order of limit over weight. The level of the rest rises while
    # sources are cut off at their limit, and is highest once no other has to be.
    fill = Window.orderBy(limit / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    everyone = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    onwards = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum(F.col("source_size").cast("double")).over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = placed.withColumn("level", left / F.sum("weight").over(onwards))
    return levels.select("source", "source_size", F.least(
        limit, F.col("weight") * F.max("level").over(everyone)).alias("target"))


def mixed_copies(sized: DataFrame, id_column: str = "doc_id", seed: int = 0, **options) -> DataFrame:
    """``sized`` plus ``source_size``, ``target`` and ``copies``, the times a row is taken.

    Needs columns ``source`` and ``size`` (words). The same rows give the same copies on every run.
    Empty texts may be taken and add no words. Repeated rows are drawn one by one; a null source is a
    source of its own. ``sized`` is read twice, so it should be cheap to read again.
    """
    cell = {
        "_source": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
        "_class": F.floor(4 * F.log2(F.col("size") + 1)).cast("int"),
        "_part": F.pmod(F.xxhash64(id_column, F.lit(seed)), F.lit(PARTS)).cast("int"),
    }
    keys = list(cell)
    placed = sized.withColumns(cell)
    parts = placed.groupBy("source", *keys).agg(F.count(F.lit(1)).alias("rows"))
    classes = parts.groupBy("_source", "_class").agg(F.sum("rows").alias("rows"))
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    rows_before = lambda *by: F.coalesce(F.sum("rows").over(earlier(*by)), F.lit(0))
    targets = source_targets(sized, **options).withColumn("_source", cell["_source"]).drop("source")
    starts = (parts.withColumn("_in_class", rows_before("_source", "_class", "_part"))
                   .join(classes.select("_source", "_class", rows_before("_source", "_class").alias("_in_source")),
                         ["_source", "_class"])
                   .join(targets, "_source")
                   .select(*keys, (F.col("_in_class") + F.col("_in_source")).alias("_start"), "source_size", "target",
                           F.coalesce(F.round(F.try_divide("target", "source_size") * UNIT), F.lit(0))
                            .cast("long").alias("_expected")))
    inside = Window.partitionBy(*keys).orderBy("size", id_column, F.xxhash64(*sized.columns))
    position = F.col("_start") + F.row_number().over(inside)
    offset = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(UNIT))
    whole = lambda upto: F.shiftright(upto * F.col("_expected") + offset, UNIT.bit_length() - 1)
    return (placed.join(starts, keys).withColumn("_position", position)
                  .withColumn("copies", whole(F.col("_position")) - whole(F.col("_position") - 1))
                  .drop(*keys, "_start", "_expected", "_position"))


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    sized = written(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    return mixed_copies(sized, **options).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with a 1-based ``copy`` number.

    Needs a ``source`` column. An input column called ``copy`` is replaced.
    """
    row = F.struct(*[c for c in docs.columns if c != "copy"]).alias("row")
    sized = docs.select(F.col(id_column).alias("id"), "source", word_count(text_column).alias("size"), row)
    return (mixed_copies(sized, "id", **options).where("copies > 0")
            .select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")))
