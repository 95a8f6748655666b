"""Dense 0-based positions in a global sort order without a single-partition window.

Rows are range-partitioned and sorted within partitions; each row's position is its
partition's offset (a prefix sum over per-partition counts, one small row per partition)
plus its position inside the partition. The numbered frame is written to the shared work
folder so the partition ids it depends on are fixed before they are read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import broadcast_if_small, new_run_dir


def sorted_positions(df: DataFrame, order: list[Column | str], name: str = "idx",
                     partitions: int | None = None) -> DataFrame:
    """``df`` plus a column ``name`` holding each row's 0-based position in ``order``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
                     .withColumn("_mono", F.monotonically_increasing_id()))
    path = new_run_dir(spark, "positions")
    tagged.write.parquet(path)
    fixed = spark.read.parquet(path)
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-partition running sum over it is cheap.
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    offsets = broadcast_if_small(offsets, 1_000_000)
    out = fixed.join(offsets, "_pid", "left")
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return out.withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + local).cast("long")).drop("_pid", "_mono", "_off")
