"""Readers and writers for input tables, stage tables and CSV reports."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.schemas import INPUT_SCHEMAS
from starlens.session import file_states

log = logging.getLogger(__name__)

# List of a store's files, in the store's folder.
PLACES = "table_places"
PLACES_SCHEMA = "name string, part int, path string"


def table_paths(spark: SparkSession, tables_dir: str, name: str) -> list[str]:
    """Where a table's files are: ``<name>.parquet``, or what the folder's list of places says.

    A folder has such a list when :func:`save_next_store` made it.
    """
    places = os.path.join(tables_dir, PLACES)
    if not file_states(spark, places):
        return [os.path.join(tables_dir, f"{name}.parquet")]
    rows = spark.read.schema(PLACES_SCHEMA).json(places).where(F.col("name") == name)
    return [r.path for r in rows.orderBy("part").collect()]  # one for each append


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference, prunable columns)."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(*table_paths(spark, tables_dir, name))


def save_next_store(spark: SparkSession, tables_dir: str, next_dir: str, replaced: dict[str, DataFrame] | None = None,
                    appended: dict[str, DataFrame] | None = None) -> None:
    """Write the next state of the tables to ``next_dir``, a new folder that jobs read like ``tables_dir``.

    Only replaced tables and appended rows are written. A list of places, written last, names them beside the
    files that hold the rest, so these must stay where they are.
    """
    places = {name: table_paths(spark, tables_dir, name) for name in INPUT_SCHEMAS}
    for changes, kept in ((replaced or {}, False), (appended or {}, True)):
        for name, rows in changes.items():
            path = os.path.join(next_dir, "data", name)
            write_stage(rows, path, INPUT_SCHEMAS[name])
            places[name] = places[name] * kept + [path]
    rows = [(name, part, path) for name, paths in places.items() for part, path in enumerate(paths)]
    spark.createDataFrame(rows, PLACES_SCHEMA).coalesce(1).write.json(os.path.join(next_dir, PLACES))


def read_stage(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stage table written by :func:`write_stage`."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_stage(df: DataFrame, path: str, schema: T.StructType | None = None) -> int:
    """Overwrite ``path`` with ``df`` (cast to ``schema`` when given); return the row count.

    The count is observed while writing, so the plan is not run twice.
    """
    if schema is not None:
        df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = int(seen.get["rows"])
    log.info("wrote %s rows=%d", path, rows)
    return rows


def write_report(df: DataFrame, path: str) -> None:
    """Write a small report as one UTF-8 CSV file with a header row.

    Reports are one row per scenario, category or model, so a single output file is cheap.
    """
    (df.coalesce(1).write.mode("overwrite")
       .option("header", True).option("encoding", "UTF-8").csv(path))
