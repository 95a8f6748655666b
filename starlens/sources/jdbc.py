"""Parallel reads of the store tables from the shop's relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.schemas import INPUT_SCHEMAS

STORE_TABLES = {"shop_categories": "categories", "catalog_products": "products", "product_reviews": "reviews"}


def read_review_store(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                      partitions: int = 64, key: str = "id") -> DataFrame:
    """Read one store table in ``partitions`` parallel range queries on its integer key.

    The key's bounds come from one small ``min``/``max`` query; each task then reads one
    stride of the key range, so no single connection streams the whole table. Columns are
    cast to the declared schema of the matching input table when there is one.
    """
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props)
              .first())
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=partitions, properties=props)
    name = next((k for k, v in STORE_TABLES.items() if v == table), None)
    if name is None:
        return df
    schema = INPUT_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in df.columns])
