"""The fitted penalty against an exhaustive search, and the whole run against its parts."""

import math

import numpy as np
from pyspark.sql import functions as F

from starlens import jobs
from starlens.schemas import INPUT_SCHEMAS
from starlens.sources.tables import read_table, save_next_store
from tests.compare import assert_same_rows

MERGED = ("sku string, base_score double, share_neg double, mismatch_rate double, relevant_rate double, reviews_count long")


def test_rating_without_pages_equals_rating_the_store(spark, small_dir, tmp_path):
    none = spark.createDataFrame([], INPUT_SCHEMAS["page_snapshots"])
    save_next_store(spark, small_dir, str(tmp_path / "no_pages"), {"page_snapshots": none})
    got = jobs.ingest_and_rate(spark, str(tmp_path / "no_pages"))
    assert_same_rows(jobs.final_rating_scenarios(spark, small_dir).toPandas(), got.toPandas())


def test_ingested_products_keep_their_categories(spark, small_dir, tmp_path):
    jobs.ingest_and_rate(spark, small_dir, str(tmp_path / "next"))
    after = read_table(spark, str(tmp_path / "next"), "catalog_products")
    before = read_table(spark, small_dir, "catalog_products").select("id", "url", F.col("category_id").alias("old"))
    assert after.join(before, ["id", "url"]).where("category_id IS DISTINCT FROM old").count() == 0
    unknown = read_table(spark, str(tmp_path / "next"), "shop_categories").where("url = 'about:unknown'").first().id
    new = after.join(before, "url", "left_anti").select("category_id").distinct().collect()
    assert {r[0] for r in new} <= {unknown}
