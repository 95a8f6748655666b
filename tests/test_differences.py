"""Differences between product stores, over made-up changes to the small tables."""

from pyspark.sql import functions as F

from starlens import jobs
from starlens.operators import differences
from starlens.schemas import INPUT_SCHEMAS
from starlens.sources.tables import read_table


def rows(products):
    return sorted((tuple(sorted(r.asDict().items(), key=str)) for r in products.drop("updated_at").collect()), key=str)


def test_differences_lead_from_one_store_to_the_other(spark, odd_dir, tmp_path):
    old = read_table(spark, odd_dir, "catalog_products")
    jobs.upsert_products(spark, odd_dir, str(tmp_path / "next"))
    new = read_table(spark, str(tmp_path / "next"), "catalog_products").where("id % 7 != 0")
    found = differences.product_differences(old, new)
    assert rows(differences.apply_differences(old, found)) == rows(new)
    changes = {r.url: (r.change, r.changed) for r in found.collect()}
    back = {r.url: (r.change, r.changed) for r in differences.product_differences(new, old).collect()}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {c for c, _ in changes.values()} == set(swapped)
    assert back == {url: (swapped[c], columns) for url, (c, columns) in changes.items()}
    assert differences.product_differences(old, old).count() == 0


def test_only_different_values_count(spark):
    row = (1, None, "1", "T", "", None, "https://s/p1/", None, None, {"a": "1", "b": "2"}, None)
    table = lambda *r: spark.createDataFrame([r], INPUT_SCHEMAS["catalog_products"])
    same = table(*row[:9], {"b": "2", "a": "1"}, None)
    assert differences.product_differences(table(*row), same).count() == 0
    other = table(*row[:2], None, "T ", None, "", *row[6:])
    assert differences.product_differences(table(*row), other).select("changed").first()[0] == [
        "source_product_id", "title", "brand", "sku"]
    assert differences.product_differences(table(*row), same.withColumn("updated_at", F.lit("2025-01-01").cast("timestamp_ntz"))).count() == 0
