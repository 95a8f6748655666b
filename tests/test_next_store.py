"""The store that one job writes is what the next job reads."""

from pyspark.sql import functions as F

from starlens import jobs
from starlens.sources.tables import read_table


def reviews(spark, folder):
    return read_table(spark, folder, "product_reviews")


def test_two_appends_keep_both_sets_of_reviews(spark, small_dir, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    before = reviews(spark, small_dir).count()
    new = jobs.append_reviews(spark, small_dir, first)
    assert reviews(spark, first).count() == before + new.count() > before
    again = jobs.append_reviews(spark, first, second)
    # Only reviews without a date or rating are ever appended again.
    assert again.where("review_date IS NOT NULL AND rating IS NOT NULL").count() == 0
    stored = reviews(spark, second)
    assert stored.count() == before + new.count() + again.count()
    assert stored.select("id").distinct().count() == stored.count()
    assert reviews(spark, small_dir).count() == before


def test_resumed_ingest_goes_on_where_the_last_one_stopped(spark, small_dir, tmp_path):
    ready = jobs.manifest_ingest_status(spark, small_dir)
    start = ready.where("resume").first().idx
    fetched = read_table(spark, small_dir, "page_snapshots").where("kind = 'product'").select(F.col("product_url").alias("url"))
    first_new = ready.where(~F.col("ingested")).join(fetched, "url", "left_semi").agg(F.min("idx")).first()[0]
    end = (start if first_new is None else first_new) + 1
    jobs.resume_manifest_ingest(spark, small_dir, start, end, next_dir=str(tmp_path / "next"))
    after = jobs.manifest_ingest_status(spark, str(tmp_path / "next"))
    if first_new is not None:
        assert after.where(F.col("idx") == first_new).first().ingested
    resumed = after.where("resume").first()
    assert resumed is None or first_new != start or resumed.idx > start
    assert read_table(spark, str(tmp_path / "next"), "shop_categories").where("url = 'about:unknown'").count() == 1


def test_later_jobs_read_the_next_store(spark, small_dir, tmp_path):
    folder = str(tmp_path / "next")
    products = jobs.upsert_products(spark, small_dir, folder).count()
    assert read_table(spark, folder, "catalog_products").count() == products
    assert jobs.product_rating_stats(spark, folder).count() == products
    assert jobs.streaming_star_counts(spark, folder).count() == jobs.streaming_star_counts(spark, small_dir).count()
