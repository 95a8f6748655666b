"""Streams that see related rows in separate micro-batches, and jobs that go on where they stopped.

Rows are made up for these tests.
"""

import datetime
import os

from starlens import jobs, schemas
from starlens.sources.tables import read_table
from tests.compare import assert_same_rows


def _feed_row(day, rating=5, text=None, pros=None, url="https://shop.example/x/p1/"):
    return (day, url, 1, 1, datetime.datetime(2026, 1, day), rating, "5 травня 2024", text, pros, None)


def _write(spark, rows, folder):
    spark.createDataFrame(rows, schemas.INPUT_SCHEMAS["review_feed"]).coalesce(1).write.mode("append").parquet(folder)


def test_streaming_job_goes_on_in_its_run_folder(spark, small_dir, tmp_path):
    run = str(tmp_path / "run")
    first = jobs.incremental_sku_smoothing(spark, small_dir, run).toPandas()
    base = os.path.join(run, "state", "base_slices", "_SUCCESS")
    written = os.stat(base).st_mtime_ns
    again = jobs.incremental_sku_smoothing(spark, small_dir, run).toPandas()
    assert_same_rows(first, again)
    assert os.stat(base).st_mtime_ns == written
    assert os.listdir(os.path.join(run, "checkpoint", "commits")).count("0") == 1


def test_changed_table_starts_a_new_refresh_run(spark, small_dir, tmp_path):
    from starlens.plans.refresh import default_run_dir
    folder = str(tmp_path)
    reviews = read_table(spark, small_dir, "product_reviews")
    path = os.path.join(folder, "product_reviews.parquet")
    reviews.limit(5).write.parquet(path)
    before = default_run_dir(spark, folder, "m")
    assert default_run_dir(spark, "file://" + folder, "m") != before
    reviews.limit(3).write.mode("append").parquet(path)
    assert default_run_dir(spark, folder, "m") != before


def test_scenario_summary_averages_the_scores(spark, small_dir):
    scores = jobs.final_rating_scenarios(spark, small_dir).toPandas()
    rows = {r.scenario: r for r in jobs.scenario_summary(spark, small_dir).collect()}
    assert set(rows) == {"soft", "balanced", "strict", "very_strict"}
    for name, row in rows.items():
        means = [v for v in row.asDict().values() if isinstance(v, float)]
        assert any(abs(v - scores[f"final_score__{name}"].mean()) < 1e-3 for v in means)
