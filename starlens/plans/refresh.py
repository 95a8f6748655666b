"""The rating refresh run: dataset → classification → features → smoothing → scores.

Each stage reads the previous stage's written table and writes its own into the run folder,
finishing with a ``_SUCCESS`` marker. A restarted run skips every stage whose marker exists,
so nothing already complete is recomputed, and no stage ever writes over a table it reads.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession

from starlens import schemas
from starlens.operators import dataset, scoring, sentiment, smoothing
from starlens.session import file_states, work_dir
from starlens.sources.tables import read_stage, read_table, table_paths, write_report, write_stage

log = logging.getLogger(__name__)

# Raise it with every change to the scoring rules, so that runs begun under the old ones are not resumed.
RULES_VERSION = 2

STAGES = ["raw_reviews", "classified_reviews", "features", "rating_slices", "products_agg", "final_scores",
          "reports"]
# The two summary CSVs are written under "<run>/reports_csv"; "<run>/reports" marks them done.


def stage_done(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed write (its ``_SUCCESS`` marker is listed)."""
    return bool(file_states(spark, os.path.join(path, "_SUCCESS")))


def default_run_dir(spark: SparkSession, tables_dir: str, model: str) -> str:
    """A stable run folder per rules, tables, model and state of the input files, so restarts find it."""
    h = hashlib.sha1(f"{RULES_VERSION}|{tables_dir}|{model}".encode())
    for name in ("product_reviews", "catalog_products", "shop_categories", "model_outputs"):
        h.update("|".join([name, *(f for path in table_paths(spark, tables_dir, name) for f in file_states(spark, path))]).encode())
    return work_dir(spark, "rating_refresh", h.hexdigest()[:20])


def rating_refresh_run(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                       model: str = sentiment.DEFAULT_MODEL, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) every stage and return the final scores.

    ``stop_after`` ends the run after the named stage, which is how an interrupted run is
    exercised; calling again with the same ``run_dir`` resumes at the first incomplete stage.
    """
    run_dir = run_dir or default_run_dir(spark, tables_dir, model)
    path = {s: os.path.join(run_dir, s) for s in STAGES}

    def run(stage: str, build) -> bool:
        if stage_done(spark, path[stage]):
            log.info("stage %s already complete", stage)
        else:
            build()
            log.info("stage %s written", stage)
        return stage == stop_after

    def raw():
        df = dataset.extract_review_dataset(read_table(spark, tables_dir, "product_reviews"),
                                            read_table(spark, tables_dir, "catalog_products"),
                                            read_table(spark, tables_dir, "shop_categories"))
        rows = write_stage(df, path["raw_reviews"], schemas.RAW_REVIEWS)
        log.info("raw_reviews rows: %d", rows)

    def classified():
        df = sentiment.classify_reviews(read_stage(spark, path["raw_reviews"], schemas.RAW_REVIEWS),
                                        read_table(spark, tables_dir, "model_outputs"), model)
        write_stage(df, path["classified_reviews"], schemas.CLASSIFIED_REVIEWS)

    def features():
        df = sentiment.sku_sentiment_features(read_stage(spark, path["classified_reviews"], schemas.CLASSIFIED_REVIEWS))
        write_stage(df, path["features"], schemas.FEATURES)

    def slices():
        df = smoothing.rating_slices(read_stage(spark, path["raw_reviews"], schemas.RAW_REVIEWS))
        write_stage(df, path["rating_slices"], schemas.RATING_SLICES)

    def agg():
        df = smoothing.smooth_from_written_slices(read_stage(spark, path["rating_slices"], schemas.RATING_SLICES))
        write_stage(df, path["products_agg"], schemas.PRODUCTS_AGG)

    def final():
        df = scoring.final_rating_scenarios(read_stage(spark, path["products_agg"], schemas.PRODUCTS_AGG),
                                            read_stage(spark, path["features"], schemas.FEATURES))
        write_stage(df, path["final_scores"], schemas.FINAL_SCORES)

    for stage, build in [("raw_reviews", raw), ("classified_reviews", classified), ("features", features),
                         ("rating_slices", slices), ("products_agg", agg), ("final_scores", final)]:
        if run(stage, build):
            return read_stage(spark, path[stage])
    if not stage_done(spark, path["reports"]):
        scores = read_stage(spark, path["final_scores"], schemas.FINAL_SCORES)
        report_dir = path["reports"] + "_csv"
        write_report(scoring.scenario_summary(scores), os.path.join(report_dir, "final_score_scenarios_summary"))
        write_report(scoring.category_summary(scores),
                     os.path.join(report_dir, "final_score_scenarios_summary_by_category"))
        spark.createDataFrame([("done",)], "status string").write.mode("overwrite").text(path["reports"])
    return read_stage(spark, path["final_scores"], schemas.FINAL_SCORES)
