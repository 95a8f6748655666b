"""Named jobs: each takes ``(spark, tables_dir)``, reads the tables it needs and returns a DataFrame.

``tables_dir`` holds one ``<name>.parquet`` per input table. Jobs whose purpose includes
writing (stage tables, reports, quarantine tables) write into a fresh folder under
the shared work location (``spark.checkpoint.dir``) and return the written rows read back.

Jobs that change the store also write its next state. They take its new folder as ``next_dir``; given to
a later job as ``tables_dir``, that folder stands for all tables with the change made.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens import schemas
from starlens.operators import (analytics, approx, dataset, differences, identity, models, pages, quality, repairs,
                                scoring, sentiment, smoothing, store, urls)
from starlens.plans.refresh import stage_done
from starlens.session import file_states, new_run_dir, work_dir
from starlens.sources.tables import read_stage, read_table, save_next_store, table_paths, write_report, write_stage

log = logging.getLogger(__name__)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- rating pipeline

def raw_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned analysis dataset, as a lazy plan over the store tables."""
    return dataset.extract_review_dataset(
        _t(spark, tables_dir, "product_reviews"), _t(spark, tables_dir, "catalog_products"),
        _t(spark, tables_dir, "shop_categories"))


def extract_review_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write raw_reviews with its declared schema, log the row count and return it."""
    out = os.path.join(new_run_dir(spark, "raw_reviews"), "raw_reviews")
    rows = write_stage(raw_reviews(spark, tables_dir), out, schemas.RAW_REVIEWS)
    log.info("raw_reviews rows: %d", rows)
    return read_stage(spark, out, schemas.RAW_REVIEWS)


def _classified(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return sentiment.classify_reviews(raw_reviews(spark, tables_dir), _t(spark, tables_dir, "model_outputs"),
                                      sentiment.DEFAULT_MODEL, keep=keep)


def classify_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write classified_reviews (so later steps never rescore) and return them."""
    out = os.path.join(new_run_dir(spark, "classified"), "classified_reviews")
    write_stage(_classified(spark, tables_dir), out, schemas.CLASSIFIED_REVIEWS)
    return read_stage(spark, out, schemas.CLASSIFIED_REVIEWS)


def sku_sentiment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = os.path.join(new_run_dir(spark, "features"), "features")
    write_stage(sentiment.sku_sentiment_features(_classified(spark, tables_dir)), out, schemas.FEATURES)
    return read_stage(spark, out, schemas.FEATURES)


def _smoothed(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Per-SKU smoothing with the additive slice table written once to the work folder."""
    path = os.path.join(new_run_dir(spark, "rating_slices"), "rating_slices")
    write_stage(smoothing.rating_slices(raw), path, schemas.RATING_SLICES)
    return smoothing.smooth_from_written_slices(read_stage(spark, path, schemas.RATING_SLICES))


def smooth_sku_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = os.path.join(new_run_dir(spark, "products_agg"), "products_agg")
    write_stage(_smoothed(spark, raw_reviews(spark, tables_dir)), out, schemas.PRODUCTS_AGG)
    return read_stage(spark, out, schemas.PRODUCTS_AGG)


def category_star_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smoothing.star_priors(smoothing.rating_slices(raw_reviews(spark, tables_dir)))


def _final_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final scores; smoothing and features both start from the written dataset."""
    return _scores_of(spark, tables_dir, extract_review_dataset(spark, tables_dir))


def _scores_of(spark: SparkSession, tables_dir: str, raw: DataFrame) -> DataFrame:
    agg = _smoothed(spark, raw)
    feats = sentiment.sku_sentiment_features(
        sentiment.classify_reviews(raw, _t(spark, tables_dir, "model_outputs")))
    return scoring.final_rating_scenarios(agg, feats)


def final_rating_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write final scores plus the scenario and category summaries (CSV); return the scores."""
    run = new_run_dir(spark, "final_scores")
    out = os.path.join(run, "final_scores")
    write_stage(_final_scores(spark, tables_dir), out, schemas.FINAL_SCORES)
    scores = read_stage(spark, out, schemas.FINAL_SCORES)
    write_report(scoring.scenario_summary(scores), os.path.join(run, "final_score_scenarios_summary"))
    write_report(scoring.category_summary(scores), os.path.join(run, "final_score_scenarios_summary_by_category"))
    return scores


def _scores_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final scores written once to the work folder, for the reports that read them."""
    out = os.path.join(new_run_dir(spark, "scores"), "final_scores")
    write_stage(_final_scores(spark, tables_dir), out, schemas.FINAL_SCORES)
    return read_stage(spark, out, schemas.FINAL_SCORES)


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.category_summary(_final_scores(spark, tables_dir))


def brand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.brand_summary(_final_scores(spark, tables_dir))


def scenario_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.scenario_summary(_final_scores(spark, tables_dir))


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.top_products_per_category(_final_scores(spark, tables_dir))


def category_rank_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.category_rank_shift(_scores_table(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_quantiles(_final_scores(spark, tables_dir))


def backtest_rating_scores(spark: SparkSession, tables_dir: str, days: int = 180) -> DataFrame:
    """Score SKUs without the reviews of the last ``days`` days and compare the scores with those reviews."""
    raw = extract_review_dataset(spark, tables_dir)
    last_day = raw.agg(F.date_sub(F.max("review_date"), days)).scalar()
    scores = _scores_of(spark, tables_dir, raw.where(F.col("review_date") <= last_day))
    return scoring.prediction_errors(scores, raw.where(F.col("review_date") > last_day))


def calibrate_penalty(spark: SparkSession, tables_dir: str, days: int = 180) -> DataFrame:
    """Fit the penalty on the reviews of the last ``days`` days, from scores that know only earlier ones."""
    from starlens.operators.calibration import calibrate_penalty as fit
    raw = extract_review_dataset(spark, tables_dir)
    last_day = raw.agg(F.date_sub(F.max("review_date"), days)).scalar()
    past = raw.where(F.col("review_date") <= last_day)
    feats = sentiment.sku_sentiment_features(sentiment.classify_reviews(past, _t(spark, tables_dir, "model_outputs")))
    return fit(scoring.merge_features(_smoothed(spark, past), feats), raw.where(F.col("review_date") > last_day))


def sku_penalty_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_reviews(spark, tables_dir)
    feats = sentiment.sku_sentiment_features(
        sentiment.classify_reviews(raw, _t(spark, tables_dir, "model_outputs")))
    return scoring.sku_penalty_breakdown(_smoothed(spark, raw), feats)


def largest_rating_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smoothing.largest_rating_adjustments(_smoothed(spark, raw_reviews(spark, tables_dir)))


def mismatch_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.mismatch_by_category(_classified(spark, tables_dir, keep=("category_id",)))


def sample_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.sample_reviews(raw_reviews(spark, tables_dir))


def compare_sentiment_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample once (written, repartitioned), time each model, write the comparison CSV."""
    run = new_run_dir(spark, "model_comparison")
    sample_path = os.path.join(run, "sample")
    sample = sentiment.sample_reviews(raw_reviews(spark, tables_dir))
    write_stage(sample.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "review_id"), sample_path)
    sample = read_stage(spark, sample_path)
    result = sentiment.compare_models(spark, sample, _t(spark, tables_dir, "model_outputs"))
    write_report(result, os.path.join(run, "sentiment_models_compare"))
    return result


def model_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.model_label_agreement(_t(spark, tables_dir, "model_outputs"),
                                           _t(spark, tables_dir, "sentiment_labels"))


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.annotator_agreement(_t(spark, tables_dir, "sentiment_labels"))


# ---------------------------------------------------------------- pages

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "page_snapshots")


def load_page_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split pages into accepted and rejected; write the quarantine table; return rejections."""
    run = new_run_dir(spark, "page_quarantine")
    _, rejected = pages.load_page_snapshots(_pages(spark, tables_dir))
    write_stage(rejected, os.path.join(run, "rejected_pages"))
    return read_stage(spark, os.path.join(run, "rejected_pages"))


def quarantine_blocked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "blocked_products")
    _, rejected = pages.quarantine_blocked_pages(_pages(spark, tables_dir))
    write_stage(rejected, os.path.join(run, "blocked_products"))
    return read_stage(spark, os.path.join(run, "blocked_products"))


def limit_review_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.limit_review_pages(_pages(spark, tables_dir))


def page_fetch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_fetch_coverage(_pages(spark, tables_dir))


def latest_product_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.latest_product_pages(_pages(spark, tables_dir))


def extract_category_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_category_links(_pages(spark, tables_dir))


def extract_title_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_title_description(_pages(spark, tables_dir))


def extract_product_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_product_specs(_pages(spark, tables_dir))


def extract_jsonld_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_jsonld_products(_pages(spark, tables_dir))


def extract_jsonld_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_jsonld_offers(_pages(spark, tables_dir))


def resolve_product_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.resolve_product_identity(_pages(spark, tables_dir))


def segment_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.segment_reviews(_pages(spark, tables_dir))


def extract_review_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_review_fields(_pages(spark, tables_dir))


def extract_star_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_star_ratings(_pages(spark, tables_dir))


def align_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.align_ratings(_pages(spark, tables_dir))


# ---------------------------------------------------------------- URLs and manifest

def build_url_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the manifest, write it as JSON Lines and return it as read back."""
    path = os.path.join(new_run_dir(spark, "manifest"), "product_urls")
    urls.write_manifest(urls.build_url_manifest(_t(spark, tables_dir, "category_links")), path)
    return urls.read_manifest(spark, path)


def slice_url_manifest(spark: SparkSession, tables_dir: str, start: int = 0, end: int = 20) -> DataFrame:
    return urls.slice_url_manifest(urls.build_url_manifest(_t(spark, tables_dir, "category_links")), start, end)


def canonicalize_product_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return urls.canonicalize_product_urls(_t(spark, tables_dir, "review_feed"))


def manifest_ingest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest = urls.build_url_manifest(_t(spark, tables_dir, "category_links"))
    return urls.manifest_ingest_status(manifest, _t(spark, tables_dir, "catalog_products"),
                                       _t(spark, tables_dir, "product_reviews"))


def parse_review_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starlens.functions.dates import parse_ua_date
    feed = _t(spark, tables_dir, "review_feed")
    d = feed.select("date_text").where(F.col("date_text").isNotNull()).distinct()
    return d.select("date_text", parse_ua_date(F.col("date_text")).alias("review_date"))


# ---------------------------------------------------------------- store maintenance

def upsert_categories(spark: SparkSession, tables_dir: str, next_dir: str | None = None) -> DataFrame:
    """Write the store with the next category table and return that table."""
    next_dir = next_dir or new_run_dir(spark, "store")
    nxt = store.upsert_categories(_t(spark, tables_dir, "shop_categories"))
    save_next_store(spark, tables_dir, next_dir, {"shop_categories": nxt})
    return _t(spark, next_dir, "shop_categories")


def upsert_products(spark: SparkSession, tables_dir: str, next_dir: str | None = None) -> DataFrame:
    """Write the store with the next product table and return that table."""
    next_dir = next_dir or new_run_dir(spark, "store")
    nxt = store.upsert_products(_t(spark, tables_dir, "catalog_products"), _t(spark, tables_dir, "product_updates"))
    save_next_store(spark, tables_dir, next_dir, {"catalog_products": nxt})
    return _t(spark, next_dir, "catalog_products").select(
        "id", "url", "category_id", "source_product_id", "title", "brand", "sku", "description_html",
        "description_text", "specs_json", "updated_at")


def assign_product_categories(spark: SparkSession, tables_dir: str, next_dir: str | None = None) -> DataFrame:
    """Put products into the categories that list them; write the store with them, return the assignments."""
    products = _t(spark, tables_dir, "catalog_products")
    path = os.path.join(new_run_dir(spark, "assigned_categories"), "assigned")
    write_stage(store.assign_product_categories(products, _t(spark, tables_dir, "category_links"),
                                                _t(spark, tables_dir, "shop_categories")), path)
    assigned = read_stage(spark, path)
    save_next_store(spark, tables_dir, next_dir or new_run_dir(spark, "store"),
                    {"catalog_products": store.with_categories(products, assigned)})
    return assigned


def compare_product_stores(spark: SparkSession, tables_dir: str, next_dir: str | None = None) -> DataFrame:
    """What the store at ``next_dir`` changes in the products of ``tables_dir``; written with the new values.

    Without ``next_dir`` the waiting product updates are merged first and their effect is shown.
    """
    if next_dir is None:
        next_dir = new_run_dir(spark, "store")
        upsert_products(spark, tables_dir, next_dir)
    path = os.path.join(new_run_dir(spark, "product_differences"), "differences")
    write_stage(differences.product_differences(*[_t(spark, d, "catalog_products") for d in (tables_dir, next_dir)]), path)
    return read_stage(spark, path).drop("product")


def append_reviews(spark: SparkSession, tables_dir: str, next_dir: str | None = None) -> DataFrame:
    """Append feed reviews with new ids to the store and return them; nothing stored is written again."""
    st = _t(spark, tables_dir, "product_reviews")
    appended = store.append_reviews(st, _t(spark, tables_dir, "review_feed"), _t(spark, tables_dir, "catalog_products"))
    rows = _saved_appends(spark, tables_dir, next_dir, store.as_store_rows(appended, st))
    return rows.select("product_id", "source_url", "rating", "review_date", "text", "pros", "cons")


def _saved_appends(spark: SparkSession, tables_dir: str, next_dir: str | None, reviews: DataFrame,
                   **replaced: DataFrame) -> DataFrame:
    """Write the store with new reviews and replaced tables to ``next_dir``; returns the new reviews."""
    next_dir = next_dir or new_run_dir(spark, "store")
    save_next_store(spark, tables_dir, next_dir, replaced, {"product_reviews": reviews})
    return read_stage(spark, table_paths(spark, next_dir, "product_reviews")[-1], schemas.INPUT_SCHEMAS["product_reviews"])


def merge_repeated_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated reviews and hand their model outputs and labels to the review that stays.

    Writes the repaired ``product_reviews``, ``model_outputs`` and ``sentiment_labels`` to a new folder and
    returns the removed reviews.
    """
    run = new_run_dir(spark, "merged_reviews")
    reviews, outputs, labels = (_t(spark, tables_dir, n) for n in ("product_reviews", "model_outputs", "sentiment_labels"))
    removed_path = os.path.join(run, "removed")
    write_stage(repairs.repeated_reviews(reviews), removed_path)
    removed = read_stage(spark, removed_path)
    write_stage(repairs.without_repeats(reviews, removed), os.path.join(run, "product_reviews.parquet"),
                schemas.INPUT_SCHEMAS["product_reviews"])
    for name, rows in (("model_outputs", outputs), ("sentiment_labels", labels)):
        write_stage(repairs.moved_to_kept(rows, removed), os.path.join(run, f"{name}.parquet"), schemas.INPUT_SCHEMAS[name])
    return repairs.moved_counts(removed, outputs, labels)


def recover_missing_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.recover_missing_skus(_t(spark, tables_dir, "catalog_products"), _t(spark, tables_dir, "product_reviews"))


def product_identity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.product_identity_history(_t(spark, tables_dir, "product_updates"))


def review_identity_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.review_identity_as_of(*[_t(spark, tables_dir, n) for n in (
        "product_reviews", "catalog_products", "product_updates")])


def overlapping_sku_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.overlapping_sku_claims(_t(spark, tables_dir, "product_updates"))


def misspelt_skus_and_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.misspelt_skus_and_brands(_t(spark, tables_dir, "catalog_products"))


def refresh_products_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read product attributes again from the newest pages; write the new product table, return what changed."""
    run = new_run_dir(spark, "refreshed_products")
    products = _t(spark, tables_dir, "catalog_products")
    found_path = os.path.join(run, "refreshed")
    write_stage(repairs.refresh_products_from_pages(products, _pages(spark, tables_dir)), found_path)
    found = read_stage(spark, found_path)
    write_stage(repairs.with_refreshed_attributes(products, found), os.path.join(run, "catalog_products.parquet"),
                schemas.INPUT_SCHEMAS["catalog_products"])
    return found.drop("description_html")


# ---------------------------------------------------------------- analytics and data quality

def product_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.product_rating_stats(_t(spark, tables_dir, "catalog_products"), _t(spark, tables_dir, "product_reviews"))


def monthly_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_review_volume(_t(spark, tables_dir, "product_reviews"), _t(spark, tables_dir, "catalog_products"))


def rolling_sku_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rolling_sku_rating(raw_reviews(spark, tables_dir))


def rating_drift_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rating_drift_alerts(raw_reviews(spark, tables_dir))


def rating_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rating_rollup(raw_reviews(spark, tables_dir))


def logistics_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.logistics_share_by_month(raw_reviews(spark, tables_dir))


def duplicate_review_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.duplicate_review_texts(_t(spark, tables_dir, "product_reviews"))


def near_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.near_duplicate_reviews(_t(spark, tables_dir, "product_reviews"))


def spec_key_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.spec_key_frequency(_t(spark, tables_dir, "catalog_products"))


def top_pros_cons_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_pros_cons_terms(_t(spark, tables_dir, "product_reviews"),
                                         _t(spark, tables_dir, "catalog_products"))


def feed_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_batch_audit(_t(spark, tables_dir, "review_feed"))


def repeated_store_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_store_reviews(_t(spark, tables_dir, "product_reviews"))


def sku_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sku_conflicts(_t(spark, tables_dir, "catalog_products"))


def products_missing_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.products_missing_identity(_t(spark, tables_dir, "catalog_products"))


def orphan_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_categories(_t(spark, tables_dir, "catalog_products"), _t(spark, tables_dir, "shop_categories"))


def spec_sku_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.spec_sku_disagreement(_t(spark, tables_dir, "catalog_products"))


def validate_review_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each rule; the breaking rows are written to a quarantine table."""
    summary, breaks = quality.validate_review_store(_t(spark, tables_dir, "product_reviews"),
                                                    _t(spark, tables_dir, "catalog_products"))
    path = os.path.join(new_run_dir(spark, "review_quarantine"), "rule_breaks")
    write_stage(breaks, path)
    counts = read_stage(spark, path).groupBy("rule").agg(F.count(F.lit(1)).alias("_rows"))
    return (summary.drop("rows").join(counts, "rule", "left")
            .select("rule", F.coalesce("_rows", F.lit(0)).cast("long").alias("rows")))


# ---------------------------------------------------------------- approximate summaries

def approx_distinct_skus_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_skus_per_category(raw_reviews(spark, tables_dir))


def approx_review_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.review_lag_quantiles(_t(spark, tables_dir, "product_reviews"), _t(spark, tables_dir, "catalog_products"))


def heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_hitter_products(_t(spark, tables_dir, "product_reviews"))


def approx_near_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.near_duplicate_reviews_minhash(_t(spark, tables_dir, "product_reviews"))


def fit_dirichlet_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.fit_dirichlet_prior(_smoothed(spark, raw_reviews(spark, tables_dir)))


# ---------------------------------------------------------------- models

def _model_register(spark: SparkSession, tables_dir: str) -> str:
    """A text table naming the classifiers trained on the present tables; changed tables have another."""
    names = ["product_reviews", "catalog_products", "shop_categories", "sentiment_labels"]
    state = "|".join([tables_dir, *(f for n in names for p in table_paths(spark, tables_dir, n) for f in [n, *file_states(spark, p)])])
    return work_dir(spark, "sentiment_models", hashlib.sha256(state.encode()).hexdigest()[:20])


def _saved_classifier(spark: SparkSession, tables_dir: str, model_path: str | None) -> PipelineModel:
    """The pipeline at ``model_path``; without a path the one for these tables, trained if none is saved."""
    if model_path is None:
        register = _model_register(spark, tables_dir)
        if not stage_done(spark, register):
            train_sentiment_classifier(spark, tables_dir)
        model_path = spark.read.text(register).agg(F.min("value")).first()[0]
    return PipelineModel.load(model_path)


def train_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on human labels, save the model, log held-out accuracy, return every cleaned review's prediction."""
    path = os.path.join(new_run_dir(spark, "sentiment_model"), "model")
    scored, accuracy = models.train_sentiment_classifier(
        raw_reviews(spark, tables_dir), _t(spark, tables_dir, "sentiment_labels"), model_path=path)
    log.info("held-out balanced accuracy: %.4f (model saved to %s)", accuracy, path)
    spark.createDataFrame([(path,)], "value string").write.mode("append").text(_model_register(spark, tables_dir))
    return scored


def _written_outputs(spark: SparkSession, scored: DataFrame, name: str) -> DataFrame:
    out = os.path.join(new_run_dir(spark, name), "model_outputs")
    write_stage(scored, out, schemas.INPUT_SCHEMAS["model_outputs"])
    return read_stage(spark, out, schemas.INPUT_SCHEMAS["model_outputs"])


def score_sentiment_with_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every cleaned review, cut at 256 tokens, with the saved classifier at ``model_path``."""
    model = _saved_classifier(spark, tables_dir, model_path)
    scored = models.score_with_pipeline(raw_reviews(spark, tables_dir), model, max_tokens=models.MAX_TOKENS)
    return _written_outputs(spark, scored, "sentiment_scores")


def score_unscored_reviews(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the reviews without recorded model outputs, so that they count in the sentiment features too.

    The written rows can be added to ``model_outputs``; a second run then finds nothing to score.
    """
    model = _saved_classifier(spark, tables_dir, model_path)
    missing = models.unscored_reviews(raw_reviews(spark, tables_dir), _t(spark, tables_dir, "model_outputs"),
                                      [sentiment.DEFAULT_MODEL, models.TRAINED_MODEL])
    return _written_outputs(spark, models.score_with_pipeline(missing, model), "added_scores")


# ---------------------------------------------------------------- multi-stage plans

def rating_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starlens.plans.refresh import rating_refresh_run as run
    return run(spark, tables_dir)


def ingest_pages_to_store(spark: SparkSession, tables_dir: str, from_row: int = 0, next_dir: str | None = None) -> DataFrame:
    """Ingest saved pages; write the store with their categories, products and reviews; return new reviews.

    ``from_row`` leaves out products before that row of the URL manifest, so an ingest that stopped can go
    on at the row that :func:`manifest_ingest_status` reports.
    """
    return _ingest_pages(spark, tables_dir, next_dir or new_run_dir(spark, "store"), from_row)


def _ingest_pages(spark: SparkSession, tables_dir: str, next_dir: str, from_row: int = 0, keep_categories: bool = False) -> DataFrame:
    from starlens.plans.ingest import ingest_pages, pages_from_row
    run = new_run_dir(spark, "ingest")
    pages = _pages(spark, tables_dir)
    if from_row:
        pages = pages_from_row(pages, urls.build_url_manifest(_t(spark, tables_dir, "category_links")), from_row)
    res = ingest_pages(pages, _t(spark, tables_dir, "shop_categories"),
                       _t(spark, tables_dir, "catalog_products"), _t(spark, tables_dir, "product_reviews"), keep_categories)
    appended = _saved_appends(spark, tables_dir, next_dir, res.appended_reviews, shop_categories=res.categories,
                              catalog_products=res.products)
    write_stage(res.rejected_pages, os.path.join(run, "rejected_pages"))
    write_stage(res.blocked_products, os.path.join(run, "blocked_products"))
    return appended


def ingest_and_rate(spark: SparkSession, tables_dir: str, next_dir: str | None = None) -> DataFrame:
    """Ingest the saved pages, then rate every SKU from the store that results; products keep their categories.

    Writes the new store, every rating stage and the summaries, and returns the final scores.
    """
    next_dir = next_dir or new_run_dir(spark, "store")
    _ingest_pages(spark, tables_dir, next_dir, keep_categories=True)
    return rating_refresh_run(spark, next_dir)


def resume_manifest_ingest(spark: SparkSession, tables_dir: str, start: int | None = None, end: int | None = None,
                           next_dir: str | None = None) -> DataFrame:
    """Ingest the saved pages of manifest rows ``start`` to ``end``, by default from where the last ingest stopped.

    Writes the store with the new products and reviews and logs how many URLs went well. Returns the appended reviews with their manifest row; none when every URL
    has been ingested.
    """
    from starlens.plans.ingest import ingest_range
    manifest = build_url_manifest(spark, tables_dir)
    products, reviews = _t(spark, tables_dir, "catalog_products"), _t(spark, tables_dir, "product_reviews")
    if start is None:
        row = urls.manifest_ingest_status(manifest, products, reviews).where("resume").select("idx").first()
        start, end = (row.idx, end) if row else (0, 0)
    run = new_run_dir(spark, "range_ingest")
    res = ingest_range(_pages(spark, tables_dir), manifest, _t(spark, tables_dir, "shop_categories"), products, reviews,
                       start, end)
    write_stage(res.urls, os.path.join(run, "url_status"))
    _saved_appends(spark, tables_dir, next_dir, store.as_store_rows(res.appended, reviews), shop_categories=res.categories,
                   catalog_products=res.products)
    for r in read_stage(spark, os.path.join(run, "url_status")).groupBy("status").count().collect():
        log.info("manifest URLs %s: %d", r["status"], r["count"])
    return res.appended.select("idx", F.col("product_url").alias("url"), "rating", "review_date", "text", "pros", "cons")


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starlens.plans.ingest import ingest_report as report
    return report(_pages(spark, tables_dir), _t(spark, tables_dir, "category_links"))


# ---------------------------------------------------------------- streaming

# Every job below takes ``run_dir``, the folder that holds its checkpoint and results. Given the same
# folder again, a job goes on where it stopped and adds only new files; without one it starts afresh.

def _stream_dirs(spark: SparkSession, name: str, run_dir: str | None) -> tuple[str, str]:
    run = run_dir or new_run_dir(spark, name)
    return os.path.join(run, "state"), os.path.join(run, "checkpoint")


def _stream_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file name under which new files of a table arrive."""
    return os.path.split(table_paths(spark, tables_dir, name)[0])


def incremental_review_ingest_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the review feed into the store with null-safe de-duplication; return appended rows."""
    from starlens.streaming import feed
    state, ckpt = _stream_dirs(spark, "review_ingest_stream", run_dir)
    ingest = feed.ReviewIngest(_t(spark, tables_dir, "product_reviews"), _t(spark, tables_dir, "catalog_products"), state)
    feed.run_review_ingest(spark, feed.feed_stream(spark, *_stream_files(spark, tables_dir, "review_feed")), ingest, ckpt)
    return feed.appended_reviews(spark, state)


def incremental_sku_smoothing(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Additive star counts from the store, updated per feed micro-batch, then smoothed ratings."""
    from starlens.streaming import feed
    state, ckpt = _stream_dirs(spark, "sku_smoothing_stream", run_dir)
    base_path = os.path.join(state, "base_slices")
    if not stage_done(spark, base_path):
        write_stage(smoothing.rating_slices(raw_reviews(spark, tables_dir)), base_path, schemas.RATING_SLICES)
    ingest = feed.ReviewIngest(_t(spark, tables_dir, "product_reviews"), _t(spark, tables_dir, "catalog_products"),
                               state, categories=_t(spark, tables_dir, "shop_categories"))
    feed.run_review_ingest(spark, feed.feed_stream(spark, *_stream_files(spark, tables_dir, "review_feed")), ingest, ckpt)
    return feed.incremental_sku_ratings(spark, read_stage(spark, base_path, schemas.RATING_SLICES), state)


def streaming_star_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    from starlens.streaming import feed
    state, ckpt = _stream_dirs(spark, "star_counts_stream", run_dir)
    return feed.run_star_counts(spark, feed.feed_stream(spark, *_stream_files(spark, tables_dir, "review_feed")), state, ckpt)


def windowed_review_arrivals(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    from starlens.streaming import feed
    state, ckpt = _stream_dirs(spark, "arrivals_stream", run_dir)
    return feed.run_hourly_arrivals(spark, feed.feed_stream(spark, *_stream_files(spark, tables_dir, "review_feed")), state, ckpt)


def fetch_sessions(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    from starlens.streaming import sessions
    state, ckpt = _stream_dirs(spark, "fetch_sessions_stream", run_dir)
    return sessions.run_fetch_sessions(spark, sessions.pages_stream(spark, *_stream_files(spark, tables_dir, "page_snapshots")),
                                       state, ckpt)


def review_bursts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Products that got unusually many reviews within a day."""
    from starlens.streaming import arrivals, feed
    state, ckpt = _stream_dirs(spark, "review_bursts_stream", run_dir)
    return arrivals.run_review_bursts(spark, feed.feed_stream(spark, *_stream_files(spark, tables_dir, "review_feed")), state, ckpt)


def reviews_after_page_fetch(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Incoming reviews with the page fetches that they follow."""
    from starlens.streaming import arrivals, feed, sessions
    state, ckpt = _stream_dirs(spark, "reviews_after_fetch_stream", run_dir)
    return arrivals.run_reviews_after_fetch(
        spark, feed.feed_stream(spark, *_stream_files(spark, tables_dir, "review_feed")),
        sessions.pages_stream(spark, *_stream_files(spark, tables_dir, "page_snapshots")), state, ckpt)
