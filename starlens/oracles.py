"""DuckDB statements that state what some jobs return, over the input tables as views.

Each statement lives beside its job's code as a module constant; this module fills in the
shared placeholders (the white space class, the shop host, the analysis dataset) so the
statements can run on their own.
"""

from __future__ import annotations

from starlens.functions.text import WS_CLASS_RE2
from starlens.functions.urls import DEFAULT_BASE
from starlens.operators import analytics, approx, dataset, identity, pages, quality, repairs, scoring, sentiment, smoothing


def _fill(sql: str) -> str:
    return sql.replace("{ws}", WS_CLASS_RE2).replace("{base}", DEFAULT_BASE)


def raw_reviews_sql() -> str:
    return _fill(dataset.EXTRACT_REVIEW_DATASET_SQL)


def over_raw_reviews(sql: str, raw: str | None = None) -> str:
    """A statement reading the view raw_reviews, rewritten to compute it (or ``raw``) inline."""
    return _fill(sql).replace("FROM raw_reviews", f"FROM ({raw or raw_reviews_sql()})")


def with_views(sql: str, views: dict[str, str]) -> str:
    """Prefix ``sql`` (which must not start with WITH) by CTEs defining ``views``."""
    ctes = ",\n".join(f"{name} AS ({body})" for name, body in views.items())
    body = sql.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def classified_sql(raw: str | None = None) -> str:
    return with_views(sentiment.CLASSIFY_REVIEWS_SQL, {"raw_reviews": raw or raw_reviews_sql()})


def features_sql(raw: str | None = None) -> str:
    return with_views(sentiment.SKU_SENTIMENT_FEATURES_SQL, {"classified_reviews": classified_sql(raw)})


def final_scores_sql(raw: str | None = None) -> str:
    return with_views(scoring.FINAL_RATING_SCENARIOS_SQL, {
        "products_agg": over_raw_reviews(smoothing.SMOOTH_SKU_RATINGS_SQL, raw), "features": features_sql(raw)})


def backtest_sql(days: int = 180) -> str:
    """Scores from the reviews up to ``days`` before the last one, against the reviews after that day."""
    dated = f"SELECT *, max(review_date) OVER () - {days} AS last_day FROM ({raw_reviews_sql()})"
    return with_views(scoring.BACKTEST_RATING_SCORES_SQL, {
        "dated": dated, "final_scores": final_scores_sql("SELECT * FROM dated WHERE review_date <= last_day"),
        "later_reviews": "SELECT * FROM dated WHERE review_date > last_day"})


def classified_with_category_sql() -> str:
    sql = sentiment.CLASSIFY_REVIEWS_SQL.replace("SELECT r.review_id, r.sku,", "SELECT r.review_id, r.category_id, r.sku,")
    return with_views(sql, {"raw_reviews": raw_reviews_sql()})


def over(sql: str, **views: str) -> str:
    return with_views(_fill(sql), views)


def oracle_statements() -> dict[str, str]:
    raw = raw_reviews_sql()
    agg = over_raw_reviews(smoothing.SMOOTH_SKU_RATINGS_SQL)
    final = final_scores_sql()
    return {
        "feed_batch_audit": _fill(quality.FEED_BATCH_AUDIT_SQL),
        "merge_repeated_reviews": repairs.MERGE_REPEATED_REVIEWS_SQL,
        "product_identity_history": repairs.PRODUCT_IDENTITY_HISTORY_SQL,
        "review_identity_as_of": over(identity.REVIEW_IDENTITY_AS_OF_SQL,
                                      product_identity_history=repairs.PRODUCT_IDENTITY_HISTORY_SQL),
        "overlapping_sku_claims": over(identity.OVERLAPPING_SKU_CLAIMS_SQL,
                                       product_identity_history=repairs.PRODUCT_IDENTITY_HISTORY_SQL),
        "misspelt_skus_and_brands": _fill(identity.MISSPELT_SKUS_AND_BRANDS_SQL),
        "recover_missing_skus": _fill(repairs.RECOVER_MISSING_SKUS_SQL),
        "backtest_rating_scores": backtest_sql(),
        "annotator_agreement": _fill(sentiment.ANNOTATOR_AGREEMENT_SQL),
        "mismatch_by_category": over(sentiment.MISMATCH_BY_CATEGORY_SQL, classified_reviews=classified_with_category_sql()),
        "latest_product_pages": _fill(pages.LATEST_PRODUCT_PAGES_SQL),
        "limit_review_pages": _fill(pages.LIMIT_REVIEW_PAGES_SQL),
        "quarantine_blocked_pages": _fill(pages.QUARANTINE_BLOCKED_PAGES_SQL),
        "category_star_priors": over(smoothing.CATEGORY_STAR_PRIORS_SQL, raw_reviews=raw),
        "largest_rating_adjustments": over(smoothing.LARGEST_RATING_ADJUSTMENTS_SQL, products_agg=agg),
        "rolling_sku_rating": over(analytics.ROLLING_SKU_RATING_SQL, raw_reviews=raw),
        "rating_drift_alerts": over(analytics.RATING_DRIFT_ALERTS_SQL, raw_reviews=raw),
        "rating_rollup": over(analytics.RATING_ROLLUP_SQL, raw_reviews=raw),
        "logistics_share_by_month": over(analytics.LOGISTICS_SHARE_BY_MONTH_SQL, raw_reviews=raw),
        "category_summary": over(scoring.CATEGORY_SUMMARY_SQL, final_scores=final),
        "brand_summary": over(scoring.BRAND_SUMMARY_SQL, final_scores=final),
        "category_rank_shift": over(scoring.CATEGORY_RANK_SHIFT_SQL, final_scores=final),
        "top_products_per_category": over(scoring.TOP_PRODUCTS_PER_CATEGORY_SQL, final_scores=final),
        "top_pros_cons_terms": _fill(analytics.TOP_PROS_CONS_TERMS_SQL),
        "spec_sku_disagreement": _fill(quality.SPEC_SKU_DISAGREEMENT_SQL),
        "validate_review_store": _fill(quality.VALIDATE_REVIEW_STORE_SQL),
        "heavy_hitter_products": _fill(approx.HEAVY_HITTER_PRODUCTS_SQL),
        "classify_reviews": classified_sql(),
        "sku_sentiment_features": features_sql(),
        "final_rating_scenarios": final_scores_sql(),
        "extract_review_dataset": raw_reviews_sql(),
        "smooth_sku_ratings": over_raw_reviews(smoothing.SMOOTH_SKU_RATINGS_SQL),
        "product_rating_stats": _fill(analytics.PRODUCT_RATING_STATS_SQL),
        "monthly_review_volume": _fill(analytics.MONTHLY_REVIEW_VOLUME_SQL),
        "duplicate_review_texts": _fill(analytics.DUPLICATE_REVIEW_TEXTS_SQL),
        "spec_key_frequency": _fill(analytics.SPEC_KEY_FREQUENCY_SQL),
        "repeated_store_reviews": _fill(quality.REPEATED_STORE_REVIEWS_SQL),
        "sku_conflicts": _fill(quality.SKU_CONFLICTS_SQL),
        "products_missing_identity": _fill(quality.PRODUCTS_MISSING_IDENTITY_SQL),
        "orphan_categories": _fill(quality.ORPHAN_CATEGORIES_SQL),
    }
