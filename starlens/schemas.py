"""Declared schemas of the input tables and of the stage tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D, B = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampNTZType()
SPEC_MAP = T.MapType(S, S)
LABEL_SCORES = T.ArrayType(T.StructType([T.StructField("label", S), T.StructField("score", D)]))


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "shop_categories": _struct(("id", L), ("name", S), ("url", S)),
    "catalog_products": _struct(
        ("id", L), ("category_id", L), ("source_product_id", S), ("title", S), ("brand", S),
        ("sku", S), ("url", S), ("description_html", S), ("description_text", S),
        ("specs_json", SPEC_MAP), ("updated_at", TS),
    ),
    "product_reviews": _struct(
        ("id", L), ("product_id", L), ("source", S), ("source_review_id", S), ("source_url", S),
        ("author_name", S), ("author_badge", S), ("rating", I), ("review_date", DATE), ("text", S),
        ("pros", S), ("cons", S), ("raw_json", S), ("ingested_at", TS),
    ),
    "review_feed": _struct(
        ("batch_id", L), ("product_url", S), ("page_seq", I), ("pos", I), ("fetched_at", TS),
        ("rating", I), ("date_text", S), ("text", S), ("pros", S), ("cons", S),
    ),
    "product_updates": _struct(
        ("batch_id", L), ("fetched_at", TS), ("url", S), ("category_id", L), ("source_product_id", S),
        ("title", S), ("brand", S), ("sku", S), ("description_text", S), ("specs_json", SPEC_MAP),
    ),
    "category_links": _struct(
        ("link_id", L), ("category_id", L), ("page_no", I), ("seen_at", TS), ("href", S),
    ),
    "page_snapshots": _struct(
        ("page_id", L), ("batch_id", L), ("kind", S), ("product_url", S), ("page_url", S),
        ("page_seq", I), ("category_id", L), ("fetched_at", TS), ("html", S),
    ),
    "model_outputs": _struct(
        ("review_id", L), ("model", S), ("scores", LABEL_SCORES), ("is_logits", B), ("scored_at", TS),
    ),
    "sentiment_labels": _struct(
        ("review_id", L), ("label", S), ("annotator_id", I), ("labeled_at", TS),
    ),
}

RAW_REVIEWS = _struct(
    ("review_id", L), ("product_id", L), ("rating", I), ("text", S), ("pros", S), ("cons", S),
    ("review_date", DATE), ("review_url", S), ("product_pk", L), ("product_name", S), ("brand", S),
    ("sku", S), ("product_url", S), ("category_id", L), ("category_name", S),
)

CLASSIFIED_REVIEWS = _struct(
    ("review_id", L), ("sku", S), ("rating", I), ("text", S), ("sent_label_raw", S),
    ("sent_score", D), ("sentiment", S), ("relevant_quality", B), ("mismatch", B),
)

FEATURES = _struct(
    ("sku", S), ("reviews_count", L), ("sent_pos", L), ("sent_neu", L), ("sent_neg", L),
    ("relevant_share", D), ("mismatch_share", D), ("avg_sent_score", D), ("sent_pos_share", D),
    ("sent_neg_share", D),
)

PRODUCTS_AGG = _struct(
    ("sku", S), ("n_1", L), ("n_2", L), ("n_3", L), ("n_4", L), ("n_5", L), ("reviews_count", L),
    ("category_id", L), ("category_name", S), ("brand", S), ("rating_raw", D), ("rating_smoothed", D),
)

# Additive star counts at the grain (sku, category_id, category_name, brand): the smoothing
# is recomputed from these without rescanning reviews.
RATING_SLICES = _struct(
    ("sku", S), ("category_id", L), ("category_name", S), ("brand", S),
    ("n_1", L), ("n_2", L), ("n_3", L), ("n_4", L), ("n_5", L),
)

FINAL_SCORES = _struct(
    ("sku", S), ("brand", S), ("category_id", L), ("category_name", S), ("reviews_count", L),
    ("rating_raw", D), ("rating_smoothed", D), ("base_score", D), ("final_score__soft", D),
    ("final_score__balanced", D), ("final_score__strict", D), ("final_score__very_strict", D),
)

STORE_REVIEW_COLUMNS = [f.name for f in INPUT_SCHEMAS["product_reviews"].fields]
