"""Ingest of saved pages into the store, whole or for a range of the URL manifest, and its report.

Everything about which pages to read is decided on :func:`page_facts`, the pages without their HTML: schema
rules, anti-bot challenges, the newest product page, the review pages before the first repeated URL. The
HTML then meets that short list once, each page is parsed once for what its kind holds, and products and
reviews both come from the written parse.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.dates import parse_ua_date
from starlens.functions.text import text_prefix
from starlens.functions.urls import canonical_product_url, comments_url
from starlens.operators import pages as P
from starlens.operators import store
from starlens.operators.urls import build_url_manifest, slice_url_manifest
from starlens.session import broadcast_if_small, new_run_dir

log = logging.getLogger(__name__)

PIECES_OF_KIND = {"product": ("product",), "reviews": ("lines", "stars")}


@dataclass
class IngestResult:
    categories: DataFrame
    products: DataFrame
    appended_reviews: DataFrame
    rejected_pages: DataFrame
    blocked_products: DataFrame


@dataclass
class RangeResult:
    """``appended`` has the manifest row of each new review beside its store columns."""
    categories: DataFrame
    products: DataFrame
    appended: DataFrame
    urls: DataFrame


def _written(df: DataFrame, name: str) -> DataFrame:
    path = os.path.join(new_run_dir(df.sparkSession, "page_ingest"), name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def page_facts(pages: DataFrame) -> DataFrame:
    """The pages without HTML, written once, with what the HTML says about them (``blank``, ``challenge``)."""
    return _written(P.with_html_verdicts(pages).drop("html"), "page_facts")


def pages_to_parse(good: DataFrame) -> DataFrame:
    """Of unblocked products: the newest product page, and each fetch's review pages in order."""
    newest = P.latest_product_pages(good).select("page_id")
    return good.join(newest.union(P.limit_review_pages(good).select("page_id")), "page_id", "left_semi")


def parsed_pages(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """Parse the chosen pages once and write the result; a page stored twice counts once."""
    keep = ("kind", "product_url", "batch_id", "page_seq", "fetched_at", "category_id")
    ids = broadcast_if_small(chosen.select("page_id", "batch_id", "fetched_at", F.col("product_url").alias("_url")))
    html = pages.join(ids, ["page_id", "batch_id", "fetched_at"]).withColumn("product_url", F.col("_url"))
    parsed = P.parse_pages(html, ("product", "lines", "stars"), keep=keep, pieces_of_kind=PIECES_OF_KIND)
    return _written(parsed.dropDuplicates(["page_id"]), "parsed_pages")


def product_records(parsed: DataFrame, unknown_category_id) -> DataFrame:
    """One product record per parsed product page."""
    pages = parsed.where(F.col("kind") == "product")
    return P.resolve_identity(pages, keep=("batch_id", "fetched_at", "category_id")).select(
        "batch_id", "fetched_at", F.col("product_url").alias("url"),
        F.coalesce(F.col("category_id"), F.lit(unknown_category_id)).alias("category_id"),
        "source_product_id", "title", "brand", "sku", "description_html", "description_text", "specs_json")


def review_rows(parsed: DataFrame) -> DataFrame:
    """Reviews of the parsed review pages, in the review feed's layout and with their page."""
    aligned = P.aligned_reviews(parsed.where(F.col("kind") == "reviews"))
    return aligned.select("batch_id", "product_url", "page_seq", F.col("kept_pos").alias("pos"), "fetched_at",
                          "rating", "date_text", "text", "pros", "cons", "page_id")


def pages_from_row(pages: DataFrame, manifest: DataFrame, first_row: int) -> DataFrame:
    """Pages of the manifest's products from ``first_row`` on; pages of no listed product stay out."""
    wanted = manifest.where(F.col("idx") >= first_row).select(F.col("url").alias("_wanted"))
    return pages.join(wanted, canonical_product_url("product_url") == F.col("_wanted"), "left_semi")


def _accepted_by_product(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted pages, those of unblocked products, rejected pages), all without HTML, by canonical URL."""
    accepted, rejected = P.split_by_rules(page_facts(pages))
    accepted = accepted.withColumn("product_url", canonical_product_url("product_url"))
    blocked = P.challenged_products(accepted)
    return accepted, accepted.join(blocked.select("product_url"), "product_url", "left_anti"), rejected


def _in_stored_categories(records: DataFrame, products: DataFrame, unknown_category_id) -> DataFrame:
    """Product records in the category that the store has for them; new products in the catch-all one."""
    stored = products.select("url", F.col("category_id").alias("_stored"), F.lit(True).alias("_known"))
    return records.join(stored, "url", "left").withColumn(
        "category_id", F.when(F.col("_known"), F.col("_stored")).otherwise(unknown_category_id)).drop("_stored", "_known")


def ingest_pages(pages: DataFrame, categories: DataFrame, products: DataFrame, reviews: DataFrame,
                 keep_categories: bool = False) -> IngestResult:
    """Everything that saved pages change in the store.

    Products take the category under which their page was fetched, or with ``keep_categories`` keep their own.
    """
    accepted, good, rejected = _accepted_by_product(pages)
    parsed = parsed_pages(pages, pages_to_parse(good))
    new_categories = store.upsert_categories(categories)
    unknown_id = new_categories.where(F.col("url") == "about:unknown").agg(F.min("id")).scalar()
    records = product_records(parsed, unknown_id)
    if keep_categories:
        records = _in_stored_categories(records, products, unknown_id)
    new_products = _written(store.upsert_products(products, records), "products")
    appended = store.append_reviews(reviews, review_rows(parsed).drop("page_id"), new_products)
    return IngestResult(new_categories, new_products, store.as_store_rows(appended, reviews), rejected,
                        P.challenged_products(accepted))


def ingest_range(pages: DataFrame, manifest: DataFrame, categories: DataFrame, products: DataFrame, reviews: DataFrame,
                 start: int, end: int | None = None) -> RangeResult:
    """Ingest the pages of manifest rows ``start`` to ``end`` (exclusive; the manifest's end if None).

    Pages belong to a URL when their ``product_url`` equals it exactly. URLs without a product page or with a
    challenge page add nothing and are reported as failed; the others are not held up by them. Reviews are
    offered in the order of batch, page and position, so ranges ingested one after another append what one
    run over all of them appends.
    """
    rows = _written(manifest.where(F.col("idx") >= start) if end is None else slice_url_manifest(manifest, start, end), "range")
    wanted = broadcast_if_small(rows.select(F.col("url").alias("product_url")))
    facts = page_facts(pages.join(wanted, "product_url", "left_semi"))
    fetched = facts.where(F.col("kind") == "product").select("product_url").distinct()
    blocked = P.challenged_products(facts).select("product_url")
    ready = fetched.join(blocked, "product_url", "left_anti")
    parsed = parsed_pages(pages, pages_to_parse(facts.join(ready, "product_url", "left_semi")))

    new_categories = store.upsert_categories(categories)
    unknown_id = new_categories.where(F.col("url") == "about:unknown").agg(F.min("id")).scalar()
    new_products = _written(store.upsert_products(products, product_records(parsed, unknown_id)), "products")
    ids = new_products.select(F.col("id").alias("product_id"), F.col("url").alias("product_url"))
    offered = _written(
        review_rows(parsed).join(ids, "product_url").join(rows.withColumnRenamed("url", "product_url"), "product_url")
        .withColumn("review_date", parse_ua_date("date_text")).withColumn("text_prefix", text_prefix("text"))
        .withColumn("source_url", comments_url("product_url")), "offered_reviews")
    appended = store.unstored_reviews(reviews, offered, order=["batch_id", "page_seq", "page_id", "pos"],
                                      carried=["fetched_at", "source_url", "idx", "product_url"])
    status = rows.join(ready.select(F.col("product_url").alias("url"), F.lit("ok").alias("_ok")), "url", "left").select(
        "idx", "url", F.coalesce("_ok", F.lit("failed")).alias("status"))
    return RangeResult(new_categories, new_products, _written(appended, "appended"), status)


def ingest_report(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Per manifest URL: pages read, reviews extracted, rows offered for insert and status.

    Status is 'fail' when the product's review pages were blocked or no product page was
    saved, else 'ok'; ``ok_total`` and ``fail_total`` repeat the run totals on every row.
    A blocked product's pages are not read, so its counts of review pages and reviews stay 0.
    """
    accepted, good, _ = _accepted_by_product(pages)
    counts = accepted.groupBy(F.col("product_url").alias("url")).agg(
        F.count_if(F.col("kind") == "product").alias("product_pages"), F.bool_or("challenge").alias("blocked"))
    kept = P.limit_review_pages(good)
    parsed = parsed_pages(pages, good.join(kept.select("page_id"), "page_id", "left_semi"))
    read = parsed.groupBy(F.col("product_url").alias("url")).agg(
        F.count(F.lit(1)).alias("review_pages"), F.sum(F.size(P.kept_reviews(F.col("lines")))).alias("reviews"))
    zero = F.lit(0)
    failed = F.coalesce("blocked", F.lit(False)) | (F.coalesce("product_pages", zero) == 0)
    report = _written(
        build_url_manifest(links).join(counts, "url", "left").join(read, "url", "left").select(
            "idx", "url", (F.coalesce("product_pages", zero) + F.coalesce("review_pages", zero)).cast("long").alias("pages"),
            F.coalesce("reviews", zero).cast("long").alias("reviews"),
            F.coalesce("reviews", zero).cast("long").alias("attempted_insert"),
            F.when(failed, "fail").otherwise("ok").alias("status")), "report")
    totals = [report.agg(F.count_if(F.col("status") == s)).scalar().alias(f"{s}_total") for s in ("ok", "fail")]
    return report.select("*", *totals)
