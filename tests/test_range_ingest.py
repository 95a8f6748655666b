"""Ingest of manifest ranges, its report, and products read again from their pages."""

from collections import Counter, defaultdict

from starlens import jobs
from starlens.operators import repairs
from starlens.sources.tables import read_table


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_report_counts_pages_and_reviews(spark, small_dir):
    report = jobs.ingest_report(spark, small_dir).collect()
    kinds = defaultdict(Counter)
    for r in read_table(spark, small_dir, "page_snapshots").select("product_url", "kind").collect():
        kinds[r.product_url][r.kind] += 1
    blocked = {r.product_url for r in jobs.quarantine_blocked_pages(spark, small_dir).collect()}
    kept = {r.page_id: r.product_url for r in jobs.limit_review_pages(spark, small_dir).collect()}
    reviews = Counter(kept[r.page_id] for r in jobs.extract_review_fields(spark, small_dir).collect() if r.page_id in kept)
    kept_pages = Counter(kept.values())
    for r in report:
        failed = r.url in blocked or not kinds[r.url]["product"]
        read = r.url not in blocked
        assert r.status == ("fail" if failed else "ok")
        assert (r.pages, r.reviews) == (kinds[r.url]["product"] + kept_pages[r.url] * read, reviews[r.url] * read)
        assert (r.ok_total, r.fail_total) == tuple(sum(x.status == s for x in report) for s in ("ok", "fail"))


def test_refreshed_products_equal_their_pages_and_settle(spark, small_dir):
    products, pages = (read_table(spark, small_dir, n) for n in ("catalog_products", "page_snapshots"))
    found = jobs.refresh_products_from_pages(spark, small_dir)
    rows = {r.id: r for r in found.collect()}
    stored = {r.id: r for r in products.collect()}
    newest = {r.product_url: r.page_id for r in jobs.latest_product_pages(spark, small_dir).collect()}
    identity = {r.page_id: r for r in jobs.resolve_product_identity(spark, small_dir).collect()}
    specs = {r.page_id: r.specs for r in jobs.extract_product_specs(spark, small_dir).collect()}
    assert rows and rows.keys() == {i for i, r in stored.items() if r.url in newest}
    for i, r in rows.items():
        page, old = identity[newest[r.url]], stored[i]
        assert (r.page_id, r.title, r.brand, r.sku) == (page.page_id, page.title, page.brand, page.sku)
        assert r.specs == specs[r.page_id]
        now = {"title": old.title, "brand": old.brand, "sku": old.sku, "description_text": old.description_text,
               "specs": old.specs_json}
        assert r.changed == [a for a, v in now.items() if v != r[a]]
    refreshed = repairs.refresh_products_from_pages(products, pages)
    after = repairs.with_refreshed_attributes(products, refreshed)
    assert after.select("id", "category_id").exceptAll(products.select("id", "category_id")).isEmpty()
    again = repairs.refresh_products_from_pages(after, pages)
    assert again.where("size(changed) > 0").isEmpty() and again.count() == len(rows)
