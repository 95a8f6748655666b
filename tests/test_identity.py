"""Close values and shared SKUs against brute force over rows made up for these tests."""

import datetime
import random
from itertools import combinations

from starlens import jobs
from starlens.operators import identity


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(rng, value, times):
    for _ in range(times):
        i, kind = rng.randrange(len(value) + 1), rng.choice("idr")
        value = value[:i] + (rng.choice("abї") if kind != "d" else "") + value[i + (kind != "i"):]
    return value


def test_all_values_within_two_edits_are_found(spark):
    rng = random.Random(3)
    values = {"a", "b", "ab", "abc", "xyz", "їж"}
    for length in (1, 2, 3, 5, 8, 22, 23, 24, 25, 26, 27, 60, 300):
        base = "".join(rng.choice("abcdefgh-ї") for _ in range(length))
        values |= {base} | {changed(rng, base, n) for n in (1, 1, 2, 2, 2, 3)}
    rows = [("sku", str(len(v) > 2 and v[0] == "a"), v) for v in values if v]
    got = {tuple(r) for r in identity.close_values(spark.createDataFrame(rows, "field string, context string, value string")).collect()}
    expected = {("sku", *sorted((a, b)), edits(a, b)) for (_, c, a), (_, d, b) in combinations(rows, 2) if c == d and edits(a, b) <= 2}
    assert got == expected and len(got) > 100


def test_overlaps_are_reported_once(spark):
    rng = random.Random(4)
    start = datetime.datetime(2025, 1, 1)
    rows = [(i, start + datetime.timedelta(days=rng.randrange(900), hours=rng.randrange(3)), f"u{rng.randrange(9)}", 1, None, None, None,
             rng.choice(["S", " S ", "T", "", None]), None, None) for i in range(120)]
    updates = spark.createDataFrame(rows, jobs.schemas.INPUT_SCHEMAS["product_updates"])
    claims = [tuple(r) for r in identity.sku_claims(updates).collect()]
    forever = datetime.datetime.max
    expected = []
    for (s, u, a, b), (t, v, c, d) in combinations(sorted(claims, key=lambda r: r[1]), 2):
        if s == t and u != v and max(a, c) < min(b or forever, d or forever):
            end = min(b or forever, d or forever)
            expected.append((s, u, v, max(a, c), None if end == forever else end))
    got = [tuple(r) for r in identity.overlapping_sku_claims(updates).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and len(got) > 20


def test_later_versions_change_no_earlier_review(spark, small_dir):
    reviews, products, updates = (jobs._t(spark, small_dir, n) for n in ("product_reviews", "catalog_products", "product_updates"))
    cut = datetime.datetime(2025, 10, 1)
    early = {r.review_id: tuple(r) for r in identity.review_identity_as_of(reviews, products, updates.where(updates.fetched_at < cut)).collect()}
    late = identity.review_identity_as_of(reviews, products, updates).collect()
    assert len(late) == reviews.count() == len(early)
    assert all(tuple(r) == early[r.review_id] for r in late if r.review_date and r.review_date < cut.date())


def test_keys_of_close_values_are_not_broadcast(spark):
    values = spark.sql("SELECT 'sku' AS field, 'x' AS context, value FROM VALUES ('KV-5500-BK'), ('KV-5501-BK'), ('KV-7700-WH') v(value)")
    pairs = identity.close_values(values)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "Join" in line and "key#" in line and "SortMergeJoin" in line]
    assert [tuple(r) for r in pairs.collect()] == [("sku", "KV-5500-BK", "KV-5501-BK", 1)]
