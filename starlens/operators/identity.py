"""Listings' SKUs and brands over time and across listings: as-of lookups, shared SKUs, misspellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.text import norm_text, ws_or_null
from starlens.operators.repairs import product_identity_history
from starlens.session import new_run_dir

# DuckDB reference query for the identity of each review's listing; reads product_identity_history.
REVIEW_IDENTITY_AS_OF_SQL = """
SELECT r.id AS review_id, r.product_id, r.review_date, h.version, h.sku, h.brand, h.category_id
FROM product_reviews r
LEFT JOIN catalog_products p ON p.id = r.product_id
LEFT JOIN product_identity_history h ON h.url = p.url AND h.valid_from < r.review_date + INTERVAL 1 DAY
  AND (h.valid_to IS NULL OR h.valid_to >= r.review_date + INTERVAL 1 DAY)
"""

# DuckDB reference query for listings that carried one SKU at the same time; reads product_identity_history.
OVERLAPPING_SKU_CLAIMS_SQL = r"""
WITH v AS (
  SELECT *, nullif(trim(regexp_replace(sku, '{ws}+', ' ', 'g'), ' '), '') AS s FROM product_identity_history
), marked AS (
  SELECT *, count(*) FILTER (s IS DISTINCT FROM before) OVER (PARTITION BY url ORDER BY version) AS run
  FROM (SELECT *, lag(s) OVER (PARTITION BY url ORDER BY version) AS before FROM v)
), claim AS (
  SELECT url, s AS sku, min(valid_from) AS b, CASE WHEN count(*) = count(valid_to) THEN max(valid_to) END AS e
  FROM marked WHERE s IS NOT NULL GROUP BY url, s, run
)
SELECT x.sku, x.url AS url_a, y.url AS url_b, greatest(x.b, y.b) AS overlap_start, least(x.e, y.e) AS overlap_end
FROM claim x JOIN claim y ON x.sku = y.sku AND x.url < y.url COLLATE "C"
  AND x.b < coalesce(y.e, TIMESTAMP '9999-01-01') AND y.b < coalesce(x.e, TIMESTAMP '9999-01-01')
"""

# DuckDB reference query for probable misspellings, by comparing all values; {ws} stands for the white space class.
MISSPELT_SKUS_AND_BRANDS_SQL = r"""
WITH n AS (
  SELECT lower(trim(regexp_replace(sku, '{ws}+', ' ', 'g'), ' ')) AS sku,
         lower(trim(regexp_replace(brand, '{ws}+', ' ', 'g'), ' ')) AS brand,
         lower(trim(regexp_replace(title, '{ws}+', ' ', 'g'), ' ')) AS title
  FROM catalog_products
), used AS (
  SELECT *, CASE WHEN title <> 'unknown title' THEN trim(regexp_replace(replace(title, sku, ' '), '{ws}+', ' ', 'g'), ' ') END AS rest
  FROM n WHERE sku <> '' AND brand <> ''
), pairs AS (
  SELECT DISTINCT 'sku' AS field, a.sku AS value_a, b.sku AS value_b
  FROM used a JOIN used b ON a.brand = b.brand AND a.rest = b.rest AND a.sku < b.sku COLLATE "C"
  UNION ALL
  SELECT DISTINCT 'brand', a.brand, b.brand FROM used a JOIN used b ON a.sku = b.sku AND a.brand < b.brand COLLATE "C"
), counts AS (
  SELECT 'sku' AS field, sku AS value, count(*) AS n FROM used GROUP BY sku
  UNION ALL SELECT 'brand', brand, count(*) FROM used GROUP BY brand
)
SELECT p.field, value_a, value_b, levenshtein(value_a, value_b)::INTEGER AS distance, a.n AS listings_a, b.n AS listings_b
FROM pairs p JOIN counts a ON a.field = p.field AND a.value = value_a JOIN counts b ON b.field = p.field AND b.value = value_b
WHERE levenshtein(value_a, value_b) <= 2
"""


# ---------------------------------------------------------------- identity on a date

def review_identity_as_of(reviews: DataFrame, products: DataFrame, updates: DataFrame) -> DataFrame:
    """Each review with the version of its listing's SKU, brand and category at the end of the review's day.

    One pass over versions and review days in order of time carries the last version forward. It sees a
    listing's day once, however many reviews the day has; the result then meets the reviews in a plain join.
    """
    days = reviews.where(F.col("review_date").isNotNull()).select("product_id", "review_date").distinct()
    asked = days.join(products.select(F.col("id").alias("product_id"), "url"), "product_id").select(
        "url", F.date_add("review_date", 1).cast("timestamp_ntz").alias("at"), "product_id", "review_date")
    known = product_identity_history(updates).select(
        "url", F.col("valid_from").alias("at"), F.struct("version", "sku", "brand", "category_id").alias("identity"))
    # A version that starts with the next day comes after the day it doesn't belong to.
    so_far = Window.partitionBy("url").orderBy("at", F.col("identity").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = (asked.unionByName(known, allowMissingColumns=True)
             .withColumn("identity", F.last("identity", ignorenulls=True).over(so_far))
             .where("product_id IS NOT NULL").select("product_id", "review_date", "identity"))
    return reviews.select(F.col("id").alias("review_id"), "product_id", "review_date").join(
        found, ["product_id", "review_date"], "left").select("review_id", "product_id", "review_date", "identity.*")


# ---------------------------------------------------------------- one SKU, two listings

# Claims meet within stretches of time of this length.
CLAIM_DAYS = 30


def sku_claims(updates: DataFrame) -> DataFrame:
    """Periods in which a listing carried one SKU; ``until`` is NULL while it still does."""
    versions = product_identity_history(updates).withColumn("sku", ws_or_null("sku"))
    in_time = Window.partitionBy("url").orderBy("version")
    begins = (F.col("version") == 1) | ~F.col("sku").eqNullSafe(F.lag("sku").over(in_time))
    starts = versions.withColumn("begins", begins).where("begins").withColumn(
        "until", F.lead("valid_from").over(in_time))
    return starts.where("sku IS NOT NULL").select("sku", "url", F.col("valid_from").alias("since"), "until")


def overlapping_sku_claims(updates: DataFrame) -> DataFrame:
    """Periods in which two listings carried the same SKU, each once.

    Two claims overlap when the later one starts while the earlier one lasts. So every claim is looked up
    in the stretch of time it starts in, among the claims that last into that stretch. Neither a popular SKU
    nor a long period puts all its comparisons into one task.
    """
    path = new_run_dir(updates.sparkSession, "sku_claims")
    sku_claims(updates).write.parquet(path)
    claims = updates.sparkSession.read.parquet(path)

    def stretch(time: Column) -> Column:
        return F.floor(F.datediff(time, F.lit("1970-01-01").cast("date")) / CLAIM_DAYS)

    last = claims.agg(F.max("since")).scalar()  # no claim starts later, so open ones need not reach further
    upto = F.greatest("since", F.least(F.coalesce("until", last), last))
    lasting = claims.select("sku", F.explode(F.sequence(stretch(F.col("since")), stretch(upto))).alias("stretch"),
                            *[F.col(c).alias("_" + c) for c in ("url", "since", "until")])
    later = claims.withColumn("stretch", stretch(F.col("since"))).join(lasting, ["sku", "stretch"]).where(
        (F.struct("_since", "_url") < F.struct("since", "url")) & (F.col("url") != F.col("_url"))
        & (F.col("_until").isNull() | (F.col("_until") > F.col("since"))))
    return later.select("sku", F.least("url", "_url").alias("url_a"), F.greatest("url", "_url").alias("url_b"),
                        F.col("since").alias("overlap_start"), F.least("until", "_until").alias("overlap_end"))


# ---------------------------------------------------------------- misspellings

MAX_EDITS = 2
# Values up to this length are found by what is left when characters are deleted, longer ones by their thirds.
SHORT_VALUE = 24


def _with_one_deleted(value: Column) -> Column:
    places = F.when(F.length(value) > 0, F.sequence(F.lit(1), F.length(value))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(value, F.lit(1), i - 1), F.substring(value, i + 1, F.length(value))))


def _rests(value: Column) -> Column:
    """The value with up to two characters deleted. Values within two edits have such a rest in common."""
    once = _with_one_deleted(value)
    return F.array_distinct(F.concat(F.array(value), once, F.flatten(F.transform(once, _with_one_deleted))))


def _thirds(value: Column, length: Column, shifts: range) -> Column:
    """Parts of ``value`` where a value of ``length`` has its thirds, moved by each of ``shifts``.

    Two edits leave one third untouched and move it by two places at most.
    """
    size = F.floor(length / 3).cast("int")
    parts = [F.concat_ws(":", length, F.lit(third), F.substring(value, size * third + 1 + shift, size if third < 2 else length - 2 * size))
             for third in range(3) for shift in shifts]
    return F.array_distinct(F.array(*parts))


def close_values(values: DataFrame) -> DataFrame:
    """Pairs of different values of one ``field`` and ``context`` within two edits, as value_a < value_b.

    Values alone in their context have no partner and get no keys.
    """
    shared = values.groupBy("field", "context").agg(F.count(F.lit(1)).alias("values")).where("values > 1")
    values = values.join(shared, ["field", "context"], "left_semi")
    value, length = F.col("value"), F.length("value")
    longer = F.flatten(F.array(*[_thirds(value, length - n, range(-MAX_EDITS, MAX_EDITS + 1)) for n in range(MAX_EDITS + 1)]))
    no_keys = F.array().cast("array<string>")
    of_shorter = F.when(length <= SHORT_VALUE, _rests(value)).otherwise(_thirds(value, length, range(1)))
    of_longer = F.concat(F.when(length <= SHORT_VALUE + MAX_EDITS, _rests(value)).otherwise(no_keys),
                         F.when(length > SHORT_VALUE, longer).otherwise(no_keys))

    def keyed(keys: Column, name: str) -> DataFrame:
        return values.select("field", F.explode(keys).alias("part"), value.alias(name), "context").select(
            "field", F.xxhash64("context", "part").alias("key"), F.col("context").alias(name + "_context"), name)

    # Each value has up to hundreds of keys, which Spark's size estimate leaves out; without the hint it would broadcast them.
    pairs = keyed(of_shorter, "shorter").join(keyed(of_longer, "longer").hint("merge"), ["field", "key"]).where(
        (F.col("shorter") != F.col("longer")) & (F.col("shorter_context") == F.col("longer_context"))
        & (F.length("shorter") <= F.length("longer")))
    found = pairs.select("field", F.least("shorter", "longer").alias("value_a"), F.greatest("shorter", "longer").alias("value_b"))
    return found.distinct().withColumn("distance", F.levenshtein("value_a", "value_b", MAX_EDITS)).where("distance > 0")


def misspelt_skus_and_brands(products: DataFrame) -> DataFrame:
    """SKUs within two edits on listings that else agree, and brands within two edits on one SKU.

    Case and spacing don't matter. Listings agree when brand and title do, the SKU left out of the title.
    """
    norm = products.select(norm_text("sku").alias("sku"), norm_text("brand").alias("brand"), norm_text("title").alias("title"))
    path = new_run_dir(products.sparkSession, "listing_names")
    rest = F.when(F.col("title") != "unknown title", norm_text(F.replace("title", F.col("sku"), F.lit(" "))))
    norm.where("sku != '' AND brand != ''").withColumn("rest", rest).groupBy("sku", "brand", "rest").agg(
        F.count(F.lit(1)).alias("listings")).write.parquet(path)
    used = products.sparkSession.read.parquet(path)
    values = used.where("rest IS NOT NULL").select(
        F.lit("sku").alias("field"), F.to_json(F.array("brand", "rest")).alias("context"), F.col("sku").alias("value")).union(
        used.select(F.lit("brand"), "sku", "brand")).distinct()
    counts = used.groupBy(F.lit("sku").alias("field"), F.col("sku").alias("value")).agg(F.sum("listings").alias("n")).union(
        used.groupBy(F.lit("brand"), "brand").agg(F.sum("listings")))
    found = close_values(values)
    for side in ("a", "b"):
        found = found.join(counts.select("field", F.col("value").alias(f"value_{side}"), F.col("n").alias(f"listings_{side}")),
                           ["field", f"value_{side}"])
    return found.select("field", "value_a", "value_b", "distance", "listings_a", "listings_b")
