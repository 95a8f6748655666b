"""Differences between two states of the product store, and their application."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Groups of products whose digests are compared; only groups that differ are compared row by row.
DIGEST_GROUPS = 4096
# When a product was last written says nothing about the product.
NOT_COMPARED = ("url", "updated_at")


def _comparable(products: DataFrame, column: str) -> Column:
    """The column in a form in which equal values are equal; maps have no order."""
    is_map = isinstance(products.schema[column].dataType, T.MapType)
    return F.sort_array(F.map_entries(column)) if is_map else F.col(column)


def _group() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(DIGEST_GROUPS)).cast("int").alias("group")


def _digests(products: DataFrame) -> DataFrame:
    """One number for all products of a group, whatever their order."""
    # A null and an empty value hash alike unless nulls are told apart.
    compared = [c for c in products.columns if c not in NOT_COMPARED]
    row = F.xxhash64("url", *[x for c in compared for x in (F.col(c).isNull(), _comparable(products, c))])
    return products.select(_group(), row.cast("decimal(38,0)").alias("row")).groupBy("group").agg(F.sum("row").alias("digest"))


def product_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Products that are only in one store or differ: ``url``, ``change``, ``changed`` columns and ``product``.

    ``change`` is added, removed or changed; ``product`` holds the new values, NULL for removed ones. Products
    are matched by exact url, which must be unique. Stores have the same columns; ``updated_at`` isn't compared.
    """
    groups = _digests(old).join(_digests(new).withColumnRenamed("digest", "_digest"), "group", "full_outer").where(
        ~F.col("digest").eqNullSafe(F.col("_digest"))).select("group")
    differing = F.broadcast(groups)  # DIGEST_GROUPS numbers at most

    def side(products: DataFrame, name: str) -> DataFrame:
        forms = F.struct(*[_comparable(products, c).alias(c) for c in products.columns if c not in NOT_COMPARED])
        return products.withColumn("group", _group()).join(differing, "group", "left_semi").select(
            "url", forms.alias(name), F.struct(*products.columns).alias(name + "_row"))

    both = side(old, "old").join(side(new, "new"), "url", "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in old.columns if c not in NOT_COMPARED]))
    change = F.when(F.col("old_row").isNull(), "added").when(F.col("new_row").isNull(), "removed").otherwise("changed")
    return both.select("url", change.alias("change"), F.when(change == "changed", changed).otherwise(F.array().cast("array<string>"))
                       .alias("changed"), F.col("new_row").alias("product")).where("change != 'changed' OR size(changed) > 0")


def apply_differences(old: DataFrame, differences: DataFrame) -> DataFrame:
    """The new store, from the old one and what differs."""
    untouched = old.join(differences.select("url"), "url", "left_anti").select(old.columns)
    return untouched.unionByName(differences.where("change != 'removed'").select("product.*"))
