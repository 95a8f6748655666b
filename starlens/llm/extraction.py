"""Main text of web pages by wrapper induction.

Pages of one host share a template. One page of each host serves as a model; every other page's tree is
aligned with it by simple tree matching, which tells which of its blocks fill the same slot. Over all
pages of the host, a slot with the same text everywhere is template, and a varying one is content.
Menus, headers, footers, sidebars, notices, adverts, forms and reader comments vary too; they are known
by their elements and names and are never content. If the page marks an article, and it holds most of what is
left, the rest goes too.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.page_trees import align, outline, parse_page, read_outline
from starlens.llm.storage import written
from starlens.session import broadcast_if_small, ship_package

# Text counts as template when this share of a host's pages, under different titles, has it in one slot, and at
# least so many pages that they can't agree by chance.
TEMPLATE_SHARE = 0.25
MIN_TEMPLATE_PAGES = 3
# Hosts whose models and templates are broadcast; with more of them the join is shuffled.
MAX_BROADCAST_HOSTS = 20_000

PARSED_TYPE = "struct<title:string,blocks:array<struct<slot:int,article:boolean,text:string>>>"
PARSED_ARROW = pa.struct([("title", pa.string()), ("blocks", pa.list_(
    pa.struct([("slot", pa.int32()), ("article", pa.bool_()), ("text", pa.string())])))])


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def content_blocks(html: str | None, model: str | None) -> dict:
    """Title and possible content blocks of a page, each with its slot in the host's model."""
    page = parse_page(html or "")
    align(page.root, read_outline(model or ""))
    return {"title": page.title, "blocks": [
        {"slot": node.number, "article": node.article, "text": text} for node, text in page.blocks if not node.aside]}


def _outlines(html: str) -> Column:
    @F.arrow_udf("string")
    def of_batch(pages: pa.Array) -> pa.Array:
        return pa.array([",".join(map(outline, parse_page(p or "").root.children)) for p in pages.to_pylist()], pa.string())

    return of_batch(F.col(html))


def _parsed(html: str, model: str) -> Column:
    @F.arrow_udf(PARSED_TYPE)
    def of_batch(pages: pa.Array, models: pa.Array) -> pa.Array:
        return pa.array(map(content_blocks, pages.to_pylist(), models.to_pylist()), PARSED_ARROW)

    return of_batch(F.col(html), F.col(model))


def host_models(pages: DataFrame) -> DataFrame:
    """Outline (``model``) of one page of each ``host``, picked by a hash of its URL."""
    order = F.xxhash64("id", "url")
    picked = written(pages.where("host != '' AND html IS NOT NULL").groupBy("host").agg(F.min(order).alias("pick")), "model-pages")
    chosen = pages.where("html IS NOT NULL").withColumn("pick", order).join(
        broadcast_if_small(picked, MAX_BROADCAST_HOSTS), ["host", "pick"])
    return chosen.select("host", _outlines("html").alias("model")).groupBy("host").agg(F.min("model").alias("model"))


def template_slots(parsed: DataFrame) -> DataFrame:
    """The slots (``template``) of each host that hold one text on all of many different pages."""
    blocks = parsed.where("host != ''").select("host", "page.title", F.explode("page.blocks").alias("block")).where("block.slot >= 0")
    digest = F.xxhash64("block.text")
    slots = blocks.groupBy("host", "block.slot").agg(
        F.min(digest).alias("low"), F.max(digest).alias("high"), F.count(F.lit(1)).alias("pages"),
        F.approx_count_distinct("title").alias("titles"))
    hosts = parsed.groupBy("host").agg(F.count(F.lit(1)).alias("of_host"))
    often = F.col("pages") >= F.greatest(F.lit(MIN_TEMPLATE_PAGES), TEMPLATE_SHARE * F.col("of_host"))
    constant = (F.col("low") == F.col("high")) & often & (F.col("titles") * 2 >= F.col("pages"))
    return slots.join(hosts, "host").where(constant).groupBy("host").agg(F.collect_list("slot").alias("template"))


def main_text(blocks: Column) -> Column:
    """The text of the blocks in an article if they hold at least half of all text, else of all blocks."""
    joined = lambda some: F.array_join(F.transform(some, lambda b: b["text"]), " ")
    article = F.filter(blocks, lambda b: b["article"])
    return F.when(F.length(joined(article)) * 2 >= F.length(joined(blocks)), joined(article)).otherwise(joined(blocks))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """One row per page: its id and URL, the main ``text`` and its length ``n_chars`` in code points.

    White space is single spaces throughout, blocks are joined in page order, and nothing else is cut. Null
    and empty pages give an empty text. Pages without a host have no template to compare with. Repeated
    rows are repeated; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"),
                        host_of(F.col(url_column)).alias("host"))
    models = broadcast_if_small(written(host_models(rows), "host-models"), MAX_BROADCAST_HOSTS)
    parsed = written(rows.join(models, "host", "left").select("id", "url", "host", _parsed("html", "model").alias("page")),
                     "parsed-pages")
    templates = broadcast_if_small(written(template_slots(parsed), "host-templates"), MAX_BROADCAST_HOSTS)
    kept = F.filter("page.blocks", lambda b: ~F.coalesce(F.array_contains("template", b["slot"]), F.lit(False)))
    return parsed.join(templates, "host", "left").select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), main_text(kept).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
