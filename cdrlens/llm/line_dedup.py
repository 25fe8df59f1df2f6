"""Site-relative line deduplication: drop the lines that a site repeats on many of its pages.

A line's frequency is the number of a site's pages that contain it divided by the site's
pages. Lines above ``max_share`` are boilerplate (menus, notices, footers) and go; the same
line stays on a site where it is rare. Pages with the same lines count as one page, so the
content of a copied page isn't taken for boilerplate. The rule is the same for sites of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.llm.storage import stored

MAX_SHARE = 0.2

INVISIBLE = r"(?is)<!--.*?-->|<(script|style|head)\b.*?</\1\s*>"
BLOCK_TAG = r"(?i)</?(?:p|div|li|ul|ol|h[1-6]|br|hr|tr|td|th|table|nav|article|section|header|footer|aside|main|pre|blockquote)\b[^>]*>"
ANY_TAG = r"</?[a-zA-Z][^>]*>|<![^>]*>"


def visible_lines(html: str | Column) -> Column:
    """The text of a page, one block element a line."""
    html = F.col(html) if isinstance(html, str) else html
    text = F.regexp_replace(F.regexp_replace(html, INVISIBLE, " "), BLOCK_TAG, "\n")
    return F.regexp_replace(text, ANY_TAG, "")


def host(url: str | Column) -> Column:
    """The lower-case host of a URL, without a leading ``www.``; null if there is none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    """A line's key, blind to surrounding blanks; null for a blank line."""
    trimmed = F.trim(line)
    return F.when(trimmed != "", F.xxhash64(trimmed))


def site_boilerplate(pages: DataFrame, site: str, text: str, max_share: float) -> DataFrame:
    """Per site (``site``) its boilerplate lines (``line_keys``).

    Every different page counts a line once; a line on one page only is no boilerplate. One site has
    at most (mean lines per page) / ``max_share`` such lines, whatever its number of pages, so a
    site's list is short.
    """
    keys = F.array_distinct(F.array_compact(F.transform(_lines(F.col(text)), _line_key)))
    different = pages.select(F.col(site).alias("site"), keys.alias("keys")).where("site is not null").distinct()
    # An entry without a key stands for the page itself, so one pass counts lines and pages.
    entries = different.select("site", F.explode(F.array_append("keys", F.lit(None).cast("long"))).alias("line_key"))
    counts = stored(entries.groupBy("site", "line_key").agg(F.count("*").alias("n")).where("n > 1"), "line-counts")
    totals = counts.where("line_key is null").select("site", F.col("n").alias("pages"))
    return (
        counts.where("line_key is not null")
        .join(totals, "site")
        .where(F.col("n") > max_share * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_list("line_key").alias("line_keys"))
    )


def drop_site_boilerplate(pages: DataFrame, site: str, text: str, max_share: float = MAX_SHARE) -> DataFrame:
    """``pages`` with the boilerplate lines of their site removed from ``text``.

    A line goes when more than ``max_share`` of its site's different pages, and at least two of them,
    contain it. Blank lines stay. A null text stays null, and pages without a site keep all lines.
    All other columns pass unchanged, whatever their names.
    """
    found = stored(site_boilerplate(pages, site, text, max_share), "site-boilerplate")
    page, dropped = F.struct(*[pages[f"`{name}`"] for name in pages.columns]).alias("page"), F.col("line_keys")
    joined = pages.select(page).join(found, F.col(f"page.`{site}`") == F.col("site"), "left")
    kept = F.array_join(
        F.filter(_lines(F.col(f"page.`{text}`")), lambda line: ~F.coalesce(F.array_contains(dropped, _line_key(line)), F.lit(False))),
        "\n",
    )
    cleaned = F.when(dropped.isNull(), F.col(f"page.`{text}`")).otherwise(kept)
    return joined.select(*[(cleaned if name == text else F.col(f"page.`{name}`")).alias(name) for name in pages.columns])


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's visible text without the lines that its host repeats.

    Returns ``page_id``, ``host``, ``n_lines`` and ``n_dropped`` (lines that are not blank) and ``text``.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", host("url").alias("host"), visible_lines("html").alias("text")
    )
    filled = lambda text: F.size(F.filter(_lines(text), lambda line: F.trim(line) != ""))
    counted = pages.withColumn("n_lines", F.coalesce(filled(F.col("text")), F.lit(0)).cast("long"))
    left = F.coalesce(filled(F.col("text")), F.lit(0))
    return drop_site_boilerplate(counted, "host", "text").select(
        "page_id", "host", "n_lines", (F.col("n_lines") - left).alias("n_dropped"), "text"
    )
