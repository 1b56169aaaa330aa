"""Site-relative line dedup: drop lines that stand on too large a share of a host's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_mart.llm.staging import save, small_side

MAX_PAGE_SHARE = 0.1
MIN_PAGES = 3
# Tab, vertical tab, form feed, carriage return, space, no-break space and ideographic space.
WHITE_SPACE = "\t\x0b\x0c\r \xa0\u3000"


def line_hash(line: Column) -> Column:
    """64-bit hash of a line without its outer white space."""
    return F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))


def line_hashes(text: Column) -> Column:
    """64-bit hash of each line without its outer white space."""
    return F.transform(F.split(text, "\n"), line_hash)


def boilerplate_lines(df: DataFrame, host: str, text: str, max_share: float, min_pages: int) -> DataFrame:
    """Per host, the hashes of its boilerplate lines (``host``, ``lines``).

    Pages of one host with the same text count once, so a page that was fetched many
    times doesn't turn its own article into boilerplate. A host's lines over a share s
    number at most 1/s times its mean page length in lines, which bounds the arrays.
    """
    pages = (
        df.select(F.col(host).alias("host"), F.xxhash64(text).alias("page"), F.array_distinct(line_hashes(F.col(text))).alias("lines"))
        .where(F.col("lines").isNotNull())
        .dropDuplicates(["host", "page"])
    )
    pages = save(pages, "site-pages")
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    blank = F.xxhash64(F.lit(""))
    lines = pages.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("on_pages"))
    return (
        lines.where((F.col("on_pages") >= min_pages) & (F.col("line") != blank))
        .withColumnRenamed("host", "line_host")
        .join(totals, F.col("line_host").eqNullSafe(F.col("host")))
        .where(F.col("on_pages") > max_share * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_set("line").alias("lines"))
    )


def drop_site_lines(
    df: DataFrame,
    host: str = "source",
    text: str = "text",
    max_share: float = MAX_PAGE_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """All rows and columns of ``df`` with boilerplate lines taken out of ``text``.

    A line goes if it stands on more than ``max_share`` of its host's pages and on
    ``min_pages`` at least, as a line on one or two pages may be theirs alone. Blank lines stay. Rows without a
    host form one host of their own; null texts stay null, and a page that consists of
    boilerplate alone keeps its row with an empty text.
    """
    found = save(boilerplate_lines(df, host, text, max_share, min_pages), "site-boilerplate")
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    joined = rows.join(small_side(found), F.col(f"row.`{host}`").eqNullSafe(F.col("host")), "left")
    kept = F.filter(F.split(F.col(f"row.`{text}`"), "\n"), lambda line: ~F.array_contains("lines", line_hash(line)))
    cleaned = F.when(F.col("lines").isNull(), F.col(f"row.`{text}`")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[cleaned.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in df.columns])
