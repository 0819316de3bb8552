"""Removal of boilerplate lines by how many of a site's pages carry them.

For every site, the pages that contain a line are divided by all pages of the
site; lines above a ratio are menus, notices and slogans, and are dropped.
Exact copies of a page count once, so that a page with many copies does not
turn its own text into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import Interim, positional, restored
from marketlens.sources.tables import scan_table

#: A line is boilerplate if more than this share of the site's pages has it,
MAX_RATIO = 0.02
#: and at least so many pages do, which protects sites with few pages.
MIN_PAGES = 5


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _has_words(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def boilerplate_lines(docs: DataFrame, text_col: str = "text", site_col: str = "source", max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per site that has boilerplate: ``site`` and ``keys``, the hashes of its frequent lines.

    A page with L lines can add to L lines only, so a site has at most
    L / max_ratio frequent lines for an average page of L lines, however many
    pages it has.
    """
    lines = F.filter(F.split(F.col(text_col), "\n"), _has_words)
    # Pages as (site, text hash, line hashes): equal texts collapse before lines are counted.
    pages = docs.select(
        F.struct(F.col(site_col).cast("string").alias("name")).alias("site"), F.xxhash64(text_col).alias("page"),
        F.array_distinct(F.transform(lines, _line_key)).alias("keys"),
    ).dropDuplicates(["site", "page"])
    counts = pages.select("site", F.explode_outer("keys").alias("key")).groupBy("site", "key").agg(F.count("*").alias("n"))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    return (
        counts.where(F.col("key").isNotNull() & (F.col("n") >= min_pages)).join(totals, "site")
        .where(F.col("n") > max_ratio * F.col("pages"))
        .groupBy("site").agg(F.collect_list("key").alias("keys"))
    )


def drop_boilerplate_lines(docs: DataFrame, text_col: str = "text", site_col: str = "source",
                           max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES,
                           max_loss: float = 1) -> DataFrame:
    """``docs`` with boilerplate lines removed from the text, plus ``dropped_lines``, their number.

    Lines are compared without outer spaces; lines without words are kept.
    A NULL text stays NULL and a text without boilerplate stays as it is.
    Texts that are nearly copies of each other can make their own lines
    frequent.  Where such copies are removed later, pass a ``max_loss`` below 1:
    a page that would lose a larger share of its characters then stays whole.
    Pages without a
    site form one site.  Repeated rows are cleaned one by one.  An existing column
    ``dropped_lines`` is replaced.
    """
    # Written first: the planner then knows its true size, and broadcasts it only if it is small.
    frequent = Interim(docs.sparkSession, "lines").keep(
        boilerplate_lines(docs, text_col, site_col, max_ratio, min_pages), "frequent")
    rows, names = positional(docs)
    text = F.col(names[text_col])
    frequent_line = lambda x: F.array_contains(F.col("keys"), _line_key(x)) & _has_words(x)
    cleaned = (
        rows.withColumn("site", F.struct(F.col(names[site_col]).cast("string").alias("name"))).join(frequent, "site", "left")
        .withColumn("good", F.when(F.col("keys").isNotNull(), F.filter(F.split(text, "\n"), lambda x: ~frequent_line(x))))
        .withColumn("clean", F.array_join("good", "\n"))
        .withColumn("changed", F.coalesce(F.length("clean") >= (1 - max_loss) * F.length(text), F.lit(False)))
    )
    dropped = F.when(F.col("changed"), F.size(F.split(text, "\n")) - F.size("good")).otherwise(0).cast("long")
    # Without a frequent line the joined lines are the text itself.
    clean = F.when(F.col("changed"), F.col("clean")).otherwise(text)
    return cleaned.withColumns({names[text_col]: clean, "dropped": dropped}).select(
        *restored(names, ("dropped_lines",)), F.col("dropped").alias("dropped_lines"))


def run_site_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text after removal of the lines that its source repeats on many pages."""
    docs = scan_table(spark, root, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs).select("doc_id", "source", "dropped_lines", "text")
