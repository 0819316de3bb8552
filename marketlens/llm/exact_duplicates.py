"""Exact duplicates by sorting contents.

1. Sampled splitters deal the normalised texts out by range: by their first characters, then by a hash of the whole,
   so that equal texts meet and a common opening does not fill one task.
2. Every task sorts its texts, on disk where they do not fit in memory.  Equal texts are then neighbours; neighbours
   are compared in full, and the smallest id of each run is the one to keep.
3. A text with more copies than half a task should hold is cut into slices, which are sorted apart.  Their results,
   one row a slice and text, are joined by the SHA-256 of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import Interim, positional, restored
from marketlens.sources.tables import scan_table

#: Runs of ASCII white space, which count as one space.
SPACES = r"[\x20\x09-\x0D]+"
#: First characters of a text that the splitters hold.
OPENING = 32
#: Slices that an even share of the rows, or of their characters, may take up in a task.
SLICES_A_TASK = 2


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest id among the documents with the same normalised text, ``group_size`` their number and
    ``text_sha256`` the digest of that text in UTF-8.

    A NULL text equals an empty one.  Repeated rows count each and are marked alike.  A document without an id is
    never the one to keep, unless no document of its group has an id; then ``keep_id`` is NULL and all are kept.  An
    empty table gives no rows.
    """
    tables = Interim(docs.sparkSession, "exact")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("content"), size.alias("size"))
    rows = rows.withColumn("hash", F.xxhash64("content"))

    n, characters = docs.agg(F.count(F.lit(1)), F.sum(size)).first()
    share = F.count(F.lit(1)) / max(n, 1) + F.sum("size") / max(characters or 0, 1)
    slices = F.ceil(F.col("share") * tasks * SLICES_A_TASK).cast("long")
    # All shares add up to two, so at most ``2 * SLICES_A_TASK * tasks`` texts have more than one slice.
    common = rows.groupBy("hash").agg(share.alias("share")).select("hash", slices.alias("slices")).where("slices > 1")
    rows = rows.join(F.broadcast(common), "hash", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))

    place = ["opening", "hash", "slice"]
    dealt = rows.select("id", "content", "hash", (F.col("slices") > 1).alias("sliced"), F.substring("content", 1, OPENING).alias("opening"),
                        F.pmod(F.xxhash64("id"), "slices").alias("slice")).repartitionByRange(*place)
    # The range of a text follows from its place, so the window sorts every range as it is, without another shuffle.
    equal = Window.partitionBy(*place, "content")
    found = tables.keep(dealt.select(
        "id", "sliced", F.min("id").over(equal).alias("keep_id"), F.count(F.lit(1)).over(equal).alias("group_size"),
        F.sha2("content", 256).alias("text_sha256")), "found")

    whole = found.where("sliced").groupBy("text_sha256").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("total"))
    keep = F.coalesce("least", "keep_id")
    return found.join(F.broadcast(whole), "text_sha256", "left").select(
        "id", keep.alias("keep_id"), F.coalesce("total", "group_size").alias("group_size"), F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each normalised text, the one with the smallest id; of repeated rows, one stays."""
    dropped = exact_duplicates(docs, id_col, text_col).where("NOT kept").select("id", "text_sha256").distinct()
    rows, names = positional(docs)
    rows = rows.withColumn("key", F.col(names[id_col])).withColumn("digest", F.sha2(normalised(F.col(names[text_col])), 256))
    kept = rows.join(dropped, F.col("key").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("text_sha256")), "left_anti")
    return kept.dropDuplicates(["key", "digest"]).select(*restored(names))


def run_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: the document that stays of its group of equal texts, and whether it is this one."""
    return exact_duplicates(scan_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")
