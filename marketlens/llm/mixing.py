"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks of words.

A source with target ``t`` claims its block ``k`` (from 0) with the quotient
``t / (2k + 1)``.  All claims of at least half a block win, so a source gets
``t / block`` blocks, rounded to the nearest integer: the apportionment by
highest quotients for that total.  Because awards by falling quotient keep
every prefix of the mix in proportion, cutting the sequence of awards into
output shards gives each shard an integer quota of each source.

A source's documents form one stream of words in a seeded random order, and
its blocks are taken from the start of that stream, which starts over when it
ends.  So the selection is random, yet at most one document a source is cut.
Positions in the stream come from sums per slice of the order, so that a
source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import WORD, Interim, positional, restored, word_count
from marketlens.sources.tables import scan_table

#: Words in a block: a source misses its target by half a block at most.
BLOCK_WORDS = 32
#: Parts into which the mix is divided, each with the same proportions.
SHARDS = 16
#: Size of the mix relative to all documents, and most copies of any document.
MIX_SHARE = 1.5
MAX_COPIES = 2


def _source_key(source: Column) -> Column:
    """A non-NULL key, different for NULL and for every name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("-"))


def source_targets(sources: DataFrame, share: float = MIX_SHARE, copies: int = MAX_COPIES) -> DataFrame:
    """Target words of each source: in proportion to weights, at most ``copies`` times its size.

    ``sources`` has a row per source with ``key``, ``source_size`` and
    ``weight`` (NULL or negative: 0).  What a full source leaves over goes to
    the others by weight.  Sources are filled in the order of their capacity
    per weight: one is full exactly if its capacity is at most its share of
    what the sources before it have left.
    """
    w = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    room = F.col("source_size") * float(copies)
    order = Window.orderBy(F.col("_room") / F.col("_w"), "key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * share
    rate = (F.col("_total") - F.coalesce(F.sum("_room").over(before), F.lit(0.0))) / F.sum("_w").over(onward)
    weighted = (
        sources.withColumns({"_w": w, "_room": room.cast("double")})
        .withColumn("_total", total)
        .where("_w > 0")
        .withColumn("_rate", rate)
        .withColumn("_full", F.col("_room") <= F.col("_rate") * F.col("_w"))
        # All sources that are not full share one rate, that of the first of them.
        .withColumn("_level", F.min(F.when(~F.col("_full"), F.struct(F.col("_room") / F.col("_w"), F.col("key"), F.col("_rate").alias("rate")))).over(everything)["rate"])
        .select("key", F.when(F.col("_full"), F.col("_room")).otherwise(F.col("_level") * F.col("_w")).alias("target"))
    )
    return sources.join(weighted, "key", "left").select(
        "key", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"))


def _plan(docs: DataFrame, weights: DataFrame, share: float, copies: int, block_words: int, shards: int, seed: int,
          id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, dict[str, str]]:
    """The documents by position, with what the mix takes of each."""
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, names = positional(docs)
    doc_id, text = F.col(names[id_col]), F.col(names[text_col])
    sized = rows.withColumns({
        "key": _source_key(F.col(names[source_col])), "size": word_count(text),
        "order": F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 1),
    }).withColumn("slice", F.shiftright(F.shiftright("order", 40) * F.lit(slices).cast("long"), 23))

    # One row per source and slice, written once: small, and read by the join below with its true size.
    slice_sizes = Interim(spark, "mix").keep(sized.groupBy("key", "slice").agg(F.sum("size").alias("words")), "slices")
    sources = slice_sizes.groupBy("key").agg(F.sum("words").alias("source_size"))
    named = weights.groupBy(_source_key(F.col("source")).alias("key")).agg(F.sum("weight").alias("weight"))
    targets = source_targets(sources.join(named, "key", "left"), share, copies)
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        slice_sizes.withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets, "key")
        .select("key", "slice", "offset", "source_size", "target", F.floor(F.col("target") / block_words + 0.5).alias("blocks"))
    )

    in_slice = Window.partitionBy("key", "slice").orderBy("order", "size", doc_id).rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("before", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
        .join(offsets, ["key", "slice"])
        .withColumn("start", F.col("before") + F.col("offset"))
    )
    quota = F.least(F.col("blocks") * block_words, F.col("source_size") * copies)

    def take(copy: Column) -> Column:
        at = F.col("start") + (copy - 1) * F.col("source_size")
        # Block b goes to the first shard whose cumulative quota, rounded, exceeds b.
        b = F.floor(at / block_words)
        shard = F.greatest(F.ceil((2 * b + 1) * shards / (2 * F.col("blocks"))) - 1, F.lit(0))
        words = F.least(F.greatest(quota - at, F.lit(0)), F.col("size"))
        return F.struct(copy.alias("copy"), F.least(shard, F.lit(shards - 1)).cast("long").alias("shard"), words.cast("long").alias("words"))

    every = F.transform(F.sequence(F.lit(1), F.lit(copies)), take)
    takes = F.when(F.col("blocks") > 0, F.filter(every, lambda t: t["words"] > 0)).otherwise(F.slice(every, 1, 0))
    return placed.withColumn("takes", takes), names


def mix_plan(docs: DataFrame, weights: DataFrame, share: float = MIX_SHARE, copies: int = MAX_COPIES,
             block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How much the mix takes of each document.

    ``weights`` has one row per source: ``source`` and ``weight``; sources it
    does not name get nothing.  Returns the columns of ``docs``, and ``size``
    (words), ``source_size``, ``target`` (words asked of the source),
    ``taken`` (words taken, repeats counted) and ``takes``, an array with
    ``copy`` (from 1), ``shard`` and ``words`` for every copy.  These replace
    columns of the same name.

    NULL or empty texts have size 0 and are never taken.  Documents without a
    source form a source of their own.  The order depends on seed, id and
    text alone, so that reruns agree at any number of partitions; equal rows
    are interchangeable.  Empty tables give empty results.
    """
    plan, names = _plan(docs, weights, share, copies, block_words, shards, seed, id_col, text_col, source_col)
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda a, t: a + t["words"])
    new = ("size", "source_size", "target", "taken", "takes")
    return plan.withColumn("taken", taken).select(*restored(names, new), *new)


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = MIX_SHARE, copies: int = MAX_COPIES,
                block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: a row for every copy of a document that ``mix_plan`` takes.

    Returns the columns of ``docs`` with the text cut after the words taken
    (only the last document of a source is cut), plus ``mix_copy`` and
    ``mix_shard``, which replace columns of the same name.
    """
    plan, names = _plan(docs, weights, share, copies, block_words, shards, seed, id_col, text_col, source_col)
    text = F.col(names[text_col])
    pieces = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("take.words").cast("int")), "")
    return (
        plan.withColumn("take", F.explode("takes"))
        .withColumn(names[text_col], F.when(F.col("take.words") < F.col("size"), cut).otherwise(text))
        .select(*restored(names, ("mix_copy", "mix_shard")), F.col("take.copy").alias("mix_copy"), F.col("take.shard").alias("mix_shard"))
    )


def rotating_weights(docs: DataFrame, source_col: str = "source", weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Weights for the sources in the order of their names, NULL last, taking ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select(F.col(source_col).alias("source")).distinct().select(
        "source", F.element_at(F.array(*[F.lit(w) for w in weights]), (place % len(weights) + 1).cast("int")).alias("weight"))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words that the mix takes."""
    docs = scan_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_plan(docs, rotating_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "takes")
