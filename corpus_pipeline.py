"""From raw documents to a training mix: clean, remove repetition and test questions, and weigh the sources.

``run(spark, folder)`` applies the stages to ``folder/documents.parquet``.
Every stage takes the documents that the one before has kept, and is written
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import Interim
from marketlens.llm.decontamination import remove_contaminated
from marketlens.llm.line_frequency import drop_boilerplate_lines
from marketlens.llm.mixing import mix_sources, rotating_weights
from marketlens.llm.near_duplicates import drop_near_duplicates
from marketlens.llm.quality import judge_documents
from marketlens.sources.tables import scan_table


#: A document that would lose more than this share of its text to frequent lines is a copy of others.
MOST_LINES = 0.5


def _with_text(docs: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The given columns with ``text`` as the text, and its length where documents carry one."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return docs.select(*[new[c].alias(c) if c in new else F.col(c) for c in columns])


def quality_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes bad lines, and documents that are too short, too repetitive or lose most of their text."""
    return _with_text(judge_documents(docs).where("kept"), docs.columns, "clean_text")


def line_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes lines that a source repeats on many of its documents; copies of documents stay for the next stage."""
    return _with_text(drop_boilerplate_lines(docs, max_loss=MOST_LINES), docs.columns, "text")


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes documents that repeat passages of benchmark items."""
    return remove_contaminated(docs, scan_table(spark, root, "benchmark"))


def mixing_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats and leaves out documents until the sources have their target weights."""
    return mix_sources(docs, rotating_weights(docs))


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near-duplicate removal", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("source mixing", mixing_stage),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of the documents under ``root``."""
    docs, tables = scan_table(spark, root, "documents"), Interim(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = tables.keep(stage(spark, docs, root), f"stage{number}")
    return docs
