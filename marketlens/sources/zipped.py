"""CSV files inside ZIP archives.

Spark's CSV reader cannot open ZIP archives, and an archive cannot be split,
so each archive is one task: ``binaryFile`` lists and loads the archives and
``mapInPandas`` unpacks them, yielding bounded batches of text fields that
Spark then casts.  Parallelism comes from the number of archives; a single
archive must fit in a task's memory (``binaryFile`` caps a file at 2 GB).
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.sources.csv import MISSING_TOKENS

CHUNK_ROWS = 50_000


def _unzip_csv(columns: Sequence[str], chunk_rows: int):
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for member in archive.namelist():
                        if member.endswith("/"):
                            continue
                        with archive.open(member) as fh:
                            reader = pd.read_csv(fh, dtype=str, keep_default_na=False, chunksize=chunk_rows)
                            for chunk in reader:
                                yield chunk.reindex(columns=list(columns)).astype(object)
    return unpack


def read_zipped_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    missing: Sequence[str] = MISSING_TOKENS,
    glob: str = "*.zip",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Rows of every CSV (with header) inside every ZIP archive under ``path``, cast to ``schema``.

    Missing-value tokens become NULL; values that do not parse become NULL.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", glob).option(
        "recursiveFileLookup", "true").load(path).select("path", "content")
    names = [f.name for f in schema.fields]
    text_schema = StructType([StructField(n, StringType(), True) for n in names])
    text = archives.mapInPandas(_unzip_csv(names, chunk_rows), text_schema)
    cols = []
    for f in schema.fields:
        s = F.when(F.col(f.name).isin(*missing), None).otherwise(F.col(f.name))
        cols.append((s if isinstance(f.dataType, StringType) else s.try_cast(f.dataType)).alias(f.name))
    return text.select(*cols)


def ingest_zipped_csv(spark: SparkSession, path: str, schema: StructType, out: str) -> DataFrame:
    """Read every archive under ``path`` and write the typed table to ``out``; returns it read back."""
    read_zipped_csv(spark, path, schema).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
