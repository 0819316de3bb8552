"""What the corpus operators share: the word pattern, interim tables and output columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import scratch_path

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; NULL has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_fields(schema: T.StructType, fields: list[T.StructField]) -> T.StructType:
    """``schema`` plus ``fields``; a field replaces an earlier one of the same name, in any letter case."""
    new = {f.name.lower() for f in fields}
    return T.StructType([f for f in schema.fields if f.name.lower() not in new] + fields)


def positional(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its columns named by position, and those names by original name.

    An operator that adds columns of its own to these can meet no clash, and
    the optimizer still drops the ones that are not used.
    """
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def restored(names: dict[str, str], replaced: tuple[str, ...] = ()) -> list[Column]:
    """The columns of ``positional`` under their original names, without those that new ones replace."""
    return [F.col(p).alias(c) for c, p in names.items() if c.lower() not in replaced]


class Interim:
    """Interim tables of one run, below the shared folder in ``spark.checkpoint.dir``.

    A table is written once and read from there, so the loss of an executor
    costs a re-read and not a re-run.  ``drop`` removes a table that this
    object has written; nothing else is ever removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._root = scratch_path(spark, name)
        self._written: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self._root}/{name}"
        df.write.parquet(path)
        self._written[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm, conf = self._spark._jvm, self._spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(conf).delete(path, True)
