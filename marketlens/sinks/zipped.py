"""CSV exports packed into ZIP archives by the tasks that hold the rows."""

from __future__ import annotations

import csv
import io
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import scratch_path
from marketlens.sinks.interim import written

#: Rows after which a new archive begins, so that each can be read by one task.
ARCHIVE_ROWS = 1_000_000
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_zipped_csv(df: DataFrame, folder: str, archive_rows: int = ARCHIVE_ROWS) -> DataFrame:
    """Write ``df`` as ZIP archives with one CSV file each, and return their ``path`` and ``rows``.

    Every task packs its own rows, so the number of archives grows with the table.  ``folder`` is in a store that all
    executors can write to.  Archives are written under hidden names, which readers skip, and get their final names once
    all of them are complete; those of tasks that failed or ran twice never do.  An empty table writes none.

    Text with commas, quotes or line breaks is quoted; NULL is an empty field and empty text a pair of quotes.
    """
    options = {"escape": '"', "timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": TIMESTAMP_FORMAT, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    head = io.StringIO()
    csv.writer(head, lineterminator="\n").writerow(df.columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        lines = (line for batch in batches for line in batch.column(0).to_pylist())
        line = next(lines, None)
        while line is not None:
            store.create_dir(path, recursive=True)
            name, rows = uuid.uuid4().hex, 0
            with store.open_output_stream(f"{path}/_{name}.zip", compression=None) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
                with archive.open(f"{name}.csv", "w", force_zip64=True) as member:
                    member.write(head.getvalue().encode())
                    while line is not None and rows < archive_rows:
                        member.write(line.encode() + b"\n")
                        rows += 1
                        line = next(lines, None)
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([rows])], ["name", "rows"])

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                if store.get_file_info(f"{path}/{name}.zip").type == fs.FileType.NotFound:  # else a task that was run again
                    store.move(f"{path}/_{name}.zip", f"{path}/{name}.zip")
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}.zip" for n in batch.column(0).to_pylist()], pa.string()), batch.column(1)], ["path", "rows"])

    packed = df.select(F.to_csv(F.struct(*[F.col(f"`{c}`") for c in df.columns]), options)).mapInArrow(pack, "name string, rows long")
    listed = scratch_path(df.sparkSession, "zipped")
    return written(written(packed, f"{listed}/packed").mapInArrow(publish, "path string, rows long"), f"{listed}/published")
