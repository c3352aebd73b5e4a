"""A streaming sink that handles rows one by one on the executors and commits whole batches.

Each task writes its rows as JSON lines to a new file.  When all tasks of a batch have
ended, the batch's list of files is stored under its number.  Readers take listed files
only, so a failed task leaves nothing visible and a replayed batch replaces its earlier
list.  The folder may be on any file system that pyarrow reaches, mounted or not.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from ridgeline.session import local_path, path_exists


def storage(folder: str) -> tuple[FileSystem, str]:
    """The file system of ``folder`` and the path there."""
    path = local_path(folder)
    return FileSystem.from_uri(path) if "://" in path else (LocalFileSystem(), path)


@dataclass
class WrittenFile(WriterCommitMessage):
    """A task's file, or None if it had no rows."""

    name: str | None


class RowWriter(DataSourceStreamWriter):
    """Writes rows to ``folder``; override ``line`` to write them differently."""

    def __init__(self, folder: str):
        self.folder = folder

    def line(self, row: Row) -> str:
        return json.dumps(row.asDict(), default=str)

    def write(self, iterator: Iterator[Row]) -> WrittenFile:
        first = next(iterator, None)
        if first is None:
            return WrittenFile(None)
        files, root = storage(self.folder)
        files.create_dir(f"{root}/rows", recursive=True)
        name = f"{uuid.uuid4().hex}.json"
        with files.open_output_stream(f"{root}/rows/{name}") as out:
            out.write(f"{self.line(first)}\n".encode())
            for row in iterator:
                out.write(f"{self.line(row)}\n".encode())
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None], batchId: int) -> None:
        files, root = storage(self.folder)
        files.create_dir(f"{root}/batches", recursive=True)
        unfinished = f"{root}/batches/.{uuid.uuid4().hex}"
        with files.open_output_stream(unfinished) as out:
            out.write("".join(f"{m.name}\n" for m in messages if m and m.name).encode())
        files.move(unfinished, f"{root}/batches/{batchId}.txt")


class CommittedRows(DataSource):
    """Stream format ``committed_rows`` with the option ``path``."""

    @classmethod
    def name(cls) -> str:
        return "committed_rows"

    def streamWriter(self, schema: StructType, overwrite: bool) -> RowWriter:
        return RowWriter(self.options["path"])


def read_committed(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all committed batches, each once."""
    if not path_exists(spark, f"{folder}/rows") or not path_exists(spark, f"{folder}/batches"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).json(f"{folder}/rows")
    listed = spark.read.text(f"{folder}/batches").select(F.col("value").alias("_file"))
    return rows.withColumn("_file", F.col("_metadata.file_name")).join(listed, "_file", "left_semi").drop("_file")
