"""New tables of very many small partitions on a local or mounted disk.

There Hadoop starts a process for each file that it creates, to set the permissions.  A
partition of a few rows takes far less time than that, so tasks write its file themselves.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridgeline.session import local_folder, path_exists, remove_made, rename

#: Folder name of rows without a key, as in Hive and Spark.
NO_KEY = "__HIVE_DEFAULT_PARTITION__"
#: Keys that name a folder as they are; Spark escapes others.
PLAIN_KEY = r"\A[A-Za-z0-9_.-]+( +[A-Za-z0-9_.-]+)*\z"

Save = Callable[[str, Iterator[pa.RecordBatch]], None]


def save_parquet(path: str, batches: Iterator[pa.RecordBatch]) -> None:
    first = next(batches)
    with pq.ParquetWriter(path, first.schema) as out:
        for batch in chain([first], batches):
            out.write_batch(batch)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Neighbouring rows of a batch with the same ``_folder``."""
    for batch in batches:
        start = 0
        for folder, same in groupby(batch.column("_folder").to_pylist()):
            rows = sum(1 for _ in same)
            yield folder, batch.slice(start, rows).drop_columns(["_folder"])
            start += rows


def _write_files(rows: DataFrame, root: str, suffix: str, save: Save) -> int:
    """One file for each ``_folder`` and task; a repeated task replaces its files.  Returns the number of rows saved."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():05d}{suffix}"
        saved = 0

        def counted(run: Iterator[tuple[str, pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
            nonlocal saved
            for _, batch in run:
                yield batch
                saved += batch.num_rows

        for folder, run in groupby(_runs(batches), itemgetter(0)):
            os.makedirs(f"{root}/{folder}", exist_ok=True)
            unfinished = f"{root}/{folder}/.{uuid.uuid4().hex}"
            save(unfinished, counted(run))
            os.replace(unfinished, f"{root}/{folder}/{name}")
        yield pa.RecordBatch.from_pydict({"n": pa.array([saved], pa.int64())})

    return rows.sortWithinPartitions("_folder").mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


def write_new(rows: DataFrame, target: str, keys: Sequence[str], by_spark: Callable[[DataFrame, str], None],
              contents: Sequence[str | F.Column] | None = None, suffix: str = ".parquet", save: Save = save_parquet) -> int | None:
    """Write ``rows`` to the new folder ``target``, partitioned by ``keys`` as Spark does; it appears when complete.

    ``save`` writes the ``contents`` of a partition to a file (default: all other columns, as
    Parquet).  ``by_spark`` appends rows to a folder; it gets those whose keys need escaping.
    Returns the number of rows written, or None, with nothing written, if ``target`` exists
    or is in another kind of store.
    """
    spark = rows.sparkSession
    path = local_folder(spark, target)
    if path is None or path_exists(spark, target):
        return None
    named = [F.coalesce(F.when(F.col(k) != "", F.col(k)), F.lit(NO_KEY)) for k in keys]
    plain = F.forall(F.array(*named), lambda name: name.rlike(PLAIN_KEY))
    folder = F.concat_ws("/", *[F.concat(F.lit(f"{k}="), name) for k, name in zip(keys, named)])
    unfinished = f"{os.path.dirname(path)}/.{os.path.basename(path)}-{uuid.uuid4().hex}"
    try:
        written = _write_files(rows.where(plain).select(folder.alias("_folder"), *(contents or [c for c in rows.columns if c not in keys])),
                               unfinished, suffix, save)
        others = Observation()
        by_spark(rows.where(~plain).observe(others, F.count(F.lit(1)).alias("rows")), f"file://{unfinished}")
        rename(spark, f"file://{unfinished}", f"file://{path}")
    except BaseException:
        remove_made(spark, [f"file://{unfinished}"])
        raise
    return written + others.get["rows"]
