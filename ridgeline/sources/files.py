"""Plain files: CSV with a header, text with exact line numbers, Parquet copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.operators.relational import join_small_side
from ridgeline.session import materialize


def read_csv_text(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """A CSV file with every column read as text (no type inference)."""
    return (spark.read.option("header", str(header).lower()).option("inferSchema", "false")
            .option("quote", '"').option("escape", '"').option("multiLine", "false")
            .csv(path))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path``: file_name, line_no, line.

    Lines end at ``\\n`` only, so tabs and carriage returns stay in the text.
    Line numbers are exact without reading a file in one task: each file
    split (block) counts its lines, a small table of blocks turns the counts
    into per-block offsets, and a line's number is its block's offset plus
    its position inside the block.  The lines are stored first, as a second
    read could cut the files into other splits.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_blk"),
                   F.col("value").alias("line"),
                   F.monotonically_increasing_id().alias("_id")))
    raw = materialize(raw, "lines")
    blocks = raw.groupBy("_path", "_blk").agg(F.min("_id").alias("_first"),
                                              F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    numbered = join_small_side(raw, blocks.select("_path", "_blk", "_first", "_offset"),
                               ["_path", "_blk"], derived=True)
    line_no = (F.col("_offset") + (F.col("_id") - F.col("_first")) + 1).cast("long")
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def copy_parquet(spark: SparkSession, source: str, target: str, mode: str = "overwrite") -> DataFrame:
    """Copy a Parquet table to ``target`` with a save mode; return the target."""
    spark.read.parquet(source).write.mode(mode).parquet(target)
    return spark.read.parquet(target)
