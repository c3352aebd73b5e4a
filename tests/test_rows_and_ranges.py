"""The row sink's commits, and ranges for parallel database reads."""

from pyspark.sql import Row
from ridgeline.sources.rows import CommittedRows, RowWriter, read_committed


def test_only_committed_rows_are_read_and_replays_replace(spark, tmp_path):
    writer = RowWriter(f"file:{tmp_path}")
    writer.commit([writer.write(iter([Row(a=1), Row(a=2)])), writer.write(iter([Row(a=3)]))], 0)
    writer.commit([writer.write(iter([Row(a=4)])), writer.write(iter([]))], 1)
    writer.write(iter([Row(a=5)]))  # its batch failed
    writer.commit([writer.write(iter([Row(a=1), Row(a=2), Row(a=3)]))], 0)  # replayed in one task
    assert sorted(r.a for r in read_committed(spark, str(tmp_path), "a int").collect()) == [1, 2, 3, 4]


def test_stream_resumes_without_repeating_rows(spark, tmp_path):
    spark.dataSource.register(CommittedRows)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for part in range(2):
        spark.range(part * 50, part * 50 + 50, numPartitions=3).write.mode("append").parquet(source)
        query = (spark.readStream.schema("id long").parquet(source).writeStream.format("committed_rows").option("path", out)
                 .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start())
        query.awaitTermination()
    assert sorted(r.id for r in read_committed(spark, out, "id long").collect()) == list(range(100))
