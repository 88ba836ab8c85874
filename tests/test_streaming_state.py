"""Stored parts of the streaming jobs."""

from pathlib import Path

from clicktrail.streaming.state import BatchParts


def test_files_of_a_part_do_not_grow_with_its_tasks(spark, tmp_path):
    parts = BatchParts(spark, str(tmp_path / "parts"))
    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "cast(id % 5 as int) as bucket")
    parts.append(0, rows, partition_by=["bucket"])
    assert len(list(Path(tmp_path).rglob("*.parquet"))) == 5
    assert sorted(map(tuple, parts.read_all("id long, bucket int").collect())) == [(i, i % 5) for i in range(4000)]
