"""Hourly activity stays whole when a delivery fails and a compaction runs before it is repeated."""

from __future__ import annotations

from pyspark.sql import functions as F

from starcast.sources.archive import read_event_lines
from starcast.streaming import archive_stream

from support import canonical


def test_a_failed_batch_counts_once_it_is_repeated(spark, data_dir, tmp_path):
    lines = read_event_lines(spark, str(data_dir / "sf0.001"))
    landing, out, plain = (str(tmp_path / name) for name in ("landing", "out", "plain"))

    def deliver(part: int) -> None:
        lines.where(F.pmod(F.xxhash64("line_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(landing)
        archive_stream.run_hourly_activity(spark, landing, out, str(tmp_path / "checkpoint"))

    deliver(0)
    # What a write leaves that fails half-way: made up for the test.
    (tmp_path / "out" / "batch=1" / "_temporary").mkdir(parents=True)
    before = canonical(archive_stream.hourly_activity(spark, out).collect())
    archive_stream.compact_hourly_activity(spark, out)
    assert canonical(archive_stream.hourly_activity(spark, out).collect()) == before
    deliver(1)
    archive_stream.compact_hourly_activity(spark, out)
    deliver(2)
    archive_stream.run_hourly_activity(spark, landing, plain, str(tmp_path / "plain-checkpoint"))
    want = canonical(archive_stream.hourly_activity(spark, plain).collect())
    assert canonical(archive_stream.hourly_activity(spark, out).collect()) == want
    assert len(want) > len(before)
