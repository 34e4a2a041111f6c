"""Every run of a job writes its own folder; the newest finished one is current."""

from __future__ import annotations

from flightlens.plans import batch
from flightlens.plans.common import OUTPUT_DIR_CONF, newest_output, workspace


def test_runs_keep_their_output_and_the_newest_finished_is_current(spark, small_dir, odd_dir, tmp_path):
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path))
    try:
        assert newest_output(spark, "reports", "top_airports") is None
        first = batch.top_airports_report_job(spark, small_dir)
        rows = first.collect()
        current = newest_output(spark, "reports", "top_airports")
        other = batch.top_airports_report_job(spark, odd_dir)
        newest = newest_output(spark, "reports", "top_airports")
        # A run that has begun to write, but did not finish.
        spark.range(1).write.parquet(workspace(spark, "reports", "top_airports") + "/part")
        assert newest_output(spark, "reports", "top_airports") == newest != current
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    assert first.collect() == rows and len(rows) == 10
    assert all(newest in path for path in other.inputFiles())
