"""End-to-end jobs: what they write, and that reruns and refreshes behave."""

import glob
import os

from compare import data_dir, rows_of_spark
from pyspark.sql import functions as F
from encore.plans import quality, report
from encore.sources.messages import decode_event_messages
from encore.sources.tables import read_play_events


def test_event_suite_results_are_appended_per_run(spark, scratch):
    base = data_dir("odd")
    path = f"{scratch}/results"
    a = quality.event_suite_validation(spark, base, results_path=path)
    b = quality.event_suite_validation(spark, base, results_path=path)
    assert rows_of_spark(a) == rows_of_spark(b) and a.count() == 16
    assert spark.read.parquet(path).select("run_name").distinct().count() == 2


def test_failing_records_stored_per_test(spark, scratch):
    base = data_dir("odd")
    rows = quality.failing_records(spark, base, out_dir=scratch)
    stored = sorted(os.path.basename(p).removeprefix("test=") for p in glob.glob(f"{scratch}/test=*"))
    assert "unique_event_id" in stored and "in_set_action" in stored and "not_null_event_ts" in stored
    raw = read_play_events(spark, base)
    assert rows.filter(F.col("test") == "not_null_user_id").count() == raw.filter(F.col("user_id").isNull()).count()


def test_exports_replace_previous_dataset(spark, scratch):
    base = data_dir("sf0.001")
    path = f"{scratch}/export"
    report.user_totals_export(spark, base, path=path)
    again = report.user_totals_export(spark, base, path=path)
    assert again.count() == read_play_events(spark, base).select("user_id").distinct().count()
