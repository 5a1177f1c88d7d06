"""Checked CSV records, refreshed training tables and other table jobs on small made-up rows."""

from datetime import datetime

from tabforge.operators.cleaning import latest_labelled
from tabforge.operators.training import importance_table, linear_regression
from tabforge.plans import jobs


def test_checked_records_are_loaded_or_kept_aside(spark, sf001, tmp_path):
    checked = jobs.csv_quarantine_job(spark, sf001, str(tmp_path))
    loaded, aside = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("records", "quarantine"))
    assert loaded.count() + aside.count() == checked.count() == jobs.csv_scan(spark, sf001).count()
    assert loaded.join(aside, ["file_name", "line_no"]).isEmpty() and not loaded.isEmpty()


def test_the_latest_labelled_row_stays(spark):
    day = lambda d: datetime(2026, 1, d)
    schema = "row_id long, loaded_at timestamp, x double, target double"
    old = [(1, day(1), 1.0, 5.0), (1, day(2), 2.0, 6.0), (1, day(2), 2.0, 6.0), (1, day(3), 3.0, None), (2, day(1), 1.0, float("nan")), (3, day(1), None, 1.0)]
    new = [(3, day(1), 9.0, 2.0), (4, day(1), 9.0, 2.0), (5, day(1), 9.0, None)]
    tables = [spark.createDataFrame(rows, schema) for rows in (old, new)]
    once = latest_labelled(tables, "row_id", "loaded_at", "target")
    assert sorted(map(tuple, once.collect())) == [(1, day(2), 2.0, 6.0), (3, day(1), 9.0, 2.0), (4, day(1), 9.0, 2.0)]
    again = latest_labelled([once, tables[1]], "row_id", "loaded_at", "target")
    assert again.exceptAll(once).isEmpty() and once.exceptAll(again).isEmpty()


def test_no_importances_before_training(spark):
    assert importance_table(None).isEmpty()


def test_the_whole_job_trains_on_the_rows_that_have_a_target(spark, tmp_path):
    # Made-up records; some end before their target.
    rows = [(i, float(i % 7), None if i % 20 == 0 else float("nan") if i % 20 == 1 else 3.0 * (i % 7)) for i in range(200)]
    table = spark.createDataFrame(rows, "row_id long, x double, target double")
    _, result = jobs.run_pipeline(table, str(tmp_path), "target", ["row_id"], models=[linear_regression()])
    assert result.fold_predictions.where("fold IS NULL").count() == 180
    diagnostics = spark.read.parquet(f"{tmp_path}/diagnostics")
    assert diagnostics.count() == 200 and diagnostics.where("predicted IS NULL").isEmpty()
