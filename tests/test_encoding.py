"""Encoding of columns with many distinct values; rows are made up for the test."""

from pyspark.sql import functions as F

from tabforge.operators.imputation import label_encode


def test_missing_values_of_a_large_vocabulary_do_not_meet_in_one_task(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.createDataFrame([(i, f"note {i:05}" if i % 10 == 0 else None) for i in range(4000)], "id long, note string")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        coded = label_encode(rows, ["note"])
        tasks = [r["count"] for r in coded.groupBy(F.spark_partition_id()).count().collect()]
        codes = {r.id: r.note for r in coded.collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(tasks) == 4000 and max(tasks) < 1000
    assert codes == {i: i // 10 if i % 10 == 0 else None for i in range(4000)}
