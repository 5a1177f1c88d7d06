"""Tables that grow within a session: every job sees the rows that are there now."""

from tabforge.operators.cleaning import deduplicate
from tabforge.operators.preprocess import Preprocessor
from tabforge.streaming.jobs import stream_missing_counts


def grown(spark, sf001, folder):
    """A table written as a folder of files, and a function that adds a file to it."""
    rows = spark.read.parquet(f"{sf001}/observations.parquet").orderBy("row_id", "loaded_at")
    path = f"{folder}/observations.parquet"
    rows.limit(300).write.parquet(path)
    return path, lambda: rows.write.mode("append").parquet(path)


def test_new_rows_are_seen(spark, sf001, tmp_path):
    path, add = grown(spark, sf001, tmp_path)

    def counts():
        table = spark.read.parquet(path)
        cleaned = Preprocessor(target="target", id_cols=["row_id", "observed_at", "loaded_at"]).fit_transform(table)
        first = deduplicate(table)
        return (first[0] if isinstance(first, tuple) else first).count(), cleaned.count(), table.distinct().count()

    before = counts()
    add()
    after = counts()
    assert before[0] == before[2] and after[0] == after[2] > before[0] and after[1] > before[1]


def test_stream_reads_a_folder_of_files(spark, sf001, tmp_path):
    path, add = grown(spark, sf001, tmp_path)
    for _ in range(2):
        table = spark.read.parquet(path)
        got = {r[0]: tuple(r)[1:] for r in stream_missing_counts(spark, str(tmp_path)).collect()}
        assert table.count() in next(iter(got.values()))
        add()
