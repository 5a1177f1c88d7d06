"""Structured Streaming jobs over tables that arrive as files.

Every job reads its table with the file stream source (new files are new
input), runs with an ``availableNow`` trigger (everything that has arrived,
then stop) and keeps its progress in a checkpoint below the session's shared
checkpoint folder. A stop and restart resumes from the checkpoint: files
already committed are never read again, and sinks are exactly-once (the file
sink's commit log, or ``foreachBatch`` writes keyed by batch id that a
replay overwrites). Each function returns the sink's table after the run.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import missing
from tabforge.operators import metrics
from tabforge.operators.features import engineer_features
from tabforge.operators.preprocess import PreprocessModel
from tabforge.operators.profile import profile_table
from tabforge.operators.running_profile import running_statistics, updated_report
from tabforge.operators.training import FittedModel
from tabforge.plans.modeling import train_observations
from tabforge.plans.tables import ID_COLS
from tabforge.session import output_path, written_table
from tabforge.sources.csv import scan_lines

log = logging.getLogger(__name__)

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Columns of landed measurement CSV files, declared up front for streaming.
CSV_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("feature_1", T.DoubleType()),
        T.StructField("feature_2", T.DoubleType()),
        T.StructField("feature_3", T.DoubleType()),
        T.StructField("feature_4", T.DoubleType()),
        T.StructField("feature_5", T.DoubleType()),
        T.StructField("category_a", T.StringType()),
        T.StructField("category_b", T.StringType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("flag", T.BooleanType()),
        T.StructField("day", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state (seen rows) on local disk rather than the JVM heap."""
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of ``tables_dir``, one file or a folder of them, as a stream of arriving files."""
    table = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(table).schema
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return spark.readStream.schema(schema).parquet(table)
    return spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def job_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A stable folder per job and input, so reruns resume instead of repeating."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, "streams", job, key)


def run_to_sink(stream: DataFrame, root: str) -> None:
    """Append a stream to a Parquet table with exactly-once file commits."""
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .option("path", f"{root}/table")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_batches(stream: DataFrame, root: str, handle, output_mode: str = "append") -> None:
    """Run ``handle(batch_df, batch_id)`` per micro-batch until the input is drained."""
    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse landed CSV files as they arrive, each file once, into one typed table."""
    root = job_root(spark, "stream_csv_ingest", tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = scan_lines(batch, CSV_STREAM_SCHEMA)
        parsed.write.mode("overwrite").parquet(f"{root}/table/batch_id={batch_id}")

    run_batches(stream_table(spark, tables_dir, "csv_lines"), root, handle)
    return spark.read.schema(
        T.StructType(
            [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
            + CSV_STREAM_SCHEMA.fields
        )
    ).parquet(f"{root}/table").drop("batch_id")


def stream_engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row features of labelled rows as they arrive, appended to a table."""
    root = job_root(spark, "stream_engineer_features", tables_dir)
    run_to_sink(engineer_features(stream_table(spark, tables_dir, "observations"), ID_COLS), root)
    return spark.read.parquet(f"{root}/table")


def stream_apply_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rows cleaned with the stored state table as they arrive."""
    root = job_root(spark, "stream_apply_state", tables_dir)
    model = PreprocessModel.from_table(spark.read.parquet(f"{tables_dir.rstrip('/')}/preprocess_state.parquet"))
    run_to_sink(model.transform(stream_table(spark, tables_dir, "new_observations")), root)
    return spark.read.parquet(f"{root}/table")


def stream_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-column row and missing counts over every arrived row."""
    root = job_root(spark, "stream_missing_counts", tables_dir)
    src = stream_table(spark, tables_dir, "observations")
    flags = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), missing(f.name, f.dataType).cast("long").alias("m"))
            for f in src.schema.fields
        ]
    )
    counts = src.select(F.inline(flags)).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("m").alias("n_missing")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "column_name",
            F.col("n_rows").cast("bigint"),
            F.col("n_missing").cast("bigint"),
            F.bround(F.col("n_missing") * F.lit(100.0) / F.col("n_rows"), 2).alias("missing_percent"),
        ).write.mode("overwrite").parquet(f"{root}/table")

    run_batches(counts, root, handle, output_mode="complete")
    return spark.read.parquet(f"{root}/table")


def stream_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile report of the labelled table, published anew after each batch of arriving rows.

    Counts, moments and duplicates are exact; quartiles come from sketches.
    The number of distinct rows is kept for each batch, so a batch that is
    repeated after a failure is not counted twice.
    """
    _use_rocksdb(spark)
    root = job_root(spark, "stream_profile_table", tables_dir)
    src = stream_table(spark, tables_dir, "observations")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = session.read.parquet(f"{root}/distinct/batch_id={batch_id - 1}").first()[0] if batch_id else 0
        report, distinct = updated_report(batch, src.schema, before)
        session.createDataFrame([(distinct,)], "n_distinct long").write.mode("overwrite").parquet(
            f"{root}/distinct/batch_id={batch_id}"
        )
        report.write.mode("overwrite").parquet(f"{root}/table")

    run_batches(running_statistics(src), root, handle, output_mode="update")
    report = written_table(spark, f"{root}/table")
    return profile_table(spark.createDataFrame([], src.schema)) if report is None else report


def stream_deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct labelled row once, as rows arrive; seen rows kept in state."""
    _use_rocksdb(spark)
    root = job_root(spark, "stream_deduplicate", tables_dir)
    run_to_sink(stream_table(spark, tables_dir, "observations").dropDuplicates(), root)
    return spark.read.parquet(f"{root}/table")


def stream_evaluation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven metrics per run and model, kept current as prediction rows arrive."""
    root = job_root(spark, "stream_evaluation_summary", tables_dir)
    src = stream_table(spark, tables_dir, "predictions")
    # Rows without both values count for no metric, but still tell which runs have folds.
    actual, predicted = (F.nanvl(c, F.lit(None).cast("double")) for c in ("actual", "predicted"))
    src = src.withColumns({"actual": F.when(predicted.isNotNull(), actual), "predicted": predicted})
    err = F.col("actual") - F.col("predicted")
    sums = src.groupBy("run_id", "model_name", "fold").agg(
        F.count("actual").alias("n"),
        F.sum(err * err).alias("_sse"),
        F.sum(F.abs(err)).alias("_sae"),
        F.var_pop("actual").alias("_var"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_fold = batch.where("n > 0").select(
            "run_id",
            "model_name",
            "fold",
            metrics.r2_expr(F.col("n"), F.col("_sse"), F.col("_var")).alias("r2"),
            (F.col("_sae") / F.col("n")).alias("mae"),
            F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        )
        runs = batch.where(F.col("fold").isNotNull()).select("run_id").distinct()
        summary = metrics.summarize_folds(per_fold.join(runs, "run_id", "left_semi"), ["run_id", "model_name"])
        summary.write.mode("overwrite").parquet(f"{root}/table")

    run_batches(sums, root, handle, output_mode="complete")
    return spark.read.parquet(f"{root}/table")


def store_scoring_model(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Train on the labelled table and store the best model and its cleaning state below ``root``."""
    pre, _, result = train_observations(spark, tables_dir)
    result.best.save(f"{root}/model")
    pre.state.to_table(spark).write.mode("overwrite").parquet(f"{root}/state")


def stream_score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rows cleaned and scored by the stored model as they arrive.

    The model is trained before the first run only. Later runs load it, and
    fail when it cannot be read.
    """
    root = job_root(spark, "stream_score_rows", tables_dir)
    stored = job_root(spark, "scoring_model", tables_dir)
    if written_table(spark, f"{stored}/state") is None:
        if written_table(spark, f"{root}/table") is not None:
            raise FileNotFoundError(f"rows were scored before, but their model is gone from {stored}")
        store_scoring_model(spark, tables_dir, stored)
    state = PreprocessModel.from_table(spark.read.parquet(f"{stored}/state"))
    model = FittedModel.load(f"{stored}/model")
    cleaned = state.transform(stream_table(spark, tables_dir, "new_observations"))
    scored = model.predict(cleaned).select(
        "row_id", F.lit(model.name).alias("model_name"), F.col("prediction").cast("double")
    )
    run_to_sink(scored, root)
    return spark.read.parquet(f"{root}/table")
