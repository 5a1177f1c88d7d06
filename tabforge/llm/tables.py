"""Reading corpus tables and writing tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.session import fresh_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    This cuts lineage, so a lost executor costs only its own tasks, and spares
    the steps that read the table several times from computing it again.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
