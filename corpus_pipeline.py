"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run``
writes what a stage returns below the shared checkpoint folder and reads it
again for the next one, so a stage that fails can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.llm import queries
from tabforge.llm.line_dedup import drop_repeated_lines
from tabforge.llm.minhash import NearDuplicates, drop_near_duplicates
from tabforge.llm.mixing import Mixture, mixed_documents
from tabforge.llm.packing import Packer
from tabforge.llm.tables import read, stored
from tabforge.llm.text_columns import with_text
from tabforge.llm.toxicity import fit_toxicity, score_toxicity

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose most toxic passage stays under the threshold."""
    model = fit_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return score_toxicity(docs, model, score_col="_toxicity").where(f"_toxicity < {TOXIC}").drop("_toxicity")


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated passages of lines; those that lose every line go."""
    left = drop_repeated_lines(docs).where("n_removed = 0 OR text <> ''").drop("n_removed")
    return with_text(left, docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, 80 % in common."""
    return drop_near_duplicates(docs, rule=NearDuplicates(shingle=5, percent=80)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix uses them, so that sources meet their weights."""
    return mixed_documents(docs, Mixture())


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents with their places in training sequences."""
    return Packer(queries.tokenizer_file("word_bpe_49k.json")).pack(docs, keep_ids=True).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
