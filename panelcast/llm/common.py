"""Reading corpus tables and cutting lineage, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import checkpoint_root


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor costs no rerun."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
