"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abundance.session import new_output_dir, ship_package

#: What separates words throughout the subpackage: space, tab, line breaks.
BLANKS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This computes ``df`` once, cuts its lineage and survives lost executors.
    Later steps read only the columns that they need.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship(spark: SparkSession) -> None:
    """Let the executors' Python workers import this library."""
    ship_package(spark, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def row_identity(key: str, text: str) -> list[Column]:
    """Columns that tell rows apart where a key can be null or repeated."""
    return [F.col(key).alias("_key"), F.xxhash64(F.col(text)).alias("_text")]


def keep_rows(docs: DataFrame, kept: DataFrame, key: str, text: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose identity (``row_identity``) is in ``kept``; with ``left_anti``, the others."""
    return docs.join(
        kept,
        docs[key].eqNullSafe(kept["_key"]) & (F.xxhash64(docs[text]) == kept["_text"]),
        how,
    )
