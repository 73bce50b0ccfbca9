"""Readers for the stored tables, one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickpulse.schemas import VISIT_LOG_DDL


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def app_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_log")


def visit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app log with what visits and views need: time, context, previous page, and which records are launches.

    Testing a struct for null reads all of its fields, so ``page`` and ``start``
    are declared with one field each.
    """
    return spark.read.schema(VISIT_LOG_DDL).parquet(table_path(base_dir, "app_log"))


def log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_lines")


def order_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_info")


def user_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_info")


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a batch input over at least the cluster's default parallelism.

    A small table stored as one row group is read by a single task; before
    CPU-heavy per-row work such as JSON parsing, a round-robin repartition
    lets every core share it. Inputs that already have enough partitions
    (any large table) are returned unchanged, so no shuffle is added there.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
