"""Writing and reading plain files on shared storage from Spark tasks."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from clickpulse.session import scratch_path


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def written_once(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table of their own, so that what their tasks write is written just once.

    Only rows of tasks that succeeded are in it; a file that a lost task left
    behind is named by none of them.
    """
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)
