"""Running Structured Streaming jobs over file sources to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clickpulse.sources.tables import table_path


def stream_source_path(base_dir: str, name: str) -> str:
    """A glob naming table ``name`` under ``base_dir``, usable as a stream source.

    A file stream source needs a folder or a glob; a brace glob works for a
    table stored as one file as well as for a folder of files.
    """
    path = table_path(base_dir, name)
    head, _, tail = path.rpartition("/")
    return f"{head}/{{{tail}}}"


def stream_table(
    spark: SparkSession, base_dir: str, name: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a stored table as a stream of its files, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(base_dir, name))


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream, picking up files added later."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already chose a provider.

    Deduplication and per-key state grow with the data; RocksDB keeps them
    off the JVM heap and commits incrementally. A restarted query keeps the
    provider recorded in its checkpoint.
    """
    if spark.conf.get(_STATE_PROVIDER_KEY, None) is None:
        spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)


def run_until_caught_up(writer: DataStreamWriter, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop; raise if the query failed.

    With ``timeout_s`` a query that takes longer is stopped with an error.
    """
    prefer_rocksdb_state(SparkSession.active())
    query = writer.trigger(availableNow=True).start()
    try:
        finished = query.awaitTermination(timeout_s)
        if timeout_s is not None and not finished:
            raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s} s")
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
