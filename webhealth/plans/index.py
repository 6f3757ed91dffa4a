"""The stored index of responses, from which jobs learn what a payload holds without reading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webhealth.operators import records as R
from webhealth.session import input_key, work_path
from webhealth.sources import store, tables


def build_index(spark: SparkSession, records: DataFrame, path: str) -> bool:
    """Write the response index to ``path`` unless a complete one is there.

    Returns True when it was (re)built.  An index without ``_SUCCESS`` (an
    interrupted build) is rebuilt in place.  The index is partitioned by
    crawl, so a filter on the crawl prunes whole folders.
    """
    if store.is_complete(spark, path):
        return False
    (R.response_index(records).write.mode("overwrite").partitionBy("crawl").parquet(path))
    return True


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The stored entries; crawl ids stay text even where they look like numbers."""
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                      for f in spark.read.parquet(path).schema if f.name != "crawl")
    return spark.read.schema(f"{kinds}, crawl string").parquet(path)


def index_path(spark: SparkSession, data_dir: str) -> str:
    """Where the index of the records as they are now belongs; new records get a new one."""
    records = store.signature(spark, tables.table_path(data_dir, "warc_records"))
    return work_path(spark, "index", input_key(data_dir),
                     input_key("/" + repr((records, R.STORED_COLUMNS))))


def current_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index of the records as they are now, built if it is not there yet."""
    path = index_path(spark, data_dir)
    build_index(spark, tables.warc_records(spark, data_dir), path)
    return read_index(spark, path)
