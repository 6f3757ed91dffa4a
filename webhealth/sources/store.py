"""Small storage helpers over Hadoop's FileSystem API.

They work on any storage Spark can write to (local, HDFS, S3, ...), because
every call goes through the session's Hadoop configuration.  Only metadata
(existence, listings, marker files) is handled on the driver.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder written by Spark that finished: it holds ``_SUCCESS``."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return [n for n in names if not n.startswith(".") and not n.endswith(".crc")]


def signature(spark: SparkSession, path: str) -> tuple:
    """``(path, total bytes, latest modification time)`` of a file or folder tree."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return (path, None, None)
    total, latest = 0, 0
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        total += status.getLen()
        latest = max(latest, status.getModificationTime())
    return (path, total, latest)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


#: A part of a table is split once it holds more than this, so that one task can rewrite it.
PART_BYTES = 128 * 1024 * 1024
LEAST_PARTS = 16


class PartitionedTable:
    """A Parquet table split by a hash of its key, of which a merge rewrites only some parts.

    A merge writes the parts that its keys fall in to a new folder.  Then a small state file
    names the folder of every part, which makes all changes visible at once.  A failed run
    leaves the table as it was.  Replaced files stay, as others may still read them.
    One job at a time may merge.
    """

    def __init__(self, spark: SparkSession, base: str, key: list[str], schema: StructType | str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.key = key
        self.schema = schema

    def state(self) -> dict:
        """The newest whole state: ``number``, ``parts`` (how many), ``folders`` (by part), ``split``."""
        names = sorted(list_names(self.spark, f"{self.base}/states"), reverse=True)
        newest = int(names[0]) if names else 0
        for name in names:
            try:
                return json.loads(read_marker(self.spark, f"{self.base}/states/{name}")) | {"number": newest}
            except ValueError:  # cut short when its run was stopped
                continue
        return {"number": newest, "parts": 0, "folders": {}, "split": False}

    def read(self) -> DataFrame:
        """All rows; none if nothing was merged yet."""
        return self._rows(self.state()["folders"])

    def _rows(self, folders: dict[str, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.base}/rows/{folder}/table_part={part}" for part, folder in sorted(folders.items())))

    def replace_by_key(self, old: DataFrame, updates: DataFrame) -> DataFrame:
        """``updates``, and the old rows with other keys."""
        same = [old[k].eqNullSafe(updates[k]) for k in self.key]
        return old.join(updates, same, "left_anti").unionByName(updates)

    def merge(self, updates: DataFrame,
              combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
        """Bring ``updates`` into the table; they hold at least the columns of the key.

        ``combine(old, updates)`` returns what replaces the old rows of all parts concerned, and
        may change only rows whose key is in ``updates``.  By default updates replace such rows.
        """
        staged = f"{self.base}/updates/{uuid.uuid4().hex}"
        updates.write.parquet(staged)
        updates = self.spark.read.schema(updates.schema).parquet(staged)
        state = self.state()
        rewrite_all = state["split"] or not state["parts"]
        count = 4 * state["parts"] or max(LEAST_PARTS, signature(self.spark, staged)[1] // PART_BYTES)
        if not rewrite_all:
            count = state["parts"]
        part = F.pmod(F.xxhash64(*self.key), F.lit(count)).alias("table_part")
        changed = {str(r[0]) for r in updates.select(part).distinct().collect()}
        if not changed:
            return
        old = {p: f for p, f in state["folders"].items() if rewrite_all or p in changed}
        folder = uuid.uuid4().hex
        path = f"{self.base}/rows/{folder}"
        (combine or self.replace_by_key)(self._rows(old), updates).select("*", part).repartition(
            "table_part").write.partitionBy("table_part").parquet(path)
        written = [n.partition("=")[2] for n in list_names(self.spark, path) if n.startswith("table_part=")]
        folders = {p: f for p, f in state["folders"].items() if p not in old} | dict.fromkeys(written, folder)
        large = signature(self.spark, path)[1] > PART_BYTES * max(1, len(written))
        write_marker(self.spark, f"{self.base}/states/{state['number'] + 1:09d}",
                     json.dumps({"parts": count, "folders": folders, "split": large}))
