"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webhealth.session import checkpoint_dir, fresh_path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and continue from there.

    This cuts the lineage of iterative jobs and survives the loss of an
    executor, unlike a cache or a local checkpoint.  Spark's own reliable
    checkpoint would compute ``df`` twice.
    """
    path = fresh_path(df.sparkSession, "stages")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Above the bound the frame is returned unchanged and Spark plans a shuffle
    join, so a side that grows with the data is never forced into memory.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


ROWS_PER_BUCKET = 250_000


def bucket_count(spark, rows: int) -> int:
    """Buckets for ``rows`` rows: about 250,000 rows (a ~25 MB file) each,
    at least one, at most ``spark.sql.shuffle.partitions``."""
    cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(cap, -(-int(rows) // ROWS_PER_BUCKET)))


class shuffled_joins:
    """Run a block in which Spark broadcasts only what is marked for it, then restore the settings.

    A broadcast passes through the driver.  Each is small, but a job of many joins sends many.
    """

    def __init__(self, spark):
        self.spark, self.old = spark, {}
        self.settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

    def __enter__(self):
        for name, value in self.settings.items():
            self.old[name] = self.spark.conf.get(name)
            self.spark.conf.set(name, value)
        return self

    def __exit__(self, *exc):
        for name, value in self.old.items():
            self.spark.conf.set(name, value)
        return False


class shuffle_partitions(shuffled_joins):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``, then restore the settings.

    Iterative jobs size their partitions from the data (see ``bucket_count``)
    so every shuffle of a round lines up with the bucketed tables it joins.
    Their joins are shuffled ones: a state sent through the driver in every
    round would add up.
    """

    def __init__(self, spark, n: int):
        super().__init__(spark)
        self.settings["spark.sql.shuffle.partitions"] = str(int(n))


class KeyedTable:
    """A table bucketed by one key, written below the shared folder.

    Reading it back, Spark knows the rows are hash-partitioned by the key,
    so joins and aggregations on that key need no shuffle of this side (a
    cache or checkpoint does not keep that knowledge across jobs).  Writing
    it also cuts the lineage, and since the files live in the shared folder,
    losing an executor loses nothing.  One file is written per bucket.
    """

    def __init__(self, df: DataFrame, key: str, prefix: str, buckets: int | None = None):
        import uuid

        spark = df.sparkSession
        n = int(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark = spark
        self.name = f"webhealth_{prefix}_{uuid.uuid4().hex[:12]}"
        self.path = "/".join([checkpoint_dir(spark), "webhealth", "tables", self.name])
        (df.repartition(n, key).write.bucketBy(n, key).format("parquet")
         .option("path", self.path).saveAsTable(self.name))

    @property
    def df(self) -> DataFrame:
        return self.spark.table(self.name)

    def drop(self) -> None:
        """Forget the catalog entry; the files stay in the shared folder."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def release(self) -> DataFrame:
        """The rows read by path, with the catalog entry dropped."""
        schema = self.df.schema
        self.drop()
        return self.spark.read.schema(schema).parquet(self.path)


def global_order(*cols) -> Window:
    """A window over all rows; only for frames of a known small size (top-k, crawl ids)."""
    return Window.orderBy(*cols)


def rank_rows(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Number the rows of a small, already limited frame from 1 in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str) -> DataFrame:
    """The first ``k`` rows of ``df`` in a total ``order``, numbered from 1.

    Spark plans ``orderBy().limit()`` as a per-task top-k followed by a merge
    of at most ``k`` rows per task, never a full sort of ``df``.
    """
    return rank_rows(df.orderBy(*order).limit(int(k)), rank_name, order)


def smallest_per_group(df: DataFrame, group: str, key: str, k: int,
                       buckets: int = 64) -> DataFrame:
    """The ``k`` rows of each group with the smallest ``key`` (unique per row).

    Two levels, so one huge group never lands in a single task: first the
    ``k`` smallest within each (group, hash bucket), then the ``k`` smallest
    of those at most ``k * buckets`` survivors per group.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(int(buckets)))
    first = (df.withColumn("_bucket", bucket)
             .withColumn("_rn", F.row_number().over(
                 Window.partitionBy(group, "_bucket").orderBy(key)))
             .where(F.col("_rn") <= k).drop("_rn", "_bucket"))
    return (first.withColumn("_rn", F.row_number().over(Window.partitionBy(group).orderBy(key)))
            .where(F.col("_rn") <= k).drop("_rn"))


def index_within_group(df: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """Add the 0-based position of each row within its group in ``order``.

    ``order`` must be unique within a group.  Rows are range-partitioned on
    (group, order), so a very large group is split across tasks; each task
    numbers its rows locally and a small table of per-task group counts
    supplies the offsets.  No group is ever gathered into one task.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n_parts, group, order)
                         .withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid", group).orderBy(order)))
    counts = ranged.groupBy("_pid", group).agg(F.count("*").alias("_c"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", group, F.coalesce(F.sum("_c").over(before), F.lit(0))
                            .alias("_off"))
    return (local.join(offsets, ["_pid", group])
            .withColumn(name, (F.col("_off") + F.col("_rn") - 1).cast("bigint"))
            .drop("_pid", "_rn", "_off"))
