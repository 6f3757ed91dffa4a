"""Input tables and the file formats the jobs exchange.

The crawl and the probe log arrive as Parquet tables, one folder or file per
table below a data directory.  Parquet keeps column pruning and predicate
pushdown: a job that needs only record metadata never reads ``block``.

The exports keep the formats the original tools exchanged: CSV with a header
for vertices, edges, communities and liveness verdicts, and one JSON object
per line for community groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("warc_records", "warc_manifest", "probe_attempts", "verified_sites", "suffix_rules")

MEMBER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

GROUP_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("members", T.ArrayType(MEMBER)),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def warc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warc_records")


def warc_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warc_manifest")


def probe_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "probe_attempts")


def verified_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "verified_sites")


def suffix_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "suffix_rules")


# --- CSV and JSON-lines exports -------------------------------------------

def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, replacing earlier output at ``path``.

    Row order of ``df`` is kept across the part files, so a sorted frame is
    written in sorted file order without funnelling it through one task.
    """
    (df.write.mode("overwrite").option("header", True)
     .option("emptyValue", "").option("escape", '"').csv(path))


def write_vertices(vertices: DataFrame, path: str) -> None:
    """Vertex list ``id,name``, sorted by name."""
    write_csv(vertices.select("id", "name").orderBy("name"), path)


def write_edges(edges: DataFrame, path: str) -> None:
    """Edge list ``src,dst`` of vertex ids, unsorted."""
    write_csv(edges.select("src", "dst"), path)


def write_communities(communities: DataFrame, path: str) -> None:
    """Community assignment ``id,name,label`` with the label as a number."""
    write_csv(communities.select("id", "name", F.col("label_num").alias("label")), path)


def write_liveness(liveness: DataFrame, path: str) -> None:
    """Liveness verdicts ``url,isAlive`` (``url`` holds the bare domain)."""
    write_csv(liveness.select("url", "isAlive"), path)


def write_groups(groups: DataFrame, path: str) -> None:
    """One JSON object per community, largest community first."""
    (groups.select("label", "size", "members")
     .orderBy(F.desc("size"), F.asc("label"))
     .write.mode("overwrite").json(path))


def read_vertex_names(spark: SparkSession, path: str) -> DataFrame:
    """The domain names of a written vertex (or community) CSV.

    The header is skipped and the second field is the name, which fits both
    the vertex and the community export.
    """
    df = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    return df.select(F.col(df.columns[1]).alias("name"))


def read_groups(spark: SparkSession, path: str) -> DataFrame:
    """Every part file of a written groups folder; a missing or corrupt input fails."""
    return spark.read.schema(GROUP_SCHEMA).option("mode", "FAILFAST").json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return (spark.read.schema(schema).option("header", True)
            .option("mode", "FAILFAST").csv(path))


def read_text_group_sizes(spark: SparkSession, path: str) -> DataFrame:
    """``label, size`` of communities kept as text, one to a line.

    A line reads ``(L,CompactBuffer([id,name,L], [id,name,L]))`` with 40-digit
    hexadecimal ids.  Names may hold commas and brackets, so members are
    counted by what stands between two of them.  A missing folder or an
    unreadable line is an error.
    """
    line = F.col("value")
    label = F.regexp_extract(line, r"^\((-?\d+),", 1)
    between = F.concat(F.lit(","), label, F.lit(r"\], \[[0-9a-f]{40},"))
    readable = line.rlike(r"^\((-?\d+),CompactBuffer\(\[[0-9a-f]{40},.*,\1\]\)\)$")
    size = F.when(readable, F.regexp_count(line, between) + 1).otherwise(
        F.raise_error(F.concat(F.lit("unreadable community: "), F.substring(line, 1, 200))).cast("int"))
    return spark.read.text(path).select(label.alias("label"), size.cast("bigint").alias("size"))
