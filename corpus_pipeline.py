"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages
but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webhealth.llm import decontaminate, packing, pseudonyms, simhash, toxicity
from webhealth.session import fresh_path


#: Names a row by its id and text, so that rows which share an id are judged apart; null ids come last.
ROW = "_row"


def with_rows(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                         F.md5(F.col("text").cast("binary")).alias("text")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out rows whose text the learned lexicon finds toxic, also those without an id."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~toxicity.held_out())
    rows = with_rows(docs)
    toxic = (toxicity.score_toxicity(rows, toxicity.learn_lexicon(docs, labels), ROW)
             .where("toxicity >= 0.5").select(ROW).distinct())
    return rows.join(toxic, ROW, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of near duplicates.

    Rows without an id are compared, too; one stays only if its whole group has no id.
    """
    rows = with_rows(docs)
    kept = (simhash.near_duplicates(rows, ROW).where("doc_id = component_id")
            .select(F.col("doc_id").alias(ROW)).distinct())
    return rows.join(kept, ROW, "left_semi").dropDuplicates([ROW]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out rows of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    rows = with_rows(docs)
    found = (decontaminate.contamination(rows, benchmark, ROW).where("contaminated")
             .select(ROW).distinct())
    return rows.join(found, ROW, "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data; the length column follows the text."""
    replaced = pseudonyms.pseudonymize(docs, pseudonyms.session_key(spark))
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.char_length("text").cast("long"))
    return replaced.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return packing.pack(docs, packing.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces.

    What each stage returns is kept below the session's shared folder.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
