"""Keep each logged conversation once and render it for training.

Chat services log a conversation again after every turn, so most records are
beginnings of longer ones.  A rolling hash over the turns gives each beginning
of a conversation a name; a conversation whose own hash is the name of a longer
one's beginning is dropped, and of equal conversations the one with the
smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from webhealth.operators.util import materialize

#: Turns that are summed, and rendered into one row, at a time.
BLOCK_TURNS = 256


def _total(column: str) -> Column:
    return F.sum(F.col(column).cast("decimal(20,0)"))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, n, h1, h2``: length and hash of the conversation up to each turn.

    The hash adds up position-dependent hashes of the turns.  Blocks of turns
    are summed first, so that a conversation of any length is spread over tasks.
    """
    hashed = turns.select(
        "conv_id", "turn", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"),
        F.xxhash64("turn", "role", "text").alias("a"),
        F.xxhash64("text", F.lit("second"), "role", "turn").alias("b"))
    blocks = hashed.groupBy("conv_id", "block").agg(
        F.count("*").alias("n0"), _total("a").alias("a0"), _total("b").alias("b0"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("conv_id", "block", *[
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n0", "a0", "b0")])
    so_far = (Window.partitionBy("conv_id", "block").orderBy("turn")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (hashed.select("conv_id", "block", "turn", F.count("*").over(so_far).alias("n"),
                          _total("a").over(so_far).alias("a"), _total("b").over(so_far).alias("b"))
            .join(starts, ["conv_id", "block"])
            .select("conv_id", "turn", (F.col("n") + F.col("n0")).alias("n"),
                    (F.col("a") + F.col("a0")).cast("decimal(38,0)").alias("h1"),
                    (F.col("b") + F.col("b0")).cast("decimal(38,0)").alias("h2")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ids of conversations that are no beginning and no later copy of another one."""
    prefixes = materialize(turn_prefixes(turns))
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct("n", "h1", "h2")).alias("w")).select(
        "conv_id", "w.*")
    inner = (prefixes.join(whole.select("conv_id", F.col("n").alias("length")), "conv_id")
             .where("n < length").select("n", "h1", "h2").distinct())
    return (whole.join(inner, ["n", "h1", "h2"], "left_anti")
            .groupBy("n", "h1", "h2").agg(F.min("conv_id").alias("conv_id")).select("conv_id"))


def render_chats(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, part, n_turns, text`` of every maximal conversation.

    A turn reads ``<|role|>``, a line break, its text and ``<|end|>``.  Markers
    inside a text are broken up.  ``part`` counts blocks of 256 turn numbers, so
    that no row grows without bound; most conversations are part 0 alone.

    Turn numbers are the position in the conversation.  Exact repeats of a turn
    count once; of different texts for one turn the smallest stays.  A null role
    is ``user``, a null text empty, a null turn 0; rows without a conversation
    id are no conversation and are left out.
    """
    turns = materialize(
        conversations.where(F.col(conv_col).isNotNull())
        .groupBy(F.col(conv_col).alias("conv_id"),
                 F.coalesce(F.col(turn_col).cast("long"), F.lit(0)).alias("turn"))
        .agg(F.min(F.struct(F.coalesce(F.col(role_col), F.lit("user")).alias("role"),
                            F.coalesce(F.col(text_col), F.lit("")).alias("text"))).alias("said"))
        .select("conv_id", "turn", "said.*"))
    shown = F.concat(F.lit("<|"), F.replace("role", F.lit("|"), F.lit("")), F.lit("|>\n"),
                     F.replace("text", F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))
    return (turns.join(maximal_conversations(turns), "conv_id", "left_semi")
            .groupBy("conv_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("part"))
            .agg(F.count("*").alias("n_turns"),
                 F.sort_array(F.collect_list(F.struct("turn", shown.alias("shown")))).alias("all"))
            .select("conv_id", "part", "n_turns", F.array_join("all.shown", "").alias("text")))


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rendered conversations of the corpus folder."""
    return render_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
