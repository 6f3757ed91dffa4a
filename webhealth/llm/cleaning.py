"""Clean texts line by line, then reject documents that lose too much.

Real pages mix prose with menus, buttons and notices.  Each line is judged by
itself; lines that fail a rule are removed, and a document is kept if enough of
its text is left.  Counts over the whole text reject very short and very
repetitive documents beforehand.  All rules are column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: A line of prose ends like this, closing quotes and brackets aside.
SENTENCE_END = r"[.!?:;…。！？][\"'”’»)\]]*[\x20\x09-\x0D]*$"
NAVIGATION = (r"(?i)^(?:[^|>»·•]*+[|>»·•]){3}"
              r"|^\W*(?:home|menu|next|previous|back to top|share|log ?in|sign (?:in|up)|search|"
              r"read more|skip to content)\W*$")
BOILERPLATE = (r"(?i)all rights reserved|cookie (?:policy|settings)|accept (?:all )?cookies|"
               r"privacy policy|terms of (?:use|service)|subscribe to our|enable javascript|"
               r"licensed under|copyright ©|powered by ")
#: Signs hung on words, and lines in capitals.  Lines can be very long, so these
#: patterns are anchored or bounded and never go back over what they have read.
NOISE = (r"(?:[#*$%&|<>]{2,20}+[^#*$%&|<>]{1,40}+){3}"
         r"|^(?=(?:[^\p{Lu}]*+\p{Lu}){12})[^\p{Ll}]*+$")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for an expression that refers to it several times."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_window_words(tokens: Column, size: int = 3) -> Column:
    """How many words lie in a run of ``size`` words that the text holds more than once.

    Runs are sorted by hash, so equal ones are neighbours; the cost grows with
    the length of the text, not with its square.
    """
    def spots(w: Column) -> Column:
        return F.slice(F.transform(w, lambda x, i: F.struct(F.xxhash64(
            x, *[F.get(w, i + k) for k in range(1, size)]).alias("h"), i.alias("i"))),
            F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(0)))

    def repeated(s: Column) -> Column:
        return F.transform(F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"])
                                    | (x["h"] == F.get(s, k + 1)["h"])), lambda x: x["i"])

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, k: F.least(
            F.coalesce(F.get(p, k + 1) - x, F.lit(size)), F.lit(size)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    return _let(F.sort_array(_let(F.sort_array(_let(tokens, spots)), repeated)), covered)


def clean_lines(text: Column) -> Column:
    """The lines of a text that are prose, in order."""
    def prose(line: Column) -> Column:
        return (line.rlike(SENTENCE_END) & ~line.rlike(NAVIGATION) & ~line.rlike(BOILERPLATE)
                & ~line.rlike(NOISE))
    return F.array_join(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), prose), "\n")


def clean_documents(docs: DataFrame, text_col: str = "text", min_words: int = 50,
                    max_repeat_percent: int = 50, max_lost_percent: int = 30) -> DataFrame:
    """Add cleaned text, counts and a verdict to each row.

    New columns: ``clean_text``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``; input
    columns of these names are replaced.  ``base_failed`` documents have fewer
    than ``min_words`` words or more than ``max_repeat_percent`` of them in
    repeated three-word runs.  Of the others, those are kept that lose at most
    ``max_lost_percent`` of their characters with the removed lines.  A null
    text has no words and fails.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.when(F.size(w) > 2, repeated_window_words(w)).otherwise(0).alias("n_repeat_words")))
    measured = docs.withColumns({
        "_counts": counts, "clean_text": clean_lines(text),
        "n_symbols": (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS + "+", "")))
        .cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
    names = ("n_words", "word_chars", "n_repeat_words")
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (measured.withColumns({n: F.col(f"_counts.{n}") for n in names}).drop("_counts")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (100 * F.char_length("clean_text")
                                           >= (100 - max_lost_percent) * F.char_length(text))))


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return clean_documents(docs).select("doc_id", "n_words", "word_chars", "n_symbols",
                                        "n_dup_lines", "n_repeat_words", "base_failed", "kept")
