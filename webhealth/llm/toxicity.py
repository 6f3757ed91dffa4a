"""Score documents for toxic language with a learned lexicon.

The lexicon comes from labelled documents: words, and beginnings of inflected
words, that toxic documents use in many different contexts and clean ones
hardly ever do.  It is kept as a trie.  Levenshtein automata for all its terms
are run over the trie at once, so that misspelled terms are caught in the same
single pass over a word's letters.  Each hit is then weighed by the words
around it: a term that is quoted counts less than one used.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from webhealth.session import ship_by_value

ship_by_value(__name__)

#: Letters and digits, also with the signs that stand for letters in masked words.
WORD = re.compile(r"\w+(?:[@$*]+\w+)*")
SPARK_WORDS = r"[^\p{L}\p{N}_]+"

#: Words around a hit that are looked at, and what marks them as a quotation.
CONTEXT_WORDS = 6
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
QUOTED_SHARE, MISSPELLED_SHARE = 0.4, 0.9

#: Contexts, for each context in clean documents and once more, at which a term weighs one half.
DOUBT = 10


@dataclass
class Lexicon:
    """Terms with the weight of one use, from 0 to 1.

    ``stems`` also match any longer word.  ``ordinary`` words are close to a
    term but known from clean documents; a term with several such neighbours
    is ``exact`` and has no misspellings.
    """
    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()
    exact: frozenset[str] = frozenset()

    def edits(self, term: str) -> int:
        """How many letters of a word may be wrong, missing or too many."""
        return 0 if len(term) < 5 or term in self.exact else 1 if len(term) < 12 else 2


class Matcher:
    """The lexicon's trie run through Levenshtein automata, made deterministic as needed.

    A state is the set of ``(trie node, edits so far)`` that the letters read
    can lead to.  Most words leave the trie within three letters.
    """

    def __init__(self, lexicon: Lexicon, max_states: int = 50_000):
        self.lexicon, self.max_states = lexicon, max_states
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        self.stem_ends: list[str | None] = [None]
        self.edits = [0]
        for terms, ends in ((lexicon.words, self.ends), (lexicon.stems, self.stem_ends)):
            for term in terms:
                most = lexicon.edits(term) if terms is lexicon.words else 0
                node = 0
                self.edits[0] = max(self.edits[0], most)
                for letter in term:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                        self.ends.append(None)
                        self.stem_ends.append(None)
                        self.edits.append(0)
                    node = self.children[node][letter]
                    self.edits[node] = max(self.edits[node], most)
                ends[node] = term
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self._number(self._closed([(0, 0)]))

    def _closed(self, spots: Iterable[tuple[int, int]]) -> frozenset:
        """Add what is reached by leaving out letters of a term; drop hopeless spots."""
        best: dict[int, int] = {}
        todo = list(spots)
        while todo:
            node, used = todo.pop()
            if used <= self.edits[node] and used < best.get(node, 99):
                best[node] = used
                todo += [(child, used + 1) for child in self.children[node].values()]
        return frozenset(best.items())

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        return self.numbers[state]

    def _move(self, at: int, letter: str) -> int:
        """The next state; -1 if no term is left, -2 - node at the end of a stem."""
        spots = []
        for node, used in self.states[at]:
            for known, child in self.children[node].items():
                if known == letter and not used and self.stem_ends[child]:
                    self.moves[at][letter] = -2 - child
                    return -2 - child
                spots.append((child, used + (known != letter)))
            spots.append((node, used + 1))
        state = self._closed(spots)
        self.moves[at][letter] = to = self._number(state) if state else -1
        return to

    def find(self, word: str) -> tuple[str, int] | None:
        """The term that a word stands for, and by how many edits."""
        at = 0
        for letter in word:
            to = self.moves[at].get(letter)
            at = self._move(at, letter) if to is None else to
            if at < 0:
                return None if at == -1 else (self.stem_ends[-2 - at], 0)
        found = min(((used, self.ends[node]) for node, used in self.states[at]
                     if self.ends[node] and used <= self.lexicon.edits(self.ends[node])), default=None)
        if len(self.states) > self.max_states:
            self._forget()
        if found is None or found[0] and word in self.lexicon.ordinary:
            return None
        return found[1], found[0]

    def score(self, text: str | None) -> float:
        """How likely the text is toxic, from 0 (no term) to 1.

        Used terms add up; of quoted ones, however many, the strongest counts.
        """
        lowered = (text or "").lower()
        hits = {w: hit for w in set(WORD.findall(lowered)) if (hit := self.find(w))}
        if not hits:
            return 0.0
        clean, quoted = 1.0, 0.0
        spans = [m.span() for m in WORD.finditer(lowered)]
        for i, (start, end) in enumerate(spans):
            if hit := hits.get(lowered[start:end]):
                term, edits = hit
                weight = self.lexicon.stems.get(term) or self.lexicon.words[term]
                weight *= MISSPELLED_SHARE ** edits
                before = lowered[spans[max(0, i - CONTEXT_WORDS)][0]:start]
                after = lowered[end:spans[min(len(spans) - 1, i + CONTEXT_WORDS)][1]]
                if _is_quoted(before, after):
                    quoted = max(quoted, weight * QUOTED_SHARE)
                else:
                    clean *= 1 - weight
        return 1 - clean * (1 - quoted)


def _is_quoted(before: str, after: str) -> bool:
    """Whether a quotation opens shortly before a word and closes shortly after it."""
    opened = max((before.rfind(q) for q in OPENING), default=-1)
    if opened < 0 or not any(q in after for q in CLOSING):
        return False
    between = before[opened + 1:]
    # An opening sign follows a space or nothing, a closing one does not.
    return (opened == 0 or before[opened - 1].isspace()) and not any(q in between for q in CLOSING)


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "toxic", max_labelled: int = 20_000,
                  min_contexts: int = 5, min_documents: int = 3, min_share: float = 0.9,
                  max_terms: int = 5_000) -> Lexicon:
    """Learn toxic terms from at most ``max_labelled`` labelled documents.

    A term needs ``min_contexts`` different preceding words in toxic documents,
    and ``min_share`` of all its contexts in toxic ones.  Many copies of a
    document, toxic or clean, so count as one.  It weighs the more, the more contexts speak for it; one
    that is rare, or that clean documents use as well, needs company to make a
    document toxic.  If a beginning of at least four letters qualifies but
    none of its words stands for most of it, the beginning itself is the term.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), "id")
             .select("id", "toxic", F.split(F.lower("text"), SPARK_WORDS).alias("w")))
    used = (texts.select("id", "toxic", F.explode(F.transform("w", lambda w, i: F.struct(
                w.alias("word"), F.when(i > 0, F.get("w", i - 1)).alias("before")))).alias("u"))
            .select("id", "toxic", "u.word", F.xxhash64("u.before").alias("before")))
    starts = lambda frame, *more: frame.where(F.length("word").between(4, 40)).select(
        *more, F.explode(F.sequence(F.lit(4), F.length("word"))).alias("n"), "word").select(
        *more, F.substring("word", F.lit(1), F.col("n")).alias("start"),
        (F.col("n") == F.length("word")).alias("whole"))
    toxic = (starts(used.where("toxic = 1"), "id", "before").groupBy("start")
             .agg(F.count_distinct("before").alias("contexts"), F.count_distinct("id").alias("n_docs"),
                  F.count_if("whole").alias("n_whole"), F.count("*").alias("n"))
             .where((F.col("contexts") >= min_contexts) & (F.col("n_docs") >= min_documents)))
    plain = used.where("toxic = 0").select("word", "before").distinct()
    clean = (starts(plain, "before").groupBy("start")
             .agg(F.count_distinct("before").alias("clean_contexts")))
    doubts = F.coalesce("clean_contexts", F.lit(0))
    rows = (toxic.join(clean, "start", "left")
            .where(F.col("contexts") / (F.col("contexts") + doubts + 0.1) >= min_share)
            .withColumn("weight", F.col("contexts") / (F.col("contexts") + DOUBT * (1 + doubts)))
            .orderBy(F.desc("contexts"), "start")
            .limit(max_terms).collect())

    lexicon = _terms({r["start"]: r for r in rows})
    if lexicon.words:
        matcher = Matcher(lexicon)

        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                close = [(w, hit[0]) for w in batch.column(0).to_pylist()
                         if (hit := matcher.find(w)) and hit[1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c[i] for c in close], pa.string()) for i in (0, 1)], ["word", "term"])

        # At most a few hundred words lie within the allowed edits of each term.
        close = plain.select("word").distinct().mapInArrow(near, "word string, term string").collect()
        lexicon.ordinary = frozenset(r["word"] for r in close)
        terms = [r["term"] for r in close]
        lexicon.exact = frozenset(t for t in terms if terms.count(t) >= 3)
    return lexicon


def _terms(known: dict[str, Row]) -> Lexicon:
    """Choose words or stems from beginnings that are typical of toxic documents."""
    lexicon = Lexicon()
    for start in sorted(known):  # a beginning comes before what it begins
        if any(start[:n] in lexicon.stems for n in range(4, len(start) + 1)):
            continue
        row, term = known[start], start
        inside = [s for s in known if s.startswith(start)]
        if row["n_whole"] >= 0.5 * row["n"]:
            lexicon.words[start] = row["weight"]
        elif not any(known[s]["n_whole"] >= 0.5 * row["n"] for s in inside):
            # As long as nearly all of its words go on alike, the stem goes on, too.
            for s in sorted(inside, key=len):
                if len(s) == len(term) + 1 and s.startswith(term) and known[s]["n"] >= 0.95 * row["n"]:
                    term = s
            lexicon.stems[term] = known[term]["weight"]
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id, toxicity`` for each row; null and empty texts score 0."""
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            scores = np.fromiter((matcher.score(t.as_py()) for t in batch.column(1)), float,
                                 count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "toxicity"])

    return (docs.select(F.col(id_col), F.col(text_col))
            .mapInArrow(scored, f"id {kind}, toxicity double").withColumnRenamed("id", id_col))


def held_out(id_col: str = "doc_id"):
    """One document in five, by the checksum of its id, is kept out of training."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return (score_toxicity(docs, learn_lexicon(docs, labels))
            .select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))
