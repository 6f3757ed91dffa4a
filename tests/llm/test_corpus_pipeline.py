"""All stages of the corpus pipeline on a small corpus with missing and repeated ids."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, run

DOCS = "doc_id long, text string, source string"


def sentence(seed: int, n: int = 60) -> str:
    """Invented words, the same for one seed, with hardly a word in common between two seeds."""
    return " ".join(f"w{seed}x{i * i % 97}q{i}" for i in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Rows made up for the test; ``zonkers`` stands for a toxic word."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    toxic = [(i, f"{sentence(i, 20)} zonkers p{i} zonkers {sentence(i + 500, 20)} r{i} zonkers", "a")
             for i in range(1, 60)]
    odd = [
        (100, sentence(100), "a"), (100, "you zonkers and zonkers and old zonkers " + sentence(101), "a"),
        (None, sentence(102), "b"), (None, "such zonkers are zonkers and mad zonkers " + sentence(103), "b"),
        (104, sentence(104), None), (105, sentence(104), None), (None, sentence(104), None),
        (106, sentence(106), "a"), (106, sentence(106), "a"), (106, sentence(107), "a"),
        (None, f"{sentence(108, 20)} {sentence(900, 20)}", "a"), (109, None, "a"), (110, "", "a"),
        (111, f"{sentence(111)} write to ann.smith@example.org", "a")]
    clean = [(i, sentence(i), "a") for i in range(200, 240)]
    spark.createDataFrame(toxic + odd + clean, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1) for i in range(1, 60)] + [(i, 0) for i in range(200, 240)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", sentence(900, 20))], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_each_row_is_judged_by_its_own_text(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = {}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == ["doc_id", "text", "source"]
        kept[name] = [(r["doc_id"], r["text"]) for r in docs.collect()]
    rows = kept["toxicity"]
    assert not [t for _, t in rows if t and "zonkers" in t]
    assert len(rows) == 12 + 40
    rows = kept["near duplicates"]
    assert sorted(i for i, _ in rows if i and i < 200) == [100, 104, 106, 106, 109, 111]
    assert {t for i, t in rows if i is None} == {sentence(102), f"{sentence(108, 20)} {sentence(900, 20)}"}
    assert [t for i, t in kept["benchmark decontamination"] if i is None] == [sentence(102)]
    changed = dict(kept["personal data"])[111]
    assert changed.startswith(sentence(111)) and "ann.smith" not in changed


def test_the_whole_run_packs_what_is_left(spark, corpus):
    pieces = run(spark, corpus).collect()
    assert {r["doc_id"] for r in pieces} == {None, 100, 104, 106, 109, 111, *range(200, 240)}
