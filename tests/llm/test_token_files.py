"""Token files: ids equal those of the tokenizer, and parts can be read alone."""

from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from webhealth.llm import token_files as T

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

#: Odd white space, combining signs, final sigma, special tokens and long unbroken text.
TEXTS = ["Hello, World! It's 2024.", "", None, " \n\t ", "tabs\tand\nlines\r\nand  　spaces",
         "a\x1cb\x1f c\x85d", "é ́x Å", "ΟΔΟΣ ΟΔΟΣ. İstanbul", "x<|endoftext|>y <|startoftext|>",
         "z" * 5000, "中文 字" * 40, "don't we'll 'S", "\x00 � 👩‍👩‍👧", "the cat " * 20_000]


def expected(rows):
    tokenizer = Tokenizer.from_file(T.default_vocabulary())
    start, out = 0, []
    for name, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        out.append((name, start, len(ids), ids))
        start += len(ids)
    return out


def test_round_trip(spark, scratch_dir):
    rows = [(i, TEXTS[i * 5 % len(TEXTS)]) for i in range(70)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows[::-1]], "doc_id long, text string, part string, row int")
    T.write_tokens(docs.repartition(5), f"{scratch_dir}/tokens", T.default_vocabulary(), parts=4)
    tokens = T.read_tokens(spark, f"{scratch_dir}/tokens")
    assert sorted(tuple(r) for r in tokens.collect()) == expected(rows)
    sums = {r["doc_id"]: r["ids_crc32"] for r in T.id_checksums(tokens).collect()}
    assert sums == {i: zlib.crc32(np.array(ids, "<u4").tobytes()) for i, _, _, ids in expected(rows)}


def test_null_and_repeated_ids(spark, scratch_dir):
    rows = [(None, "first of all"), (None, ""), (3, "same"), (3, "same"), (3, "same"), (9, None)]
    T.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1),
                   f"{scratch_dir}/tokens", T.default_vocabulary(), parts=3)
    found = T.read_tokens(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    assert [tuple(r) for r in found] == expected(rows)


def test_empty_table(spark, scratch_dir):
    T.write_tokens(spark.createDataFrame([], "doc_id string, text string"), f"{scratch_dir}/tokens",
                   T.default_vocabulary())
    assert T.id_checksums(T.read_tokens(spark, f"{scratch_dir}/tokens")).count() == 0


def test_files_are_laid_out_for_partial_reads(spark, scratch_dir):
    rows = [(i, TEXTS[0] + str(i)) for i in range(3000)]
    T.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch_dir}/tokens",
                   T.default_vocabulary(), parts=1)
    file = max(glob.glob(f"{scratch_dir}/tokens/part-*"), key=os.path.getsize)
    group = pq.ParquetFile(file).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["start"].encodings
    assert all(c.has_offset_index and c.has_column_index for n, c in columns.items() if n != "ids.list.element")
    tokens = T.read_tokens(spark, f"{scratch_dir}/tokens")
    plan = tokens.where("doc_id = 5").select("start")._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in plan and "EqualTo(doc_id,5)" in plan
