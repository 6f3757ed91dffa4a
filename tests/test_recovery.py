"""Damaged, late and half-written input; finding earlier results again."""

from __future__ import annotations

import gzip
import os

import builders as T
from pyspark.sql import functions as F

from webhealth.functions import html as H
from webhealth.session import checkpoint_dir, work_path
from webhealth.sources import store


def plain_archive(root, name, rows):
    path = os.path.join(root, name)
    T.write_warc(path, rows, compress=False)
    with open(path, "rb") as f:
        return f.read()


def test_quotes_and_empty_values_in_anchors(spark):
    page = "<a title=it's href=/x>y</a> <b>it's</b> <a href=>z</a> <a title='a>b' href=\"/q\">q</a>"
    tags = spark.createDataFrame([(page,)], "html string").select(F.explode(H.anchor_tags("html")).alias("a"))
    assert [r[0] for r in tags.select(H.href_value("a")).collect()] == ["/x", "", "/q"]


def test_results_lie_outside_the_folder_of_one_application(spark):
    own = checkpoint_dir(spark).removeprefix("file:")
    assert not work_path(spark, "index").startswith(own)
    assert work_path(spark, "index").startswith(os.path.dirname(own))
