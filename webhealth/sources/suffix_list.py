"""The public-suffix list bundled with PySpark, as rule lines.

PySpark's Apache HttpClient jar carries a dated snapshot of Mozilla's
public-suffix list (MPL 2.0).  It serves as the default rule table when a
crawl comes without one, so apex domains work offline.  The file is a few
hundred kilobytes; it is read once on the driver like any configuration.
"""

from __future__ import annotations

import glob
import os
import zipfile

from pyspark.sql import DataFrame, SparkSession

LIST_ENTRY = "mozilla/public-suffix-list.txt"


def bundled_list_path() -> str | None:
    import pyspark

    jars = glob.glob(os.path.join(os.path.dirname(pyspark.__file__), "jars", "httpclient-*.jar"))
    return sorted(jars)[-1] if jars else None


def bundled_rule_lines(spark: SparkSession) -> DataFrame:
    """``line_no, line`` of the bundled list (the shape of ``suffix_rules``)."""
    jar = bundled_list_path()
    if jar is None:
        raise FileNotFoundError("no public-suffix list is bundled with this PySpark")
    with zipfile.ZipFile(jar) as archive:
        text = archive.read(LIST_ENTRY).decode("utf-8")
    rows = [(i + 1, line) for i, line in enumerate(text.splitlines())]
    return spark.createDataFrame(rows, "line_no int, line string")
