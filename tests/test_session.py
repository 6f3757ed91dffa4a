"""The shared folder comes from the session."""

from __future__ import annotations

from webhealth.session import checkpoint_dir, work_path


def test_checkpoint_dir_is_below_the_configured_one(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    assert configured in checkpoint_dir(spark)
    assert work_path(spark, "a", "b") == configured + "/webhealth/a/b"
