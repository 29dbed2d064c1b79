"""Work folders come from the session's checkpoint setting."""

from __future__ import annotations

from claimscope.session import fresh_dir, work_root


def test_work_root_follows_checkpoint_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = work_root(spark)
    if configured:
        assert root == configured.rstrip("/")
    else:
        assert root.endswith("/_claimscope_work")
    assert spark.sparkContext.getCheckpointDir()
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root)
