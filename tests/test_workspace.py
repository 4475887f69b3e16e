"""Jobs that write use new folders inside the session's shared checkpoint folder."""

from __future__ import annotations

from tripyard.plans.workspace import job_folder, shared_folder, unique_table_name


def test_job_folders_are_new_and_inside_the_shared_folder(spark):
    base = shared_folder(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert base.rstrip("/") == configured.rstrip("/")
    first, second = job_folder(spark, "case"), job_folder(spark, "case")
    assert first != second and first.startswith(base + "/tripyard/case-")


def test_table_names_are_new():
    assert unique_table_name("t") != unique_table_name("t")
