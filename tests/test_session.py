"""Session helpers: cluster sizing and the shared working folder."""

from __future__ import annotations

from encore.session import checkpoint_root, cluster_settings, fresh_work_dir


def test_cluster_settings_cover_input_and_cores():
    conf = cluster_settings(input_bytes=100 * 1024 ** 4, executor_cores=4, executors=1000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    small = cluster_settings(input_bytes=1024 ** 3, executor_cores=4, executors=1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 8000
    assert small["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = fresh_work_dir(spark, "job"), fresh_work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir()
