"""Test that intermediate results are written to the cluster's shared directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from lectern.session import (
    interim_tables,
    materialize,
    run_concurrently,
    get_shared_dir,
)


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))


def test_materialized_rows_are_read_from_shared_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    shared_dir = urlparse(get_shared_dir(spark)).path
    assert all(
        urlparse(file).path.startswith(f"{shared_dir}/")
        for file in materialized_df.inputFiles()
    )


def test_interim_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(InterruptedError), interim_tables(spark) as write_interim:
        file = Path(urlparse(write_interim(spark.range(5)).inputFiles()[0]).path)
        assert file.exists()
        raise InterruptedError
    assert not file.parents[1].exists()


def test_concurrent_jobs_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    try:
        assert run_concurrently(spark, [lambda: sc.getLocalProperty("owner")] * 2) == [
            "test",
            "test",
        ]
    finally:
        sc.setLocalProperty("owner", None)
