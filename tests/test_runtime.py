"""Tests for scratch storage, session configuration and parallel job execution."""

import threading
from types import SimpleNamespace

import pytest

from starload.parallel import for_each_in_parallel
from starload.queries.loads import gold_incremental_load
from starload.scratch import (
    CHECKPOINT_DIR_CONF,
    _get_shared_dir,
    scratch_scope,
    materialize,
    new_scratch_path,
)
from starload.session import default_conf
from tests.helpers import (
    list_data_files,
    get_executed_plan,
    collect_row_counts,
    create_session_with_conf,
)


@pytest.fixture
def shared(spark, tmp_path):
    """Return a session that uses the test's temporary directory as its shared checkpoint directory."""
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    return create_session_with_conf(
        spark, allow_core_settings | {CHECKPOINT_DIR_CONF: str(tmp_path)}
    )


def test_materialize_truncates_lineage_and_writes_to_checkpoint_dir(shared, tmp_path):
    materialized_df = materialize(shared.range(3))
    assert collect_row_counts(materialized_df) == {0: 1, 1: 1, 2: 1}
    assert "Range" not in get_executed_plan(materialized_df)
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_scope_deletes_only_its_own_files(shared, tmp_path):
    materialize(shared.range(3))
    files_before = list_data_files(str(tmp_path))
    with scratch_scope(shared):
        for_each_in_parallel(shared, materialize, [shared.range(1), shared.range(2)])
        assert list_data_files(str(tmp_path)) > files_before
    assert list_data_files(str(tmp_path)) == files_before


def test_local_mode_does_not_require_or_set_checkpoint_dir():
    context = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    assert _get_shared_dir(SimpleNamespace(sparkContext=context, conf={})).startswith(
        "file:"
    )


def test_trial_load_drops_temporary_schemas_and_result_stays_readable(spark, odd_dir):
    schemas_before = collect_row_counts(spark.sql("SHOW SCHEMAS"))
    result_df = gold_incremental_load(spark, odd_dir)
    assert collect_row_counts(spark.sql("SHOW SCHEMAS")) == schemas_before
    assert result_df.count() > 0


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_default_conf_respects_existing_value_and_unsets_on_exit(spark):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with default_conf(session, conf_key, "4"):
        with default_conf(session, conf_key, "9"):
            assert session.conf.get(conf_key) == "4"
        assert session.conf.get(conf_key) == "4"
    assert session.conf.get(conf_key, None) is None


def test_parallel_jobs_run_concurrently_and_complete_if_one_fails(spark):
    start_barrier = threading.Barrier(3, timeout=30)
    results = []

    def job(divisor):
        start_barrier.wait()
        results.append(1 / divisor)

    with pytest.raises(ZeroDivisionError):
        for_each_in_parallel(spark, job, [0, 1, 2])
    assert sorted(results) == [0.5, 1]
