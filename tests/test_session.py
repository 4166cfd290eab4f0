import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from faregate.plans.incremental import incremental_daily_refresh
from faregate.session import (
    SHARED_FOLDER_SETTING,
    cleans_up,
    get_shared_folder,
    run_concurrently,
    stage,
    temporary_staging,
)


def test_stage_writes_to_shared_folder(spark):
    files = stage(spark.range(5), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in files
    )


def test_temporary_staging_removes_only_files_staged_in_its_scope(spark):
    retained_df = stage(spark.range(5), "kept")
    with temporary_staging(spark):
        assert stage(spark.range(3), "passing").count() == 3
        run_concurrently(spark, lambda: stage(spark.range(3), "passing"))
    assert retained_df.count() == 5
    assert not list(Path(get_shared_folder(spark)).glob("*/passing-*"))


def test_job_retains_only_staged_files_referenced_by_result(spark):
    @cleans_up
    def run_two_step_job(spark):
        return stage(stage(spark.range(3), "step-one"), "step-two")

    def list_staged_steps():
        return [
            path.name[:8] for path in Path(get_shared_folder(spark)).glob("*/step-*")
        ]

    with temporary_staging(spark):
        assert run_two_step_job(spark).count() == 3
        assert list_staged_steps() == ["step-two"]
    assert list_staged_steps() == []


@pytest.mark.parametrize("job", [incremental_daily_refresh])
def test_job_returning_stored_table_leaves_no_staged_files(
    spark, tiny_data, warehouse, job
):
    paths_before = set(Path(get_shared_folder(spark)).glob("*/*"))
    assert job(spark, tiny_data, warehouse=warehouse.root).count() > 0
    assert set(Path(get_shared_folder(spark)).glob("*/*")) == paths_before


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.invalid", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_folder(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session)


def test_run_concurrently_waits_for_remaining_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished
