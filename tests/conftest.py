from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest

from doseflow.catalog import get_named_queries
from doseflow.session import get_session
from tests.awkward_data import write_edge_case_data
from tests.builders import write_data_folder

pytest.register_assert_rewrite("tests.comparing")

_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
    # Use a non-UTC zone so that tests catch jobs that depend on the session time zone.
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


@pytest.fixture(scope="session")
def spark():
    session = get_session(_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins so that joins run as they would on large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def _test_data_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(data_dir)
    return str(data_dir)


@pytest.fixture
def location(tmp_path) -> str:
    """Return a path that does not exist yet and contains characters that need URI encoding."""
    return str(tmp_path / "saída 1")


@pytest.fixture
def query(spark, tmp_path_factory):
    """Run a named query against a data directory containing only the given rows."""

    def run_query(name: str, **tables):
        data_dir = tmp_path_factory.mktemp("data")
        write_data_folder(data_dir, **tables)
        return get_named_queries()[name](spark, str(data_dir))

    return run_query


@pytest.fixture
def rows_read(spark, configure):
    """Count the input rows an action reads, with the broadcast join threshold set to 16 KB."""
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    sc = spark.sparkContext

    def measure(action) -> int:
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            status_store.lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    return measure


@pytest.fixture
def shuffled_bytes(spark, configure):
    """Measure the bytes an action shuffles, with the broadcast join threshold set to 16 KB."""
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def measure(action) -> int:
        existing_files = list_shuffle_files()
        file_sizes = {}
        done = False
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(action)
            # Spark cleans up the files of completed shuffles, so poll them while the action runs.
            while not done:
                done = wait([future], timeout=0.05).done
                for file in list_shuffle_files() - existing_files:
                    with suppress(FileNotFoundError):
                        file_sizes[file] = file.stat().st_size
        future.result()
        return sum(file_sizes.values())

    return measure
