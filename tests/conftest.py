import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from casemill.operators.lookups import BROADCAST_BYTES_SETTING
from casemill.runtime import build_session
from casemill.sources import files
from casemill.sources.saved import PartFolder

pytest.register_assert_rewrite("tests.support")

# Each example triggers a Spark job, so use a whole table per example and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    phases=[Phase.generate],
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data query plans by disabling broadcasts and AQE partition coalescing."""
    configure(BROADCAST_BYTES_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def splitting_skew(as_if_large, configure):
    """Force large-data plans and make AQE treat partitions of a few thousand rows as skewed."""
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test with both the small-data and the large-data query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that fails the job partway through writing the named table."""

    @contextmanager
    def inject_write_failure(table_name: str):
        original_next_path = PartFolder.next_path

        def failing_next_path(folder: PartFolder, *args) -> str:
            path = original_next_path(folder, *args)
            if folder.path.endswith(f"/{table_name}"):
                files.write_new_file(
                    folder.spark, f"{path}/part-00000.parquet", "unfinished"
                )
                raise RuntimeError("stopped by the test")
            return path

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(PartFolder, "next_path", failing_next_path)
            yield

    return inject_write_failure
