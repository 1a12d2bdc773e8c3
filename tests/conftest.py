import os
from contextlib import contextmanager

import pytest

from reviewlake.plans.lakehouse import Lakehouse
from reviewlake.session import overriding, session_builder, unique_name
from tests.awkward import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("reviewlake-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins, and use a non-UTC time zone."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with overriding(spark, settings):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide the sample dataset, then the edge-case dataset under cluster-like settings."""
    if request.param == "awkward":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"), prefix=f"test_{unique_name()}_")


@pytest.fixture
def stops_at(monkeypatch):
    """Return a context manager that injects an error at ``target.method`` and expects the job to fail."""

    @contextmanager
    def inject_failure(target, method: str):
        def raise_error(*args, **kwargs):
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, method, raise_error)
            yield

    return inject_failure
