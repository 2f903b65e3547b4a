"""Shared fixtures: a Spark session and the sample, edge-case and empty input datasets."""

import pytest

from curbstone import runtime
from curbstone.sources.run_store import RunStore
from tests import awkward_tables
from tests.support import LOW_LIMITS_CONF, sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        runtime.session_builder("curbstone tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with daylight saving time; results must be the same as in UTC.
        .config("spark.sql.session.timeZone", "America/Chicago")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the directory of the smallest sample dataset."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Write small edge-case tables with nulls, ties, duplicates and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Write empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_limits(spark):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    with runtime.settings(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture(params=["default_limits", "tiny_limits"])
def any_limits(request):
    """Run a test against both the default and the large-table code paths."""
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over all datasets. The edge-case dataset uses the large-table code paths."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_limits")
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return RunStore(spark, str(tmp_path / "out"))
