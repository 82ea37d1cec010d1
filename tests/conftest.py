import os

import pytest

from tests.support import get_data_dir, settings
from tillflow.operators.skew import HEAVY_KEY_SETTING
from tillflow.session import build_session
from tillflow.sources.keyed import BUCKET_BYTES_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Lets the many small queries share their compiled code.
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data():
    """Return the directory of edge-case tables containing nulls and duplicate rows."""
    if not os.path.isdir(get_data_dir("odd")):
        pytest.skip("TEST_DATA_DIR has no folder 'odd'")
    return get_data_dir("odd")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def as_if_huge(spark):
    """Force the large-input code paths: skewed-key splitting, bucketing and no broadcast joins."""
    thresholds = {HEAVY_KEY_SETTING: 2, BUCKET_BYTES_SETTING: 8000}
    with settings(spark, {**thresholds, "spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
