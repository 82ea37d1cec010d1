import pytest

from tests.support import settings
from tillflow.llm.workspace import BROADCAST_IDS_SETTING


@pytest.fixture
def nothing_broadcast(spark, as_if_huge):
    with settings(spark, {BROADCAST_IDS_SETTING: -1}):
        yield


@pytest.fixture
def unmerged_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield
