import pytest

from tests.helpers import LARGE_INPUT_SETTINGS
from viewtide.llm.frames import BROADCAST_ROWS_SETTING
from viewtide.session import session_settings


@pytest.fixture
def without_broadcasts(spark):
    """Force the large-table join strategies, with multiple partitions and small Arrow batches."""
    settings = {
        BROADCAST_ROWS_SETTING: "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(
        spark, LARGE_INPUT_SETTINGS | settings | {"spark.sql.shuffle.partitions": "3"}
    ):
        yield
