import os

import pytest

from hirelake.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from hirelake.plans.corpus import Corpus
from hirelake.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session with a non-UTC time zone and very low hot-key and broadcast thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.conf.set(HOT_KEY_ROWS_SETTING, "6")
    session.conf.set(BROADCAST_ROWS_SETTING, "12")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_skewed_tables()
    )


@pytest.fixture(scope="session")
def odd(spark, odd_folder):
    return Corpus(spark, odd_folder)


@pytest.fixture(scope="session")
def rules(odd):
    return odd.rules()
