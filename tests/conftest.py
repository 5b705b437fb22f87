import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from lakeshore.session import build_session

    s = build_session("local[4]", partitions=8)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.oracle import duck

    return duck(sf001)


@pytest.fixture
def many_shuffle_partitions(spark):
    """More shuffle partitions than a small stream needs, as set for large tables."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "30")
    yield "30"
    spark.conf.set(setting, before)


def state_partitions(checkpoint):
    """The number of partitions that a stream's first keyed step keeps its state in."""
    return len([n for n in os.listdir(f"{checkpoint.removeprefix('file:')}/state/0") if n.isdigit()])
