from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from claimscope.session import build_session
    session = build_session("claimscope-tests", master="local[8]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.helpers import scale_dir
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    from tests.helpers import scale_dir
    return scale_dir("sf0.001")
