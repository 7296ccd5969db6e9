"""Shared fixtures: one local Spark session and the landed test tables.

The folder holding the scale folders comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import time

import pytest
from paths import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from careplane.session import build_session

    scratch = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", 8, {
        "spark.ui.showConsoleProgress": "false",
        "spark.local.dir": str(scratch / "local"),
        "spark.checkpoint.dir": str(scratch / "checkpoints"),
        "spark.sql.shuffle.partitions": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)
