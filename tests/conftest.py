"""Shared fixtures. ``TEST_DATA_DIR`` must contain the sf0.001, sf0.01 and sf0.1 datasets."""

from __future__ import annotations

import os

import pytest

from tests.datasets import make_edge_case_tables, write_dataset
from tillstar.core.session import get_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_local_session(
        cores=4,
        settings={
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def dataset(request, tmp_path_factory):
    """Return a dataset directory by name: "sf*" (prebuilt), "awkward" (edge cases) or "empty"."""
    if request.param.startswith("sf"):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                f"Set TEST_DATA_DIR to the folder that holds {request.param}", False
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    tables = make_edge_case_tables() if request.param == "awkward" else {}
    return write_dataset(tmp_path_factory.mktemp(request.param), tables)
