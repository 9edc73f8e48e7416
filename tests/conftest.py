import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coursepulse.session import STARTUP_SETTINGS, apply_defaults
from coursepulse.sources.folders import Folder
from tests.building import SiteFixture
from tests.odd_site import populate_edge_case_rows


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose jobs that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return apply_defaults(session)


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample tables at the smallest scale factor suitable for testing estimates and models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    edge_case_site = SiteFixture(spark, tmp_path_factory.mktemp("odd"))
    populate_edge_case_rows(edge_case_site, seed=1)
    return edge_case_site.path


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return SiteFixture(spark, tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def site(spark, tmp_path):
    """Empty raw tables for the test to populate."""
    return SiteFixture(spark, tmp_path / "site")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "work"))
