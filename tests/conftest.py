"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from data_folder import data_root


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("glowcart-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    # Tests run on one machine, so a local folder stands in for the cluster's shared checkpoint folder.
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="glowcart-ckpt-"))
    session = builder.getOrCreate()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir():
    return f"{data_root()}/sf0.01"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="glowcart-test-")
