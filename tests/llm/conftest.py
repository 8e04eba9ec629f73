"""Fixtures for the corpus tests."""

import random

import pytest

from tests.support import settings


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(scope="package")
def spark(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark
