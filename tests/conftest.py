from __future__ import annotations

import pytest

from areascore.operators import joins, tiles
from areascore.session import build_session
from areascore.sources.storage import scratch_scope
from tests import odd_country


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Tests run many tiny queries, for which the C2 JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("areascore-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_country.write(tmp_path_factory.mktemp("odd-country"))


@pytest.fixture
def large_layers(monkeypatch):
    """Disable broadcasting of layers and lookup tables, and lower the hot-key threshold."""
    monkeypatch.setattr(tiles, "BROADCAST_BOXES", -1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "SMALLEST_SLICE", 5)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test data stays in multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
