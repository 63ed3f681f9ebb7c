import os
from pathlib import Path

import pytest

from papertrends import workspace
from papertrends.operators import skew
from papertrends.operators.skew import SaltedJoin
from papertrends.operators.stop_words import StopWords
from papertrends.session import build_session
from papertrends.sources.tables import InputTables
from papertrends.workspace import Staging
from tests import awkward
from tests.stores import make_store_from_inputs
from tests.support import make_df, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="folder of tables under TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def shared_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_folder, tmp_path_factory):
    session_dir = tmp_path_factory.mktemp("session")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(shared_folder),
            "spark.sql.warehouse.dir": str(session_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Thousands of tiny jobs run faster with small memory pages and only the C1 JIT compiler.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.buffer.pageSize": "1m",
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def staging(spark):
    with Staging(spark) as staging_area:
        yield staging_area


@pytest.fixture
def pinned_rows(monkeypatch):
    """Record the row count of each intermediate table materialized after fixture setup."""
    row_counts, original_pin = [], Staging.pin

    def spy_pin(*args):
        materialized_df = original_pin(*args)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Staging, "pin", spy_pin)
    return row_counts


@pytest.fixture
def hot_key_searches(monkeypatch):
    """Record the join keys of each salted join that runs hot key detection after fixture setup."""
    recorded_keys = []
    original_init = SaltedJoin.__init__

    def spy_init(join, rows, keys, spread_by, count=None):
        if count is None or count > skew.MIN_ROWS_PER_SALT:
            recorded_keys.append(list(keys))
        original_init(join, rows, keys, spread_by, count)

    monkeypatch.setattr(SaltedJoin, "__init__", spy_init)
    return recorded_keys


@pytest.fixture(scope="session")
def stop_words(spark):
    return StopWords(make_df(spark, awkward.STOP_WORDS, "lang string, word string"))


@pytest.fixture(scope="session")
def sample_dir(request):
    """Directory of generated tables with a few thousand rows."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("sample", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Directory of small tables with many nulls, key collisions, ties and edge-case strings."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def inputs(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


@pytest.fixture
def store(inputs, tmp_path):
    """Store seeded from the edge-case tables."""
    return make_store_from_inputs(inputs, tmp_path)


@pytest.fixture
def start_new_run(monkeypatch):
    """Return a callable that simulates a new process by resetting the set of created directories."""
    return lambda: monkeypatch.setattr(workspace, "_made_in_this_run", set())
