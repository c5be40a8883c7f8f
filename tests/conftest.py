import os
from pathlib import Path

import pytest
from hypothesis import settings

from guestlex import Tables, build_session
from guestlex.methods import ALL_METHODS
from guestlex.operators import layout
from guestlex.session import default_setting
from tests import samples

settings.register_profile("repeatable", derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A large UTC offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def stored_folder():
    """Dataset with a few thousand generated reviews and full-size word lists."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return samples.write_dataset(
        tmp_path_factory.mktemp("awkward"), samples.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Dataset with word lists but no reviews, files or messages."""
    return samples.write_dataset(tmp_path_factory.mktemp("empty"), samples.WORD_LISTS)


@pytest.fixture(params=["stored_folder", "awkward_folder", "empty_folder"])
def folder(request):
    """Parametrize a test over the generated, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def plain_tables(spark, tmp_path_factory):
    return Tables(
        spark,
        samples.write_dataset(tmp_path_factory.mktemp("plain"), samples.BASIC_TABLES),
    )


@pytest.fixture(scope="session")
def ten_reviews(plain_tables):
    return plain_tables.reviews()


@pytest.fixture(scope="session")
def word_lists(plain_tables):
    return plain_tables.word_lists(*ALL_METHODS)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and partition coalescing so that joins are planned as for large inputs."""
    monkeypatch.setattr(layout, "TRUSTED_FILE_BYTES", -1)
    monkeypatch.setattr(layout, "MAX_BROADCAST_BYTES", -1)
    with (
        default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield
