"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.session import build_session
from tallyhouse.sources import scratch
from tallyhouse.sources.schemas import SCHEMAS
from tests.builders import write_input_folder
from tests.rough_data import generate_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one whose DST transitions skipped midnight.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.log.level": "OFF",
    }
    return build_session("tallyhouse tests", settings)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def scratch_rows(spark, monkeypatch):
    """Return a function that counts the rows a job writes to scratch tables, including tables it later deletes."""

    def count_rows_written(job):
        original_write, row_counts = scratch._write, []

        def write_and_count(df, path):
            result = original_write(df, path)
            row_counts.extend(
                pq.read_metadata(file).num_rows for file in Path(path).glob("*.parquet")
            )
            return result

        with monkeypatch.context() as patch:
            patch.setattr(scratch, "_write", write_and_count)
            job()
        return sum(row_counts)

    return count_rows_written


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_folder(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough():
    return generate_dirty_tables(seed=1)


@pytest.fixture(scope="session")
def rough_folder(tmp_path_factory, rough):
    return write_input_folder(tmp_path_factory.mktemp("rough"), **rough)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_input_folder(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )
