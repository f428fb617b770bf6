from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from cardmart.session import build_session
from cardmart.sources.warehouse import Warehouse
from tests import awkward
from tests.support import DST_TIMEZONE_CONF, large_data_paths, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler: its overhead isn't worth it for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session", autouse=True)
def no_real_database():
    with pytest.MonkeyPatch.context() as patch:
        for name in ("DB_URL", "DB_HOST"):
            patch.delenv(name, raising=False)
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield


@pytest.fixture
def daylight_saving(spark):
    with session_settings(spark, DST_TIMEZONE_CONF):
        yield


@pytest.fixture
def stop_at():
    """Return a context manager that fails a table's write, leaving its data files without a _SUCCESS marker."""

    @contextmanager
    def inject_write_failure(target_table):
        original_write = Warehouse._write

        def failing_write(warehouse, table, *args):
            glob_table_dir = Path(warehouse.root, table.name).glob
            existing_markers = set(glob_table_dir("*/_SUCCESS"))
            original_write(warehouse, table, *args)
            if table == target_table:
                for marker in set(glob_table_dir("*/_SUCCESS")) - existing_markers:
                    marker.unlink()
                raise RuntimeError("stopped for the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Warehouse, "_write", failing_write)
            yield

    return inject_write_failure
