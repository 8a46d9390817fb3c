import os
import tempfile

import duckdb
import pandas as pd
import pytest

from ridepulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="ridepulse-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="ridepulse-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ridepulse-case-")


def duck_over_folder(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ["rides", "driver_updates", "drivers", "rate_card", "hour_rules", "ride_messages",
                 "driver_messages"]:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def duck_over_frames(**frames: pd.DataFrame) -> duckdb.DuckDBPyConnection:
    from tests.builders import arrow_table

    con = duckdb.connect()
    for name, frame in frames.items():
        con.register(f"{name}_frame", arrow_table(frame))
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_frame")
    return con
