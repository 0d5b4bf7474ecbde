import os

import pyarrow.parquet as pq
import pytest

from pillarcard.runtime import (
    BROADCAST_THRESHOLD_KEY,
    TASK_ROWS_KEY,
    build_session,
    override_session_conf,
)
from tests import plain_readers
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose unintended time zone dependencies.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder with sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def small_folder(data_folder):
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(data_folder):
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def scaled_out(spark):
    """Force the large-data code paths by disabling broadcast joins and treating every group as skewed."""
    conf = {
        BROADCAST_THRESHOLD_KEY: "-1",
        TASK_ROWS_KEY: "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_session_conf(spark, conf):
        yield


@pytest.fixture(params=["small", "scaled_out"])
def at_both_scales(request):
    if request.param == "scaled_out":
        request.getfixturevalue("scaled_out")


@pytest.fixture
def output(tmp_path):
    """Return an output path containing characters that are special in paths, URIs and globs."""
    return str(tmp_path / "saída 100% [a+b]")


@pytest.fixture(scope="session")
def delivered_books(medium_folder):
    files = pq.read_table(f"{medium_folder}/workbooks.parquet").to_pylist()
    return {
        file["source_path"]: plain_readers.read_workbook(file["body"]) for file in files
    }


@pytest.fixture(scope="session")
def first_sheets(delivered_books):
    return {
        path: next(iter(workbook.values()))
        for path, workbook in delivered_books.items()
        if workbook
    }


@pytest.fixture(scope="session")
def csv_sheets(medium_folder):
    files = pq.read_table(f"{medium_folder}/csv_exports.parquet").to_pylist()
    return {file["source_path"]: plain_readers.read_csv(file["body"]) for file in files}
