import os
from pathlib import Path

import pytest

from lectern.session import build_session
from lectern.sources.crm import CrmExport
from lectern.sources.warehouse import Warehouse
from tests.support import exports


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to catch code that treats naive CRM timestamps as instants.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def built_folders(tmp_path_factory) -> dict[str, str]:
    datasets = {
        "school": exports.make_small_school_tables(),
        "awkward": exports.awkward(),
        "empty": exports.make_dimension_only_tables(),
    }
    return {
        name: exports.write(tmp_path_factory.mktemp(name), tables)
        for name, tables in datasets.items()
    }


@pytest.fixture(scope="session")
def folders(data_root, built_folders) -> dict[str, str]:
    """Map dataset names to CRM export directories."""
    return built_folders | {
        "sample": str(data_root / "sf0.001"),
        "large": str(data_root / "sf0.01"),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, folders) -> str:
    return folders[request.param]


@pytest.fixture
def school(spark, built_folders) -> CrmExport:
    """Return an export with nine users and twelve enrollments, small enough to verify by hand."""
    return CrmExport(spark, built_folders["school"])


@pytest.fixture
def awkward(spark, built_folders) -> CrmExport:
    return CrmExport(spark, built_folders["awkward"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def fixed_plans(spark):
    """Disable AQE and automatic broadcast joins to reproduce the shuffles seen on large tables."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
