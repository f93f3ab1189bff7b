from __future__ import annotations

import os
from pathlib import Path

import pytest

from leadvalue import Settings, build_session
from leadvalue.plans.features.table import feature_table
from tests.rough_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a time zone with daylight saving time to verify that results do not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(Path(small_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def saved_features(spark, small_dir, tmp_path_factory) -> Settings:
    """Return settings that make jobs on ``small_dir`` reuse a precomputed feature table."""
    settings = Settings(output_dir=str(tmp_path_factory.mktemp("output")))
    feature_table(spark, small_dir, settings)
    return settings.replace(rebuild_features=False)


@pytest.fixture(scope="session")
def quick_models(saved_features) -> Settings:
    return saved_features.replace(model_params={"trees": 2, "depth": 3})


@pytest.fixture
def settings(tmp_path) -> Settings:
    return Settings(output_dir=str(tmp_path / "output"))
