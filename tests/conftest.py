from __future__ import annotations

import os
from pathlib import Path

import pytest

from paysift.session import build_session, session_settings
from tests import awkward_data
from tests.helpers import LARGE_SCALE_SETTINGS, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The JVM's optimizing JIT compiler costs more than it saves on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to catch calculations that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(supplied_data) -> str:
    return str(supplied_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(supplied_data) -> str:
    return str(supplied_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward_data.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_scale_plans(spark):
    """Force large-scale query plans (skewed group splitting and salted joins) on small tables."""
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small-scale plans", "large-scale plans"])
def either_plan(request):
    """Run the test once with small-scale query plans and once with large-scale ones."""
    if request.param == "large-scale plans":
        request.getfixturevalue("large_scale_plans")


@pytest.fixture
def executors_keep_dying(spark, monkeypatch):
    """Simulate executor loss by discarding all shuffle outputs and cached blocks after every checkpoint."""
    dataframe_cls = type(spark.range(0))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
