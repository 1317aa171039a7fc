import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from citeplate import schemas
from citeplate.session import build_session, session_settings
from citeplate.sources.tables import table_path
from tests import odd_tables
from tests.builders import write_parquet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("citeplate-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return a directory of realistic tables, large enough to evaluate estimates and models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    odd_tables.write(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name, schema in schemas.TABLE_SCHEMAS.items():
        write_parquet(table_path(data_dir, name), [], schema)
    return data_dir


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast so that every size check fails and operators use their large-input code paths."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-input and the skew-resistant code paths of the operators."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle output and cached blocks after each Parquet write and checkpoint.

    Returns a list that collects the ids of the lost shuffles.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = jvm_context.env().mapOutputTracker()
    block_manager_master = jvm_context.env().blockManager().master()
    first_shuffle_id = jvm_context.newShuffleId()
    lost_shuffle_ids = []

    def simulate_executor_loss():
        for shuffle_id in range(first_shuffle_id, jvm_context.newShuffleId()):
            if tracker.getNumAvailableOutputs(shuffle_id):
                lost_shuffle_ids.append(shuffle_id)
        tracker.removeOutputsOnExecutor(jvm_context.env().executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)

    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            simulate_executor_loss()
            return result

        return wrapper

    monkeypatch.setattr(
        DataFrame, "checkpoint", with_executor_loss(DataFrame.checkpoint)
    )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", with_executor_loss(DataFrameWriter.parquet)
    )
    return lost_shuffle_ids
