"""Session-scoped fixtures for Spark and the shared test tables."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from panelfolio import Panels, local_session
from panelfolio.queries import inputs
from panelfolio.study import TRAINING_CUTOFF
from tests.awkward_tables import write_edge_case_tables
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = local_session(8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def training_panels(spark: SparkSession) -> Panels:
    return inputs.panels(spark, sample_dir("sf0.01"), TRAINING_CUTOFF)
