import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables
from txnrisk.ml.model import FraudModel
from txnrisk.ml.training import TrainingSet, TreeSettings, train_boosted_trees
from txnrisk.operators.skew import HOT_KEY_ROWS_CONF
from txnrisk.operators.splitting import split_train_test
from txnrisk.session import build_session
from txnrisk.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    session = build_session("txnrisk tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-data code paths on small inputs and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "40")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_sample_dir(samples: str) -> str:
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(samples: str) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples: str) -> str:
    """Return the path to a dataset with enough fraud cases for monthly model evaluation."""
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def sample_split(spark: SparkSession, sample_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_train_test(Warehouse(spark, sample_dir).modelling_frame)


@pytest.fixture(scope="session")
def training(sample_split: tuple[DataFrame, DataFrame]) -> TrainingSet:
    return TrainingSet.of(sample_split[0])


@pytest.fixture(scope="session")
def later_rows(sample_split: tuple[DataFrame, DataFrame]) -> DataFrame:
    return sample_split[1]


@pytest.fixture(scope="session")
def trees(training: TrainingSet) -> FraudModel:
    return train_boosted_trees(training, TreeSettings(n_trees=12))


@pytest.fixture(scope="session")
def trees_path(trees: FraudModel, tmp_path_factory: pytest.TempPathFactory) -> str:
    path = str(tmp_path_factory.mktemp("trees"))
    trees.save(path)
    return path
