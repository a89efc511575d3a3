import os

import pytest

from tallyhall import schemas
from tallyhall.core.session import LOCAL_DISK_SETTINGS, build_session
from tallyhall.sources.logs import FolderLog
from tallyhall.streaming.runtime import Run
from tests import builders
from tests.odd_dataset import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark():
    settings = {
        **LOCAL_DISK_SETTINGS,
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # On small inputs, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use UTC+05:45 to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tallyhall-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dataset():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dataset():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dataset():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory):
    return builders.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def candidates(spark):
    return builders.make_df(spark, schemas.CANDIDATE, builders.CANDIDATES)


@pytest.fixture(scope="session")
def communes(spark):
    return builders.make_df(spark, schemas.COMMUNE, builders.COMMUNES)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def run(folder):
    return Run(f"{folder}/progress")


@pytest.fixture
def log(spark, folder):
    """Return a factory that opens a named message log in the test's temporary folder."""
    return lambda name: FolderLog(spark, f"{folder}/{name}")


@pytest.fixture
def explain(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config until the test ends. A None value restores Spark's default."""
    original_conf = {}

    def set_conf(key, value):
        return spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        set_conf(key, value)

    yield override_conf
    for key, value in original_conf.items():
        set_conf(key, value)
