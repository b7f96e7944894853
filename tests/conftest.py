import os
from contextlib import chdir

import pytest

from medley.session import LOCAL_JVM_OPTIONS, local_session
from medley.sources.frames import small_frame
from tests.made_up import make_random_tables, write_tables

# The tests run thousands of tiny queries, all too short to benefit from the optimising JIT compiler.
_TEST_JVM_OPTIONS = f"{LOCAL_JVM_OPTIONS} -XX:TieredStopAtLevel=1"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start Spark from another directory so that, as on a cluster, tasks cannot import the package.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = local_session(8, {"spark.driver.extraJavaOptions": _TEST_JVM_OPTIONS})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Path to a sample dataset with enough feedback for training."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **make_random_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Path to a dataset in which only the configuration tables are populated."""
    tables = make_random_tables(seed=1)
    config_tables = (
        "model_registry",
        "blend_products",
        "blend_weights",
        "experiment_arms",
    )
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: tables[name] for name in config_tables},
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Factory that writes the given rows per table to a new directory; other tables are empty."""
    return lambda **table_rows: write_tables(
        tmp_path_factory.mktemp("tables"), **table_rows
    )


@pytest.fixture
def frame(spark):
    return lambda schema, rows: small_frame(spark, rows, schema)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
