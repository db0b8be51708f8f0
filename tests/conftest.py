import os
from functools import cache
from pathlib import Path

import pytest

from tallymark.plans.reconciliation import Reconciliation
from tallymark.session import build_session
from tests.support.comparison import SampleDataset
from tests.support.tangled import generate_random_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Disable automatic broadcast joins so small test tables use the same join plans as large ones.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tangled(tmp_path_factory) -> SampleDataset:
    """Generate a small dataset in which nearly every record has competing matches or is an edge case."""
    return SampleDataset(
        generate_random_tables(seed=1).write(tmp_path_factory.mktemp("tangled"))
    )


@pytest.fixture(scope="session")
def realistic() -> SampleDataset:
    """Return the provided sf0.01 dataset, which has about 15,000 lines."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return SampleDataset(str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")))


@pytest.fixture(scope="session", params=["tangled", "realistic"])
def sample(request) -> SampleDataset:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def reconcile():
    """Return a cached ``Reconciliation.from_folder`` that runs only once per folder."""
    return cache(Reconciliation.from_folder)


@pytest.fixture
def shared_matching(reconcile, monkeypatch):
    """Patch ``Reconciliation.from_folder`` so tests on the same folder reuse cached matching results."""
    monkeypatch.setattr(Reconciliation, "from_folder", reconcile)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
