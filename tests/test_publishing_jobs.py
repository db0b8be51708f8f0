"""Test the reports and persisted output of build, export and load jobs."""

import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallymark.jobs import queries
from tallymark.jobs.workspace import Workspace
from tallymark.sources.versions import VersionedFolder
from tests.support.comparison import assert_results_equal, rows

pytestmark = pytest.mark.usefixtures("shared_matching")


def run_and_verify_job(spark, sample, job_name, *args):
    """Run a job and check its report against the SQL definition."""
    assert_results_equal(
        getattr(queries, job_name)(spark, sample.path, *map(str, args)),
        sample.table(job_name),
    )


def read_exported_records(spark, location, export_name) -> list[dict]:
    """Read all records of a CSV export, with part files sorted by name."""
    records = []
    for part_file in sorted(
        Path(
            urlparse(VersionedFolder(spark, str(location)).current()).path, export_name
        ).glob("*.csv")
    ):
        with part_file.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


@pytest.fixture(scope="module")
def workspace(spark, tangled, reconcile, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("workspace"))
    Workspace.publish_snapshot(reconcile(spark, tangled.path), location)
    return Workspace.from_snapshot(spark, location)


def test_scoped_workspace_filters_by_channel_and_sorts_by_date(workspace):
    online_workspace = workspace.scoped("E-commerce")
    assert set(rows(online_workspace.batch_overview(), "channel")) == {("E-commerce",)}
    assert set(
        rows(
            online_workspace.evidence("raw_gateway_reference_mapping"), "source_channel"
        )
    ) == {("E-commerce",)}
    assert (
        workspace.scoped("Card Present")
        .dataset("raw_gateway_reference_mapping")
        .isEmpty()
    )
    dates = [
        row.transaction_date for row in online_workspace.receipt_overview().collect()
    ]
    assert dates == sorted(dates, key=lambda value: (value is None, value))
    with pytest.raises(ValueError, match="scope"):
        workspace.scoped("By post")
