import pytest

from tallymark import cli
from tallymark.catalogue import discover_queries
from tallymark.controls import validation
from tallymark.plans.layers import Layers
from tallymark.session import DEFAULT_SETTINGS, build_session
from tallymark.sources.schemas import (
    GATEWAY_MAPPING_ENTRY,
    PAYMENT_BATCH_LINE,
    RECEIPT_LINE,
)
from tests.support.comparison import assert_results_equal, rows
from tests.support.tables import (
    ONLINE,
    Tables,
    entry,
    make_invoice_ref,
    line,
    receipt,
    make_token,
)

pytestmark = pytest.mark.usefixtures("spark", "shared_matching")


def test_every_query_is_a_documented_command(capsys):
    for name in discover_queries():
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_explicit_settings_override_defaults(spark, configure):
    overridden_key = "spark.sql.autoBroadcastJoinThreshold"
    default_key = "spark.sql.icu.caseMappings.enabled"
    configure({overridden_key: "1k"})
    assert build_session().conf.get(overridden_key) == "1k"
    assert spark.conf.get(default_key) == DEFAULT_SETTINGS[default_key]


def test_query_with_options_writes_output(spark, tangled, tmp_path):
    options = [
        "--materiality",
        "999999",
        "--review-days",
        "9999",
        "--as-of",
        "2026-06-30",
    ]
    assert (
        cli.main(
            [
                "material_or_aged_open_items",
                tangled.path,
                *options,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    expected = (
        tangled.table("material_or_aged_open_items")
        .filter("is_refund")
        .select("payment_batch_line_id")
    )
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "out")).select("payment_batch_line_id"),
        expected,
    )


def test_validation_sets_the_exit_status(tmp_path):
    batches = ["split", "split", "rejected", "open"]
    receipts = [
        receipt("R0", make_invoice_ref(0), ref="S0"),
        receipt("R1", make_invoice_ref(1), ref="S1", channel=ONLINE),
        receipt("R2", make_invoice_ref(2), ref="S2", status="Rejected"),
        receipt("R3", "", -5, ref="S3", transaction_type="Chargeback"),
    ]
    lines = [
        line(f"L{number}", make_invoice_ref(number), batch=batch)
        for number, batch in enumerate(batches)
    ]
    data_dir = Tables(lines, receipts, [entry(make_token(1), 1)]).write(tmp_path)
    volumes = '{"batch_count": [3, 3], "receipt_count": [1, 4], "batch_rows": [4, 9], "receipt_rows": [4, 4]}'

    assert cli.main(["validate_reporting_layer", data_dir]) == 0
    assert cli.main(["validate_source_coverage", data_dir, "--volumes", volumes]) == 0
    assert cli.main(["validate_source_coverage", data_dir]) == cli.EXIT_CHECKS_FAILED


def test_validation_checks_actual_report_schema(spark, tangled, reconcile):
    layers = Layers(reconcile(spark, tangled.path))
    reports = {name: layers[name] for name in validation.NON_EMPTY_REPORTS}
    name = "reconciliation_by_payment_batch"
    reports[name] = reports[name].withColumnRenamed("linked_receipts", "review_reason")
    assert ("batch_columns", 2, False) in rows(validation.check_reports(reports))


def test_build_from_csv_extracts_and_drill_down(tmp_path, capsys):
    extracts = {
        "lines.csv": (
            PAYMENT_BATCH_LINE,
            "L1,B1,2026-04-26,GB,E_COMMERCE,A Customer,K1,RES 0000000001,1160.75",
        ),
        "receipts.csv": (
            RECEIPT_LINE,
            "R1,S1,2026-04-28,10:07:00,GB,E_COMMERCE,,,Accepted,,,TOKEN0001,,1160.75,,",
        ),
        "mapping.csv": (GATEWAY_MAPPING_ENTRY, "TOKEN0001,0000000001,,,GB,"),
    }
    for name, (schema, record) in extracts.items():
        (tmp_path / name).write_text(f"{','.join(schema.names)}\n{record}\n")

    assert (
        cli.main(
            [
                "build",
                *(str(tmp_path / name) for name in extracts),
                str(tmp_path / "db"),
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "workspace",
                str(tmp_path / "db"),
                "sentence",
                "--batch",
                "B1",
                "--scope",
                "E-commerce",
            ]
        )
        == 0
    )
    assert "B1 total 1,160.75 is split across S1 1,160.75." in capsys.readouterr().out
