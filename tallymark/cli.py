"""Command-line interface: ``python -m tallymark COMMAND ...``.

Each query in the catalogue is a subcommand, and its parameters are CLI arguments. Two additional commands
need no data directory: ``build`` loads CSV exports, and ``workspace`` reads a published snapshot.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallymark.catalogue import discover_queries
from tallymark.controls.validation import DEMO_VOLUMES, Range
from tallymark.jobs import database
from tallymark.jobs.workspace import SERVING_SORT_KEYS, Workspace
from tallymark.operators.staging import stage
from tallymark.period import AS_OF
from tallymark.reports.kpis import ALL_CHANNELS, SCOPES
from tallymark.session import build_session
from tallymark.sources.csv_files import write_csv
from tallymark.sources.rules import STANDARD_RULES, Rules
from tallymark.sources.tables import EXPORT_TABLES

EXIT_CHECKS_FAILED = 1

Commands = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, commands: Commands | None = None) -> int:
    """Run a command and return its exit code: ``EXIT_CHECKS_FAILED`` if a validation check failed, otherwise 0."""
    commands = commands or {
        "build": _build_reconciliation_database,
        "workspace": _read_workspace_view,
        **discover_queries(),
    }
    options = vars(_build_parser(commands).parse_args(argv))
    command, output, file_format, num_rows = (
        options.pop(name) for name in ("command", "output", "format", "rows")
    )
    result = command(build_session(options.pop("master")), **options)

    is_validation = "passed" in result.columns
    if is_validation:
        result = stage(result, "checks").orderBy("passed", "check_name")
    if output is None:
        result.show(num_rows, truncate=60)
    elif file_format == "csv":
        write_csv(result, output)
    else:
        result.write.parquet(output)
    return (
        EXIT_CHECKS_FAILED
        if is_validation and not result.where("NOT passed").isEmpty()
        else 0
    )


def _build_parser(commands: Commands) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    common.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="the format of --output",
    )
    common.add_argument("--rows", type=int, default=20, help="how many rows to show")
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        prog="tallymark", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in commands.items():
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        subparser.set_defaults(command=command)
        _add_command_arguments(subparser, command)
    return parser


def _add_command_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame]
) -> None:
    """Add an argument for each parameter after the session: an option if it has a default, otherwise positional."""
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        kwargs = _ARG_OPTIONS_BY_NAME.get(parameter.name) or {
            "type": _ARG_PARSERS_BY_TYPE.get(parameter.annotation, str)
        }
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            parser.add_argument(
                flag,
                **{
                    "default": default,
                    "help": default and "default: %(default)s",
                    **kwargs,
                },
            )


def _build_reconciliation_database(
    spark: SparkSession,
    payment_batches: str,
    receipts: str,
    gateway_mapping: str,
    location: str,
    rules_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the reconciliation database at the given location from three CSV files or directories.

    Rule tables are read from the data directory ``--rules-dir``. If it is omitted, the standard rules apply.
    """
    rules = Rules.from_folder(spark, rules_dir) if rules_dir else STANDARD_RULES
    export_paths = dict(
        zip(EXPORT_TABLES, (payment_batches, receipts, gateway_mapping))
    )
    return database.build(spark, export_paths, rules, location, as_of)


def _read_workspace_view(
    spark: SparkSession,
    location: str,
    view: str,
    scope: str = ALL_CHANNELS,
    batch: str | None = None,
    receipt: str | None = None,
) -> DataFrame:
    """Read a view from an analyst snapshot or a built database.

    With ``--batch`` or ``--receipt`` the view is overview, breakdown, lines or sentence. Otherwise it
    is headline, batch_overview, receipt_overview, or the name of a dataset.
    """
    workspace = Workspace.from_snapshot(spark, location).scoped(scope)
    if batch or receipt:
        drill_down = workspace.batch(batch) if batch else workspace.receipt(receipt)
        views = {name: lambda df=df: df for name, df in vars(drill_down).items()}
    else:
        views = {
            "headline": workspace.headline,
            "batch_overview": workspace.batch_overview,
            "receipt_overview": workspace.receipt_overview,
            **dict.fromkeys(SERVING_SORT_KEYS, lambda: workspace.dataset(view)),
            **dict.fromkeys(EXPORT_TABLES, lambda: workspace.evidence(view)),
        }
    if view not in views:
        raise SystemExit(f"The view is one of: {', '.join(views)}.")
    return views[view]()


def _parse_proposed_rules(text: str) -> Rules:
    return Rules(**json.loads(text, parse_float=Decimal))


def _parse_volume_ranges(text: str) -> dict[str, Range]:
    ranges = {name: Range(*bounds) for name, bounds in json.loads(text).items()}
    if unknown := ranges.keys() - DEMO_VOLUMES.keys():
        raise argparse.ArgumentTypeError(
            f"unknown volume: {', '.join(sorted(unknown))}"
        )
    return {**DEMO_VOLUMES, **ranges}


_ARG_PARSERS_BY_TYPE = {int: int, Decimal: Decimal, date: date.fromisoformat}
_ARG_OPTIONS_BY_NAME = {
    "scope": {"choices": SCOPES},
    "run_dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the dates to run for, in order",
    },
    "cutoffs": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the last export day of each publication",
    },
    "as_of_dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "default: the month ends of the period",
    },
    "proposal": {
        "type": _parse_proposed_rules,
        "help": 'such as {"date_windows": {"E_COMMERCE": 5}, "cancellation_fees": {}}',
    },
    "volumes": {
        "type": _parse_volume_ranges,
        "help": 'inclusive ranges, such as {"batch_rows": [1000, 5000]}',
    },
}
