"""Load the provider's follow-up receipt files, which may contain malformed lines.

A permissive CSV reader would silently repair bad quoting and could not report the error. Instead, each
line is validated against a strict grammar, and invalid lines are quarantined with a failure reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.jobs.publishing import write_each
from tallymark.operators.rows import union_all
from tallymark.sources.schemas import RECEIPT_LINE
from tallymark.sources.versions import VersionedFolder

LOADED = "LOADED"
LINE_COLUMNS = ("record_id", "file_name", "line_number", "load_status")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+),'
_RECORD_PATTERN = f"(?:{_FIELD_PATTERN}){{{len(RECEIPT_LINE)}}}"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_AMOUNT_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"


def validate_lines(file_lines: DataFrame) -> DataFrame:
    """Drop header lines, add ``load_status``, and populate the typed receipt columns for valid lines."""
    terminated_line = F.concat("line_text", F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN)), _unquote
    )
    parsed_df = file_lines.where(F.col("line_number") != 1).withColumn(
        "fields", F.when(_matches_pattern(terminated_line, _RECORD_PATTERN), fields)
    )
    raw_fields = {
        name: F.get("fields", position)
        for position, name in enumerate(RECEIPT_LINE.names)
    }

    raw_date = raw_fields["transaction_date"]
    status = (
        F.when(F.isnull("fields"), "MALFORMED")
        .when(raw_fields["receipt_line_id"].isNull(), "MISSING_ID")
        .when(
            raw_date.isNotNull()
            & (
                ~_matches_pattern(raw_date, _DATE_PATTERN)
                | raw_date.try_cast("date").isNull()
            ),
            "BAD_DATE",
        )
        .when(
            ~_matches_pattern(raw_fields["transaction_time"], _TIME_PATTERN), "BAD_TIME"
        )
        .when(
            ~_matches_pattern(raw_fields["gross_amount"], _AMOUNT_PATTERN)
            | ~_matches_pattern(raw_fields["net_amount"], _AMOUNT_PATTERN),
            "BAD_AMOUNT",
        )
        .otherwise(LOADED)
    )
    typed_columns = {
        column.name: F.when(
            is_loaded(), raw_fields[column.name].try_cast(column.dataType)
        )
        for column in RECEIPT_LINE
    }
    return (
        parsed_df.withColumn("load_status", status)
        .withColumns(typed_columns)
        .drop("fields")
    )


def is_loaded() -> Column:
    return F.col("load_status") == LOADED


def load(file_lines: DataFrame, location: str) -> DataFrame:
    """Publish the ``receipts`` and ``quarantine`` tables, and return every stored line with its load status."""
    validated_df = validate_lines(file_lines)
    tables = {
        "receipts": validated_df.where(is_loaded()).select(
            *LINE_COLUMNS, "landed_at", *RECEIPT_LINE.names
        ),
        "quarantine": validated_df.where(~is_loaded()).select(
            *LINE_COLUMNS, "landed_at", "line_text"
        ),
    }
    with VersionedFolder(file_lines.sparkSession, location).publish() as folder:
        stored_tables = write_each(file_lines.sparkSession, tables, folder)
    return union_all(stored_tables.values()).select(*LINE_COLUMNS, *RECEIPT_LINE.names)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
