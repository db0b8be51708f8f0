"""Test that queries expressible in SQL return the same results as their SQL definitions."""

import pytest

from tallymark import definitions
from tallymark.catalogue import discover_queries
from tallymark.period import AS_OF, MONTH_ENDS
from tallymark.plans.reports import Reports
from tallymark.sources.tables import EXPORT_TABLES
from tests.support.comparison import assert_results_equal

# Stateful jobs and streams have their own comparison tests, which also check the data they persist.
QUERIES_WITH_SQL_DEFINITIONS = {
    name: query
    for name, query in discover_queries().items()
    if name in definitions.list_statement_names()
    and query.__module__.split(".")[1] not in ("jobs", "streaming")
}


def test_line_outcomes_and_unlinked_receipts_match_sql_definitions(
    spark, sample, reconcile
):
    reconciliation = reconcile(spark, sample.path)
    results = {
        "line_outcomes": reconciliation.cascade.line_outcomes,
        "unlinked_receipt_lines": Reports(reconciliation).unlinked_receipts,
    }
    for name, actual in results.items():
        common_columns = [
            column for column in actual.columns if column in sample.table(name).columns
        ]
        assert_results_equal(
            actual.select(*common_columns), sample.table(name).select(*common_columns)
        )


def test_month_end_history_matches_point_in_time_reconciliation(spark, realistic):
    month_end_queries = []
    for as_of in MONTH_ENDS:
        snapshot_ctes = ", ".join(
            f"{table} AS (FROM main.{table} WHERE export_date <= '{as_of}')"
            for table in EXPORT_TABLES
        )
        enriched_sql = definitions.definition("bi_payment_batch_enriched").replace(
            str(AS_OF), str(as_of)
        )
        month_end_queries.append(f"""(WITH {snapshot_ctes}
            SELECT DATE '{as_of}' AS as_of_date, market_code, aging_bucket, count() AS open_line_count,
                ifnull(sum(line_total), 0) AS open_amount
            FROM ({enriched_sql}) WHERE match_rule IS NULL GROUP BY ALL)""")
    history = discover_queries()["open_balance_history"](spark, realistic.path)
    assert_results_equal(
        history, realistic.db.sql(" UNION ALL ".join(month_end_queries))
    )


def test_sql_definition_is_self_contained(tangled):
    actual = tangled.db.sql(definitions.definition("bi_channel_health"))
    assert sorted(actual.fetchall(), key=str) == sorted(
        tangled.table("bi_channel_health").fetchall(), key=str
    )
