"""Limit an incremental reconciliation to the rows that new data can affect.

Matching only compares rows that share a reference, directly or through a gateway token. A change
therefore affects only its connected component in the graph of shared references, and reconciling
that component gives its rows the same result as a full run.

A row's link keys (the ``handles`` column) are hashes of its references. A hash collision can only widen a scope.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.operators.joins import sparse_join
from tallymark.operators.staging import stage
from tallymark.parsing.receipt_lines import is_online, parsed_reservation_ref
from tallymark.parsing.references import REFERENCE_COLUMNS

LINK_KEYS = "handles"
MAX_ITERATIONS = 12


def with_line_link_keys(lines_df: DataFrame) -> DataFrame:
    return _with_link_keys(
        lines_df,
        "payment_batch_line_id",
        {name: F.col(name) for name in REFERENCE_COLUMNS},
    )


def with_receipt_link_keys(unresolved_receipts_df: DataFrame) -> DataFrame:
    references = {
        "invoice_ref": F.col("invoice_ref"),
        "reservation_ref": F.when(is_online(), None).otherwise(
            parsed_reservation_ref()
        ),
        "acquirer_reference": F.col("acquirer_reference"),
        "gateway_token": F.when(is_online(), F.col("gateway_token")),
    }
    return _with_link_keys(unresolved_receipts_df, "receipt_line_id", references)


def with_mapping_link_keys(token_mappings_df: DataFrame) -> DataFrame:
    references = {
        "reservation_ref": F.col("merchant_reference"),
        "gateway_token": F.col("gateway_token"),
    }
    return _with_link_keys(token_mappings_df, "gateway_token", references)


@dataclass(frozen=True)
class Scope:
    """The link keys of the connected components to reconcile. If ``handles`` is None, all rows are in scope."""

    handles: DataFrame | None = None

    @classmethod
    def around(
        cls,
        new_rows_df: DataFrame,
        all_rows_df: DataFrame,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "Scope":
        """Find all link keys reachable from the new rows using breadth-first search.

        If the search has not converged after ``max_iterations``, fall back to a full run, which is cheaper than continuing.
        """
        exploded_key = F.explode(LINK_KEYS).alias("handle")
        edges_df = all_rows_df.where(F.size(LINK_KEYS) > 1).select(
            LINK_KEYS, exploded_key
        )
        visited_df = frontier_df = stage(
            new_rows_df.select(exploded_key).distinct(), "frontier"
        )
        for _ in range(max_iterations):
            adjacent_df = sparse_join(edges_df, frontier_df, ["handle"], "left_semi")
            frontier_df = stage(
                adjacent_df.select(exploded_key)
                .distinct()
                .join(visited_df, "handle", "left_anti"),
                "frontier",
            )
            if frontier_df.isEmpty():
                return cls(visited_df)
            visited_df = visited_df.union(frontier_df)
        return cls()

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to in-scope rows and drop their link keys. A row's keys share a component, so checking one is enough."""
        if self.handles is not None:
            in_scope_df = sparse_join(
                df.withColumn("handle", F.col(LINK_KEYS)[0]),
                self.handles,
                ["handle"],
                "left_semi",
            )
            df = stage(in_scope_df.drop("handle"), "rows-in-scope")
        return df.drop(LINK_KEYS)


def _with_link_keys(
    df: DataFrame, id_column: str, references: dict[str, Column]
) -> DataFrame:
    """Add an array of reference hashes, falling back to a hash of ``id_column`` for rows with no matchable reference."""
    hashes = [
        F.when(
            F.isnotnull("market_code") & value.isNotNull(),
            F.xxhash64(F.lit(kind), "market_code", value),
        )
        for kind, value in references.items()
    ]
    fallback = F.when(F.coalesce(*hashes).isNull(), F.xxhash64(id_column))
    return df.withColumn(LINK_KEYS, F.array_compact(F.array(*hashes, fallback)))
