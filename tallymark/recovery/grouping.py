"""Group records into connected components based on matches or shared references."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.money import sum_or_zero
from tallymark.matching.links import LINE_ID, RECEIPT_ID
from tallymark.matching.outcomes import has_status
from tallymark.operators.components import with_connected_component
from tallymark.operators.joins import splittable_join
from tallymark.operators.rows import union_all
from tallymark.operators.staging import stage
from tallymark.parsing.gateway import TOKEN_KEY
from tallymark.parsing.receipt_lines import is_online
from tallymark.vocabulary import Status


def settlement_groups(
    settlement_links: DataFrame, line_outcomes: DataFrame
) -> DataFrame:
    """Assign each batch to a group of batches and receipts that are connected by matches and signed off together."""
    batch_node = F.concat(F.lit("B"), "payment_batch_id")
    receipt_node = F.concat(F.lit("R"), "receipt_ref")
    edges = settlement_links.select(
        batch_node.alias("source"), receipt_node.alias("target")
    ).dropna()
    batches = line_outcomes.where(F.isnotnull("payment_batch_id")).groupBy(
        "payment_batch_id"
    )
    batches = batches.agg(
        F.sum("line_total").alias("amount"),
        F.every(has_status(Status.MATCH)).alias("is_ready"),
    )
    nodes = union_all(
        [
            batches.withColumn("node", batch_node),
            edges.select(F.col("target").alias("node")).distinct(),
        ]
    )
    members = stage(
        with_connected_component(nodes, "node", edges), "settlement-members"
    )

    groups = members.groupBy("component").agg(
        F.min("payment_batch_id").alias("group_id"),
        F.count("payment_batch_id").alias("group_batches"),
        F.count_if(F.isnull("payment_batch_id")).alias("group_receipts"),
        sum_or_zero("amount").alias("group_amount"),
        F.every("is_ready").alias("group_ready"),
    )
    batch_members = members.select("payment_batch_id", "component").dropna()
    return splittable_join(batch_members, groups, ["component"]).drop("component")


def assign_cases(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Assign batch lines and receipt lines connected by shared references to the same case.

    References are the graph's nodes, and each record adds edges between its own references. Records
    with identical references therefore share the same edges, however many there are.
    """
    records = union_all(
        [
            lines.withColumns(
                {"record_type": F.lit("LINE"), "record_id": F.col(LINE_ID)}
            ),
            receipts.withColumns(
                {"record_type": F.lit("RECEIPT"), "record_id": F.col(RECEIPT_ID)}
            ),
        ]
    )
    record_key = F.concat_ws(":", "record_type", "record_id")
    reservation = _node_id("reservation_ref")
    invoice = _node_id("invoice_ref")
    acquirer = _node_id("acquirer_reference")
    primary_node = F.coalesce(reservation, invoice, acquirer, record_key)
    reference_edges = records.select(
        primary_node.alias("source"),
        F.explode(F.array(invoice, acquirer)).alias("target"),
    )

    record_nodes = records.select(
        "record_type", "record_id", primary_node.alias("node")
    )
    members = with_connected_component(
        record_nodes,
        "node",
        reference_edges.dropna().unionByName(_build_conflict_edges(receipts)),
    )
    members = stage(members.drop("node").distinct(), "case-members")
    cases = members.groupBy("component").agg(
        F.min(record_key).alias("case_id"),
        F.count_if(F.col("record_type") == "LINE").alias("case_lines"),
        F.count_if(F.col("record_type") == "RECEIPT").alias("case_receipt_lines"),
    )
    return splittable_join(members, cases, ["component"]).drop("component")


def _build_conflict_edges(receipts: DataFrame) -> DataFrame:
    """For tokens that map to multiple reservations, build an edge from each reservation to the smallest one."""
    token_reservations = (
        receipts.where(is_online())
        .select(*TOKEN_KEY, _node_id("reservation_ref").alias("source"))
        .dropna()
    )
    bounds = token_reservations.groupBy(*TOKEN_KEY).agg(
        F.min("source").alias("target"), F.max("source").alias("largest")
    )
    return splittable_join(
        token_reservations, bounds.where("target != largest"), TOKEN_KEY
    ).select("source", "target")


def _node_id(reference_col: str) -> Column:
    """Build a node ID that uniquely identifies a reference type, value and market."""
    return F.concat(
        F.lit(reference_col[0]), reference_col, F.lit("|"), F.hex("market_code")
    )
