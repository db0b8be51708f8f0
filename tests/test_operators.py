from collections import defaultdict
from decimal import Decimal
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymark.functions.money import formatted, rounded_percentage
from tallymark.operators.components import with_connected_component
from tallymark.operators.concurrency import run_concurrently
from tallymark.operators.limits import MAX_ROWS_PER_GROUP
from tallymark.operators.neighbours import join_neighbours
from tallymark.operators.numbering import with_row_number
from tallymark.operators.staging import scratch_scope, stage
from tests.support import brute_force
from tests.support.comparison import rows


def get_input_file_paths(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_with_row_number_equals_window_function_with_nulls_and_ties(spark, configure):
    configure(
        {
            MAX_ROWS_PER_GROUP.setting: 20,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = Random(0)
    groups = [None, None, "large", "large", *"abcdefghijklmnop"]
    values = [(rng.choice(groups), rng.choice([None, *range(9)])) for _ in range(400)]
    df = spark.createDataFrame(values, "g string, v int")
    order_by = [F.desc_nulls_last("v")]
    expected = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("g").orderBy(*order_by))
    )
    assert rows(with_row_number(df, ["g"], order_by, "n")) == rows(expected)


def test_join_neighbours_finds_nearest_amounts_across_buckets_and_signs(spark):
    rng = Random(0)
    amounts = [
        Decimal(cents) / 100
        for cents in (-250_000, -100_000, -1, 0, 1, 99_999, 100_000, 100_001, 10**12)
    ]
    left_rows = [(group, amount) for group in range(12) for amount in amounts]
    right_rows = rng.sample(left_rows, 30)
    expected = set()
    for group, amount in left_rows:
        candidates = [
            right_amount
            for right_group, right_amount in right_rows
            if right_group == group
        ]
        below, above = sorted(x for x in candidates if x < amount), sorted(
            x for x in candidates if x > amount
        )
        expected |= {(group, amount, nearest) for nearest in below[-1:] + above[:1]}

    left_df = spark.createDataFrame(left_rows, "g int, wanted decimal(18,2)")
    right_df = spark.createDataFrame(right_rows, "g int, got decimal(18,2)")
    joined_df = join_neighbours(left_df, right_df, ["g"], "wanted", "got")
    assert rows(joined_df, "g", "wanted", "got") == dict.fromkeys(expected, 1)


@pytest.mark.parametrize("max_edges", [40, 100_000], ids=["contracted", "in one task"])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, configure, max_edges
):
    configure({MAX_ROWS_PER_GROUP.setting: max_edges})
    rng = Random(0)
    edges = [(n, n + 1) for n in range(600)] + [(700, n) for n in range(700, 900)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    components_df = with_connected_component(
        spark.range(1500),
        "id",
        spark.createDataFrame(edges, "source long, target long"),
    )

    nodes_by_component = defaultdict(set)
    for node, component in components_df.select("id", "component").collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == sorted(
        brute_force.find_components(range(1500), edges), key=min
    )


def test_staging_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_files = get_input_file_paths(stage(spark.range(3), "kept"))
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, [lambda: get_input_file_paths(stage(spark.range(3), "released"))]
        )
        assert all(file.exists() for file in scoped_files)

    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        file.exists() and file.is_relative_to(urlparse(checkpoint_dir).path)
        for file in unscoped_files
    )
    assert not any(file.exists() for file in scoped_files)


def test_rounds_percentages_and_formats_amounts(spark):
    formatted_df = spark.range(1).select(
        rounded_percentage(F.lit(201), F.lit(20_000)),
        rounded_percentage(F.lit(2), F.lit(3)),
        formatted(F.lit(Decimal("-1234567890123456.78"))),
        formatted(F.lit(None)),
    )
    assert tuple(formatted_df.first()) == (
        1.01,
        66.67,
        "-1,234,567,890,123,456.78",
        "0.00",
    )
