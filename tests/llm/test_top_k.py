from collections import Counter
from operator import mul
from random import Random

import numpy as np
from pyspark.sql import functions as F

from tallymark.llm import definitions, queries
from tallymark.llm.block_max import BlockIndex
from tallymark.llm.top_k import quantise, top_k_search
from tests.llm.support import query_duckdb, load_sample_table
from tests.support.comparison import assert_results_equal, rows

SCHEMA = "vec_id long, vector array<long>"
MAX_LONG = 2**63 - 1


def brute_force(vectors: dict[int, list[int]], k: int) -> Counter:
    results = Counter()
    for query_id, query in vectors.items():
        scores = {
            vec_id: max(-MAX_LONG, min(MAX_LONG, sum(map(mul, query, vectors[vec_id]))))
            for vec_id in vectors
        }
        top_ids = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results.update(
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )
    return results


def test_query_matches_sql_definition(spark, realistic):
    expected = query_duckdb(
        definitions.NEAREST_VECTORS_SQL,
        embeddings=load_sample_table(realistic.path, "embeddings"),
    )
    assert_results_equal(queries.nearest_vectors(spark, realistic.path), expected)


def test_sharded_search_is_exact_with_ties_and_edge_cases(spark):
    rng = Random(0)
    vectors = {
        vec_id: rng.choices([-2, 0, 1], k=rng.choice([3, 3, 4]))
        for vec_id in range(-20, 130)
    }
    vectors |= {200: [], MAX_LONG: [1, 1, 1, 5]}
    edge_cases = [
        (None, [9, 9, 9]),
        (300, None),
        (301, [9, None, 9]),
        (5, vectors[5]),
        (6, [-9]),
    ]
    conflicting_columns = dict.fromkeys(["score", "shard"], F.lit(1))
    vectors_df = spark.createDataFrame(
        [*vectors.items(), *edge_cases], SCHEMA
    ).withColumns(conflicting_columns)
    result_df = top_k_search(
        vectors_df, vectors_df, 5, block_size=4, shard_size=40, batch_size=60
    )
    assert rows(result_df) == brute_force(vectors, 5)


def test_scores_are_exact_beyond_double_precision_and_clamped_on_overflow(spark):
    vectors = {
        1: [2**30 + 1, 1],
        2: [2**30 + 1, 2],
        3: [2**30 + 1, 3],
        4: [2**62, 0],
        5: [-(2**62), 0],
    }
    vectors_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    assert rows(top_k_search(vectors_df, vectors_df, 10)) == brute_force(vectors, 10)


def test_prunes_blocks_with_low_upper_bound():
    centroids = np.repeat(np.eye(20, dtype=np.int64) * 100, 32, axis=0)
    vectors = centroids + np.random.default_rng(0).integers(-3, 4, centroids.shape)
    index = BlockIndex(np.arange(len(vectors)), vectors, block_size=16)
    _, scores = index.search(np.array([-1]), vectors[100:101], k=10)

    assert scores[0].tolist() == sorted(vectors @ vectors[100], reverse=True)[:10]
    assert index.blocks_scored == 2


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [[0.5, -0.0001], [float("nan")], [float("-inf")], [None], None]
    input_df = spark.createDataFrame(
        [(value,) for value in embeddings], "e array<float>"
    )
    result_df = input_df.select(quantise(F.col("e"), 1024))
    assert [row[0] for row in result_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
    ]


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = spark.createDataFrame([(1, [1])], SCHEMA)
    empty_df = spark.createDataFrame([], SCHEMA)
    assert (
        top_k_search(vectors_df, empty_df).isEmpty()
        and top_k_search(empty_df, vectors_df).isEmpty()
    )
