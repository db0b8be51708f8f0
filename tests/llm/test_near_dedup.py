from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest

from tallymark.llm import definitions, queries
from tallymark.llm.near_dedup import find_near_duplicate_groups, deduplicate_minhash
from tallymark.llm.signatures import MinHash
from tallymark.llm.stars import find_connected_components
from tests.llm.support import (
    make_documents_df,
    query_duckdb,
    generate_edge_case_corpus,
    generate_text,
    load_sample_table,
)
from tests.support.comparison import assert_results_equal, rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def find_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force(documents, shingle_size: int) -> Counter:
    tokenized = [(text or "").encode().lower().split() for _, text in documents]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    pairs = combinations((i for i, shingles in enumerate(shingle_sets) if shingles), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = find_components(range(len(shingle_sets)), edges)
    results = Counter()
    for i, (doc_id, _) in enumerate(documents):
        component_id = min(
            {documents[member][0] for member in components[i]} - {None}, default=None
        )
        results[doc_id, len(shingle_sets[i]), component_id, doc_id == component_id] += 1
    return results


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_sql_definition(spark, realistic):
    expected = query_duckdb(
        definitions.NEAR_DUPLICATES_SQL,
        documents=load_sample_table(realistic.path, "documents"),
    )
    assert_results_equal(queries.near_duplicates(spark, realistic.path), expected)


@pytest.mark.parametrize("size", [2, 5])
def test_edge_case_groups_match_brute_force(spark, size):
    docs_df = make_documents_df(
        spark, generate_edge_case_corpus(), "node", "buckets", "component_id"
    )
    assert rows(
        find_near_duplicate_groups(docs_df, MinHash(size)), *RESULT_COLUMNS
    ) == brute_force(generate_edge_case_corpus(), size)


def test_tiling_preserves_edges_near_similarity_threshold(spark):
    rng = Random(1)
    base_text = generate_text(rng, 200)
    variants = [
        apply_random_edits(rng, base_text, rng.randint(5, 9)) for _ in range(120)
    ]
    texts = variants + [
        apply_random_edits(rng, variant, 10) for variant in variants[:60]
    ]
    documents = list(enumerate(rng.sample(texts, len(texts))))
    expected = brute_force(documents, 2)

    assert 20 < len({component for _, _, component, _ in expected}) < 120
    assert (
        rows(
            find_near_duplicate_groups(
                make_documents_df(spark, documents), MinHash(2), tile_weight=25_000
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_compares_long_texts_in_full_and_preserves_columns(spark):
    rng = Random(2)
    prefix = generate_text(rng, 150_000)
    suffix = generate_text(rng, 150_000)
    documents = [
        (1, f"{prefix} {suffix}"),
        (2, f"{prefix} changed {suffix}"),
        (3, f"{prefix} {generate_text(rng, 150_000)}"),
    ]
    deduplicated_df = deduplicate_minhash(
        make_documents_df(spark, documents, "text_hash", "kept")
    )
    assert rows(deduplicated_df, "doc_id", "text_hash", "kept") == {
        (1, "own", "own"): 1,
        (3, "own", "own"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_signatures_approximate_jaccard_similarity():
    texts = pa.array(
        [" ".join(map(str, range(900))), " ".join(map(str, range(300, 1200)))]
    )
    minhash = MinHash(shingle_words=1)
    left, right = minhash.signatures(*minhash.shingles(texts))
    assert (left == right).mean() == pytest.approx(0.5, abs=0.1)


def test_connected_components_handle_long_chain_and_hub(spark):
    chain = Random(3).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
        (901, 900),
        (900, 901),
    ]
    components = find_components({node for edge in edges for node in edge}, edges)
    expected = {
        (node, min(members)): 1
        for node, members in components.items()
        if node != min(members)
    }
    assert (
        rows(
            find_connected_components(
                spark.createDataFrame(edges, "left long, right long")
            )
        )
        == expected
    )
