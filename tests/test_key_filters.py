import pytest

from tallymark.operators.key_filters import KeyFilter, drop_sparse_duplicates
from tallymark.operators.limits import MAX_BROADCAST_KEYS
from tests.support.comparison import rows


@pytest.mark.parametrize("words", [0, 1_000], ids=["overfull", "roomy"])
def test_removes_duplicates_regardless_of_filter_saturation(spark, configure, words):
    configure({MAX_BROADCAST_KEYS.setting: words})
    records = [(i % 700, "a") for i in range(1_000)] + [
        (1, "b"),
        (None, "a"),
        (None, "a"),
        (None, None),
    ]
    df = spark.createDataFrame(records, "id int, text string")
    assert rows(drop_sparse_duplicates(df, ["id"])) == dict.fromkeys(records, 1)


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_filter = KeyFilter.of(spark.range(100), ["id"])
    df = spark.range(10_000)
    candidate_ids = {row.id for row in key_filter.possible(df).collect()}
    assert candidate_ids >= set(range(100)) and len(candidate_ids) < 110
    assert {row.id for row in key_filter.excluded(df).collect()} == set(
        range(10_000)
    ) - candidate_ids
