"""Test that the key filter has no false negatives at any load, and few false positives when adequately sized."""

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.records import make_df, values
from tillbook.llm.key_filter import KeyFilter


@pytest.mark.parametrize(
    ("max_words", "most_passing"),
    [(1 << 20, 1_400), (2, 20_000)],
    ids=["roomy", "overfull"],
)
def test_splits_all_rows_without_false_negatives(spark, max_words, most_passing):
    df = spark.range(-10_000, 10_000)
    key_filter = KeyFilter.of(spark.range(-10_000, 10_000, 20), "id", max_words)
    candidate_ids = values(key_filter.perhaps_listed(df), "id")
    rejected_ids = values(key_filter.not_listed(df), "id")
    assert (
        set(range(-10_000, 10_000, 20)) <= set(candidate_ids)
        and len(candidate_ids) <= most_passing
    )
    assert sorted(candidate_ids + rejected_ids) == list(range(-10_000, 10_000))
    assert key_filter.words.count() <= max_words


def test_matches_null_duplicate_and_narrower_type_keys_and_preserves_columns(spark):
    df = with_conflicting_columns(
        make_df(
            spark, "id int, place string", [(None, "a"), (7, "b"), (7, "b"), (8, "c")]
        )
    )
    candidates_df = KeyFilter.of(
        make_df(spark, "id long", [(None,), (7,), (7,)]), "id"
    ).perhaps_listed(df)
    assert candidates_df.columns == df.columns and values(candidates_df, "place") == [
        "a",
        "b",
        "b",
    ]


def test_empty_filter_rejects_all_rows(spark):
    key_filter = KeyFilter.of(spark.range(0), "id")
    assert (
        key_filter.perhaps_listed(spark.range(5)).isEmpty()
        and key_filter.not_listed(spark.range(5)).count() == 5
    )
