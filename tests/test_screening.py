"""Tests that the join prefilter has no false negatives, even when the filter is saturated."""

import pytest

from flightlake.operators import screening
from tests.support import values


@pytest.mark.parametrize(("words", "most"), [(screening.FILTER_WORDS, 110), (1, 1000)])
def test_prefilter_has_no_false_negatives_and_preserves_all_rows(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(screening, "FILTER_WORDS", words)
    df = spark.range(1000).selectExpr("id", "nullif(id % 500, 0) AS key")
    lookup = df.filter("id % 10 = 0")
    candidates, non_candidates = screening.prefilter_by_keys(df, lookup, ["key"])
    assert set(values(lookup)) <= set(values(candidates))
    assert candidates.count() <= most
    assert values(candidates.union(non_candidates)) == values(df)


def test_equal_keys_of_different_types_match(spark):
    lookup = spark.range(3).selectExpr("int(id) AS id")
    candidates, non_candidates = screening.prefilter_by_keys(
        spark.range(3), lookup, ["id"]
    )
    assert (candidates.count(), non_candidates.count()) == (3, 0)
