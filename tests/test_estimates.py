"""Test that sketch-based queries match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from dealsift.plans.definitions import get_definition
from dealsift.plans.prediction.queries import approx_confidence_quantiles
from dealsift.plans.preparation.queries import approx_distinct_field_values
from tests.comparing import connect_duckdb


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, query_name):
    with connect_duckdb(data_dir) as connection:
        return dict(connection.sql(get_definition(query_name)).fetchall())


def assert_near_rank(sorted_values, estimate, quantile, relative_error):
    min_rank = bisect_left(sorted_values, estimate - 1e-12) + 1
    max_rank = bisect_right(sorted_values, estimate + 1e-12)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_approx_quantiles_are_within_rank_error(spark, tables):
    values = query_exact_values(tables, "sorted_confidences")
    rows = approx_confidence_quantiles(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (label, pct) for label in values for pct in (5, 25, 50, 75, 95)
    )
    for row in rows:
        assert row.scored == len(values[row.label])
        assert_near_rank(
            values[row.label], row.confidence, row.quantile_pct / 100, 0.01
        )


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    counts = query_exact_values(tables, "field_value_counts")
    rows = approx_distinct_field_values(spark, tables).collect()
    assert len(rows) == len(counts) == 15
    for row in rows:
        filled_count, distinct_count = counts[row.label]
        assert row.filled_count == filled_count
        assert abs(row.distinct_estimate - distinct_count) <= (
            max(0.05 * distinct_count, 2) if filled_count else 0
        )
