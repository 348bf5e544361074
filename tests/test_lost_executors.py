"""Tests that row numbering stays correct when Spark recomputes lost shuffle output."""

import pytest

from drawhouse.definitions import definition
from drawhouse.model.jobs import bookings_dense_keys
from drawhouse.plans.jobs import fact_bookings
from tests.support import assert_matches_sql, losing_shuffle_output


@pytest.fixture(autouse=True)
def shuffle_output_keeps_getting_lost(spark, as_if_large):
    with losing_shuffle_output(spark):
        yield


def test_dense_keys_stay_gapless(spark, sample_dir):
    numbered_df = bookings_dense_keys(spark, sample_dir)
    assert_matches_sql(
        numbered_df, sample_dir, definition("model", "bookings_dense_keys")
    )


def test_stored_fact_table_is_complete_with_unique_ids(spark, sample_dir):
    df = fact_bookings(spark, sample_dir)
    assert_matches_sql(
        df.drop("id"), sample_dir, definition("plans", "bookings_without_ids")
    )
    assert df.select("id").distinct().count() == df.count()
