"""Tests that high-cardinality groupings use more tasks, not larger ones, as input grows."""

import re

import pytest

from drawhouse.learning.outliers import behaviour
from drawhouse.model.staging import Staged
from drawhouse.model.star import FeedStar
from drawhouse.operators.partitioning import TASK_INPUT_SETTING, spread
from drawhouse.reports.journeys import login_before_booking
from drawhouse.reports.websites import daily_scorecard
from tests.support import login, get_query_plan, collect_sorted_rows, ticket


@pytest.fixture
def stars(feeds, configure) -> list[FeedStar]:
    """Build star schemas for 1,000 and 20,000 customers, with duplicate logins and one buyer."""
    configure({TASK_INPUT_SETTING: "1000"})
    login_batches = (
        [login(customernumber=str(n)) for n in range(size)] * 2
        for size in (1000, 20_000)
    )
    datasets = (
        feeds(customer_logins=rows, lottery_purchases=[ticket()])
        for rows in login_batches
    )
    return [FeedStar(Staged(raw_feeds)) for raw_feeds in datasets]


def get_min_fixed_shuffle_partitions(df) -> int:
    """Return the minimum partition count among shuffles that AQE cannot coalesce, or 0 if none."""
    return min(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(df))),
        default=0,
    )


def test_unknown_input_size_uses_configured_shuffle_partitions(spark):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
    assert get_min_fixed_shuffle_partitions(spread(df, "id")) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_daily_account_aggregation_partitions_scale_with_input(stars):
    small_df, large_df = map(behaviour, stars)
    assert (
        0
        < get_min_fixed_shuffle_partitions(small_df)
        < get_min_fixed_shuffle_partitions(large_df)
    )
    buyer_df = small_df.where("customernumber = 1")
    assert collect_sorted_rows(buyer_df, "logins", "bookings", "busiest_day") == [
        (1, 1, 2)
    ]


def test_daily_visitor_aggregation_partitions_scale_with_input(stars):
    small_df, large_df = map(daily_scorecard, stars)
    assert (
        0
        < get_min_fixed_shuffle_partitions(small_df)
        < get_min_fixed_shuffle_partitions(large_df)
    )
    assert collect_sorted_rows(
        small_df, "logins", "visitors", "bookings", "buyers"
    ) == [(1000, 1000, 1, 1)]


def test_login_booking_join_partitions_scale_with_input(stars):
    small_df, large_df = map(login_before_booking, stars)
    assert (
        0
        < get_min_fixed_shuffle_partitions(small_df)
        < get_min_fixed_shuffle_partitions(large_df)
    )
    assert collect_sorted_rows(small_df, "ticket_id", "seconds_since_login") == [
        ("7", 0)
    ]
