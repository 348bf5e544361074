"""Tests that approximate aggregates and samples are within tolerance of the exact results."""

import numpy as np
import pytest

from drawhouse.quality.jobs import approx_feed_cardinality, sample_feeds_by_customer
from drawhouse.quality.sampling import write_customer_sample
from drawhouse.reports.jobs import approx_active_customers, approx_spend_quantiles
from drawhouse.sources.feeds import FEEDS, LOGINS
from tests.support import ask, login, collect_sorted_rows, run_sql


@pytest.fixture(params=["messy_dir", "large_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_active_customers_within_tolerance_for_all_subtotals(spark, data_dir):
    exact = ask(
        data_dir,
        """SELECT coalesce(website, '*'), coalesce(year_month, '*'), count(DISTINCT customernumber)
        FROM dated_logins GROUP BY CUBE (website, year_month) HAVING count(*) > 0""",
    )
    estimates = collect_sorted_rows(
        approx_active_customers(spark, data_dir).fillna("*")
    )
    assert estimates == [
        (*key, approx_estimate(count)) for *key, count in sorted(exact.values.tolist())
    ]


def test_spend_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    spend_by_month = ask(
        data_dir,
        """SELECT year, month, customernumber, coalesce(sum(amount), 0)::DOUBLE AS spend
        FROM dated_bookings GROUP BY ALL""",
    ).groupby(["year", "month"])["spend"]
    monthly_quantiles = approx_spend_quantiles(spark, data_dir).collect()

    assert len(monthly_quantiles) == spend_by_month.ngroups
    for year, month, buyer_count, *estimates in monthly_quantiles:
        values = spend_by_month.get_group((year, month)).to_numpy()
        assert buyer_count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert np.mean(values < estimate) <= quantile + 0.005
            assert np.mean(values <= estimate) >= quantile - 0.005


def test_column_profiles_are_exact_except_for_distinct_counts(spark, data_dir):
    def get_expected_profile(table: str, column: str) -> tuple:
        values = (
            run_sql(data_dir, f'SELECT "{column}" FROM {table}')[0]
            .drop_null()
            .to_pylist()
        )
        return (
            len(values),
            max(map(len, values), default=None),
            approx_estimate(len(set(values))),
        )

    assert {
        row[:2]: row[2:] for row in approx_feed_cardinality(spark, data_dir).collect()
    } == {
        (feed.name, column): get_expected_profile(feed.table, column)
        for feed in FEEDS
        for column in feed.columns
    }


def test_sample_keeps_all_rows_for_ten_percent_of_customers(spark, data_dir):
    count_exprs = ", ".join(f"count(*) FILTER (feed = '{feed.name}')" for feed in FEEDS)
    query = f"SELECT customernumber, {count_exprs} FROM staged_rows WHERE customernumber NOT NULL"
    population = set(
        ask(data_dir, f"{query} GROUP BY 1").itertuples(index=False, name=None)
    )

    sample = collect_sorted_rows(sample_feeds_by_customer(spark, data_dir))
    assert set(sample) <= population
    assert abs(len(sample) - len(population) / 10) <= 1.5 * len(population) ** 0.5


def test_sampling_depends_only_on_customer_number(feeds, tmp_path):
    def sample_customers(name: str, customer_numbers: list[str]) -> set[int]:
        raw = feeds(
            customer_logins=[login(customernumber=text) for text in customer_numbers]
        )
        sample = write_customer_sample(raw, str(tmp_path / name))
        return {
            int(text)
            for (text,) in collect_sorted_rows(sample[LOGINS], "customernumber")
        }

    small = sample_customers("few", [str(number) for number in range(200)])
    large = sample_customers(
        "many", [None, "guest", *(f"00{number}" for number in range(900))]
    )
    assert small and small == {number for number in large if number < 200}
