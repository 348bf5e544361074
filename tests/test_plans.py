"""Tests for the query plan properties that keep jobs fast at scale."""

import re

import pytest

from drawhouse.catalog import all_jobs
from drawhouse.model.names import NameDimension
from drawhouse.model.star import read_star
from drawhouse.operators.joins import BROADCAST_LIMIT_SETTING
from drawhouse.operators.similar_text import find_similar_pairs
from drawhouse.plans.deliveries import on_days
from drawhouse.sources.feeds import LOGINS, read_feeds
from tests.support import create_df, get_query_plan

JOBS = all_jobs()


def get_operator_names(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("stage_logins", 1, 0),
        ("stage_lottery", 1, 0),
        ("lookup_stored_dimensions", 4, 0),
        ("profile_instant", 1, 1),
        ("profile_registrations", 1, 2),
        ("approx_active_customers", 1, 2),
        ("logins_by_website_month", 1, 2),
        ("billing_by_month", 3, 6),
        ("billing_monthly_diff", 2, 4),
        ("login_sessions", 1, 3),
        ("customer_summary", 5, 7),
    ],
)
def test_jobs_stay_in_jvm_with_expected_scan_and_shuffle_counts(
    spark, sample_dir, configure, name, scans, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    operators = get_operator_names(get_query_plan(JOBS[name].run(spark, sample_dir)))
    assert (operators.count("Scan"), operators.count("Exchange")) == (scans, shuffles)
    assert not [
        op for op in operators if re.search("Python|Pandas|Cartesian|NestedLoop", op)
    ]


def test_billing_prunes_unused_columns(spark, sample_dir):
    plan = get_query_plan(JOBS["billing_by_year"].run(spark, sample_dir))
    read_schemas = " ".join(re.findall("ReadSchema.*", plan))
    assert "priceineur" in read_schemas
    assert not re.search(
        "discount|feeineur|orderidentifier|primaryaddress|load_date", read_schemas
    )


def test_timestamp_is_parsed_once_across_multiple_predicates(spark, sample_dir):
    plan = get_query_plan(read_star(spark, sample_dir).dated("logins"))
    assert (
        plan.count("as timestamp_ntz") == 1
        and "PushedFilters: [IsNotNull(site)]" in plan
    )


@pytest.mark.parametrize("fact", ["logins", "bookings"])
def test_deduplication_uses_partial_aggregation_before_first_shuffle(
    spark, sample_dir, fact
):
    operators = get_operator_names(
        get_query_plan(read_star(spark, sample_dir).fact(fact))
    )
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_load_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_query_plan(
        on_days(read_feeds(spark, sample_dir), ["2019-07-01", "2019-07-03"])[LOGINS]
    )
    assert "GreaterThanOrEqual(load_date,2019-07-01)" in plan


def test_dimension_is_broadcast_only_within_size_limit(spark, sample_dir, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_LIMIT_SETTING: "999"}
    )
    logins_df = read_star(spark, sample_dir).fact("logins")
    for name, is_broadcast in (("north", True), ("n" * 1000, False)):
        websites = NameDimension(
            "website", create_df(spark, [(0, name)], "id bigint, name string")
        )
        assert (
            "BroadcastExchange"
            in get_operator_names(get_query_plan(websites.find_ids(logins_df)))
        ) == is_broadcast


def test_exploded_signatures_are_not_broadcast_for_small_input(spark):
    names_df = create_df(spark, [(1, "ada")], "block int, text string")
    plan = get_query_plan(find_similar_pairs(names_df, ["block"]))
    joins = re.findall(r"\) (\w+Join)\nLeft keys \[\d\]: \[_signature", plan)
    assert joins == ["SortMergeJoin"] * 2
