"""Tests that models beat simple baselines on held-out data and handle limited training data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from drawhouse.functions.calendar import midnight_epoch
from drawhouse.learning import jobs
from drawhouse.learning.churn import churn_scores
from drawhouse.learning.forecast import forecast_billing
from drawhouse.learning.outliers import FEATURES, behaviour, score_account_outliers
from drawhouse.learning.recommendations import recommend
from drawhouse.learning.segments import HABITS, segment_customers
from drawhouse.model.staging import Staged
from drawhouse.model.star import FeedStar, read_staged
from tests.support import ask, login, registration, collect_sorted_rows, ticket

CUT_OFF = midnight_epoch(jobs.CUT_OFF)
QUARTER = 90 * 86400


@pytest.fixture(params=["large_dir", "sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    def to_sorted_rows(pdf: pd.DataFrame) -> list[tuple]:
        return sorted(pdf[expected.columns].itertuples(index=False, name=None))

    assert to_sorted_rows(actual) == to_sorted_rows(expected)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    min_rank_sum = labels.sum() * (labels.sum() + 1) / 2
    return (scores.rank()[labels].sum() - min_rank_sum) / labels.sum() / (~labels).sum()


def test_churn_auc_beats_recency_baseline(spark, data_dir):
    predictions = jobs.churn_prediction(spark, data_dir).toPandas()
    labels_query = f"""
        SELECT customernumber, max("timestamp") FILTER ("timestamp" < {CUT_OFF}) AS last_booking,
            max("timestamp") < {CUT_OFF} AS churned
        FROM bookings WHERE "timestamp" >= {CUT_OFF - QUARTER} AND "timestamp" < {CUT_OFF + QUARTER}
        GROUP BY 1 HAVING last_booking NOT NULL"""
    assert_same_rows(predictions, ask(data_dir, labels_query))
    assert predictions.score.between(0, 1).all()

    minority_class_size = min(predictions.churned.sum(), (~predictions.churned).sum())
    if minority_class_size >= 50:
        baseline_auc = area_under_curve(-predictions.last_booking, predictions.churned)
        tolerance = 0 if minority_class_size >= 500 else 0.05
        assert (
            area_under_curve(predictions.score, predictions.churned)
            > baseline_auc - tolerance
        )


def test_recommendations_exclude_played_games_and_beat_popularity_baseline(
    spark, data_dir
):
    recs = (
        jobs.product_recommendations(spark, data_dir).toPandas().sort_values("position")
    )
    bookings = ask(
        data_dir, 'SELECT customernumber, product, "timestamp" FROM dated_bookings'
    )
    is_train = bookings.timestamp < CUT_OFF
    train = bookings[is_train]
    holdout = bookings[~is_train]
    buyer_counts = train.groupby("product").customernumber.nunique()
    best_sellers = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    holdout_by_customer = (
        holdout.groupby("customernumber")["product"].agg(set).to_dict()
    )
    recs_by_customer = recs.groupby("customernumber").agg(list).to_dict("index")

    hits = baseline_hits = new_product_buyers = 0
    for customer, played in train.groupby("customernumber")["product"].agg(set).items():
        candidates = [product for product in best_sellers if product not in played]
        customer_recs = recs_by_customer.pop(
            customer, {"position": [], "product": [], "score": []}
        )
        assert len(set(customer_recs["product"]) & set(candidates)) == len(
            candidates[:5]
        )
        assert customer_recs["position"] == [1, 2, 3, 4, 5][: len(candidates)]
        assert customer_recs["score"] == sorted(customer_recs["score"], reverse=True)
        purchased = holdout_by_customer.get(customer, set())
        hits += len(purchased.intersection(customer_recs["product"]))
        baseline_hits += len(purchased.intersection(candidates[:5]))
        new_product_buyers += not purchased.isdisjoint(candidates)

    assert not recs_by_customer and np.isfinite(recs.score).all()
    if new_product_buyers >= 100:
        assert hits > baseline_hits * (1 if new_product_buyers >= 1000 else 0.9)


def test_recommendations_are_independent_of_product_block_size(spark, sample_dir):
    star = FeedStar(read_staged(spark, sample_dir))
    single_block_df, multi_block_df = (
        recommend(star, jobs.CUT_OFF, shelf_games=block_size).sort(
            "customernumber", "position"
        )
        for block_size in (1000, 7)
    )
    pd.testing.assert_frame_equal(multi_block_df.toPandas(), single_block_df.toPandas())


def test_forecast_beats_trailing_four_week_mean(spark, data_dir):
    forecast = jobs.billing_forecast(spark, data_dir).toPandas()
    forecast["forecast_date"] = forecast.forecast_date.astype(str)
    start = f"DATE '{jobs.FORECAST_START}'"
    actuals = ask(
        data_dir,
        f"""
        SELECT website, ({start} + ahead::INT)::VARCHAR AS forecast_date,
            coalesce(sum(amount) FILTER ("date" - {start} = ahead), 0)::DOUBLE AS actual_bill,
            count(*) FILTER ("date" - {start} = ahead) AS bookings,
            coalesce(sum(amount) FILTER ({start} - "date" BETWEEN 1 AND 28), 0) / 28 AS baseline
        FROM dated_bookings, range(28) days(ahead)
        GROUP BY website, ahead HAVING min("date") < {start}""",
    )
    assert_same_rows(forecast, actuals[["website", "forecast_date", "actual_bill"]])
    assert forecast.forecast_bill.between(0, np.inf, inclusive="left").all()

    if actuals.bookings.sum() >= 500:
        baseline_error = (actuals.baseline - actuals.actual_bill).abs().sum()
        forecast_error = (forecast.forecast_bill - forecast.actual_bill).abs().sum()
        assert forecast_error < baseline_error * (
            1 if actuals.bookings.sum() >= 5000 else 1.2
        )


def test_forecast_captures_draw_day_seasonality_per_website(feeds):
    days = [jobs.FORECAST_START - timedelta(offset) for offset in range(1, 365)]
    sales = [(day, "daily") for day in days] + [
        (day, "draws") for day in days if day.weekday() in (2, 5)
    ]
    raw = feeds(
        lottery_purchases=[
            ticket(f"{site}{day}", f"{day} 12:00:00", site=site, amountincents="100000")
            for day, site in sales
        ]
    )
    forecast = forecast_billing(FeedStar(Staged(raw)), jobs.FORECAST_START)
    bills = dict(
        collect_sorted_rows(
            forecast.where("website = 'draws'"), "forecast_date", "forecast_bill"
        )
    )
    assert sum(bills.values()) == pytest.approx(8000, rel=0.05)
    assert all(
        bill > 700 if day.weekday() in (2, 5) else bill < 100
        for day, bill in bills.items()
    )


def test_single_class_training_data_falls_back_to_smoothed_churn_rate(feeds, caplog):
    timestamps = [f"2019-{month:02d}-10 12:00:00" for month in range(6, 12)]
    star = FeedStar(
        Staged(feeds(lottery_purchases=[ticket(ts, ts) for ts in timestamps]))
    )
    for num_snapshots, expected_rate in [(1, 1 / 3), (2, 1 / 4)]:
        scores = churn_scores(star, jobs.CUT_OFF, training_snapshots=num_snapshots)
        assert collect_sorted_rows(scores, "customernumber", "score") == [
            (1, expected_rate)
        ]
    assert "only a rate is learned" in caplog.text


def test_segments_converge_with_inertia_no_worse_than_billing_quintiles(
    spark, data_dir
):
    result = jobs.customer_segments(spark, data_dir).toPandas()
    features_query = """
        SELECT id AS customernumber,
            (SELECT count(*) FROM dated_logins seen WHERE seen.customernumber = id) AS logins,
            count(*) FILTER (type = 'lottery_game') AS lottery_bookings,
            count(*) FILTER (type = 'instant_game') AS instant_bookings,
            coalesce(sum(amount), 0)::DOUBLE AS total_bill
        FROM customers LEFT JOIN dated_bookings ON customernumber = id GROUP BY id"""
    assert_same_rows(result, ask(data_dir, features_query))

    result = result.sort_values(["total_bill", "customernumber"], ignore_index=True)
    log_features = np.log1p(result[list(HABITS)].clip(lower=0))
    points = ((log_features - log_features.mean()) / log_features.std(ddof=0)).fillna(0)
    assert set(result.segment) == set(range(min(5, len(points.drop_duplicates()))))
    if result.empty:
        return

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(result.segment).mean().to_numpy()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_centroid == result.segment).mean() >= 0.95
    assert compute_inertia(result.segment) <= compute_inertia(
        result.index * 5 // len(result)
    )


def test_five_customer_profiles_yield_five_segments_despite_imbalance(feeds):
    counts = [0] * 200 + [1, 2, 3, 40]
    raw = feeds(
        customer_registrations=[
            registration(customernumber=str(n)) for n in range(len(counts))
        ],
        customer_logins=[
            login(f"2019-03-05 12:00:{second:02d}", customernumber=str(number))
            for number, login_count in enumerate(counts)
            for second in range(login_count)
        ],
    )
    profiles = collect_sorted_rows(
        segment_customers(FeedStar(Staged(raw))).select("segment", "logins").distinct()
    )
    assert [segment for segment, _ in profiles] == [0, 1, 2, 3, 4]


def test_ranks_all_accounts_by_outlier_score(spark, data_dir):
    ranked = (
        jobs.unusual_account_scores(spark, data_dir).toPandas().sort_values("position")
    )
    facts = ("registrations", "logins", "bookings")
    accounts_query = " UNION ".join(
        f"SELECT customernumber FROM dated_{fact}" for fact in facts
    )
    assert_same_rows(ranked, ask(data_dir, accounts_query))
    assert list(ranked.position) == list(range(1, len(ranked) + 1))
    assert ranked.score.is_monotonic_decreasing and ranked.notna().all(axis=None)


def test_computes_account_features_across_websites(feeds):
    sites = ("north", "south", "west")
    logins = [
        login(f"2019-03-05 0{hour}:00:00", site=site)
        for site in sites
        for hour in (4, 5)
    ]
    raw = feeds(
        customer_registrations=[registration("2019-03-01 09:00:00")],
        customer_logins=[*logins, *logins, login("2019-03-07 23:00:00")],
        lottery_purchases=[
            ticket("1"),
            ticket("2", "2019-03-07 01:00:00", site="east"),
        ],
    )
    (features,) = behaviour(FeedStar(Staged(raw))).select(*FEATURES).collect()
    assert features.asDict() == {
        "registrations": 1,
        "logins": 7,
        "bookings": 2,
        "night_events": 4,
        "total_bill": 5,
        "active_days": 3,
        "busiest_day": 7,
        "websites": 4,
    }


def test_bot_has_higher_outlier_score_than_frequent_player(feeds):
    # All accounts are synthetic: humans buy a ticket after each evening login; the bot never does.
    days = {str(number): 1 + number % 20 for number in range(100)} | {"500": 28}
    human_logins = [
        (n, f"2019-02-{day + 1:02d} 19:00:00") for n in days for day in range(days[n])
    ]
    bot_logins = [("999", f"2019-02-01 03:{minute:02d}:00") for minute in range(25)]
    raw = feeds(
        customer_logins=[
            login(ts, customernumber=n) for n, ts in human_logins + bot_logins
        ],
        lottery_purchases=[
            ticket(n + ts, ts, customernumber=n) for n, ts in human_logins
        ],
    )
    first, second = (
        score_account_outliers(FeedStar(Staged(raw))).orderBy("position").head(2)
    )
    assert first.customernumber == 999 and first.score > 2 * second.score


class StarBeforeCutoff(FeedStar):
    def __init__(self, staged: Staged, cutoff_date: date):
        super().__init__(staged)
        self.day = cutoff_date

    def fact(self, name, repeats=False):
        return (
            super()
            .fact(name, repeats)
            .where(col("timestamp") < midnight_epoch(self.day))
        )


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (churn_scores, ["customernumber", "score"]),
        (recommend, ["customernumber", "position", "score"]),
        (forecast_billing, ["website", "forecast_date", "forecast_bill"]),
    ],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, sample_dir, model, columns
):
    staged = read_staged(spark, sample_dir)
    actual = collect_sorted_rows(model(FeedStar(staged), jobs.CUT_OFF), *columns)
    expected = collect_sorted_rows(
        model(StarBeforeCutoff(staged, jobs.CUT_OFF), jobs.CUT_OFF), *columns
    )
    assert expected and actual == [
        (*key, pytest.approx(value)) for *key, value in expected
    ]
