"""Test the ML models on held-out and edge-case data, and for leakage from the prediction period."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from lodgemart.learning.arrivals import arrivals_forecast
from lodgemart.learning.cancellations import cancellation_model
from lodgemart.learning.marketing_mix import (
    marketing_mix_attribution,
    source_market_attribution,
)
from lodgemart.learning.recommendations import HELD_OUT_FROM, product_recommendations
from lodgemart.learning.segments import (
    BEHAVIOUR_COLUMNS,
    guest_segments,
    k_means_segments,
)
from tests.awkward_rows import DAYS, generate_edge_case_tables
from tests.support import run_spec_sql, table, write_tables


def metrics(warehouse, model):
    return dict(warehouse.read(f"{model}_metrics").collect())


def override_statuses_from_date(base_dir, date_column, start_date, status):
    """Write the edge-case bookings, setting ``status`` where ``date_column >= start_date``."""
    override_dates = [day for day in DAYS if day >= start_date]
    bookings = [
        row | {"booking_status": status} if row[date_column] in override_dates else row
        for row in generate_edge_case_tables(seed=2)["raw_bookings"]
    ]
    return write_tables(base_dir / status, raw_bookings=bookings)


def test_forecast_outperforms_daily_mean_baseline(spark, sample_data, warehouse):
    forecast = arrivals_forecast(spark, sample_data, warehouse.root).toPandas()
    errors = {
        f"{name}_squared_error": ((forecast[name] - forecast.actual) ** 2).sum()
        for name in ("forecast", "baseline")
    }
    assert errors["forecast_squared_error"] <= 0.98 * errors["baseline_squared_error"]
    assert metrics(warehouse, "arrivals_forecast") == pytest.approx(errors)


def test_forecast_reports_actuals_without_holdout_leakage(spark, tmp_path):
    forecasts = []
    for status in ("cnx", "completed"):
        data_dir = override_statuses_from_date(
            tmp_path, "checkindate", "2024-09-01", status
        )
        rows = sorted(arrivals_forecast(spark, data_dir).collect())
        forecasts.append([row.forecast for row in rows])
    assert forecasts[0] == pytest.approx(forecasts[1])

    arrivals = Counter(
        (booking["hotel_name"], booking["check_in_date"] or date.min)
        for booking in run_spec_sql("stg_bookings", data_dir)
        if booking["hotel_name"] and booking["booking_status"].startswith("Checked")
    )
    training_arrivals = Counter(
        hotel
        for hotel, day in arrivals.elements()
        if date(2023, 1, 1) <= day < date(2024, 9, 1)
    )
    days = [date(2024, 9, 1) + timedelta(offset) for offset in range(28)]
    assert [row[:4] for row in rows] == [
        (hotel, day, arrivals[hotel, day], training_arrivals[hotel] / 609)
        for hotel in sorted(training_arrivals)
        for day in days
    ]
    assert any(row.actual for row in rows) and all(
        0 <= row.forecast < math.inf for row in rows
    )


def test_cancelled_bookings_get_higher_probabilities(spark, sample_data, warehouse):
    scores = cancellation_model(spark, sample_data, warehouse.root).collect()
    positive_scores, negative_scores = (
        [row.cancel_probability for row in scores if row.cancelled is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc >= 0.7
    reported_auc = metrics(warehouse, "cancellation_scores")["area_under_roc"]
    assert reported_auc == pytest.approx(auc, abs=0.005)


def test_cancellation_scores_do_not_depend_on_booking_status(spark, tmp_path):
    probabilities = []
    for status, label in (("cnx", True), ("confirm", None)):
        data_dir = override_statuses_from_date(
            tmp_path, "created_at", "2024-04-01", status
        )
        scores = cancellation_model(spark, data_dir).collect()
        assert Counter(row.cancelled for row in scores).most_common(1)[0][0] is label
        probabilities.append({row.booking_id: row.cancel_probability for row in scores})
    assert probabilities[0] == probabilities[1]
    assert all(0 <= probability <= 1 for probability in probabilities[0].values())

    bookings = run_spec_sql("stg_bookings", data_dir)
    id_counts = Counter(booking["booking_id"] for booking in bookings)
    created_dates = {
        row["booking_id"]: row["booking_created_at"] or date.min for row in bookings
    }
    assert sorted(row.booking_id for row in scores) == sorted(
        booking_id
        for booking_id, day in created_dates.items()
        if booking_id and id_counts[booking_id] == 1 and day >= date(2024, 4, 1)
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_segments_form_converged_k_means_clusters(spark, request, data):
    data_dir = request.getfixturevalue(data)
    active_customers = [
        row
        for row in run_spec_sql("customer_value", data_dir)
        if row["stays"] or row["pos_lines"]
    ]
    log_features = np.log1p(
        np.array(
            [[row[name] for name in BEHAVIOUR_COLUMNS] for row in active_customers],
            float,
        ).clip(0)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    assignments = guest_segments(spark, data_dir).toPandas().set_index("customer_id")
    assert len(assignments) == len(active_customers) and set(
        assignments.segment
    ) == set(range(5))
    assignments = assignments.loc[[row["customer_id"] for row in active_customers]]
    centroids = np.array(
        [points[assignments.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments.segment]
    assert assignments.distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.95
    assert (assigned_distances**2).sum() <= (points**2).sum() / 2


def test_segment_count_is_capped_by_distinct_points(spark):
    points_df = table(
        spark, "point array<double>", [([0.0],)] * 500 + [([1.0],), ([1.001],)]
    )
    assignments = k_means_segments(points_df, width=1, count=5).collect()
    assert len({row.segment for row in assignments}) == 3
    assert {row.distance for row in assignments} == {0}


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_recommendations_exclude_purchased_items_and_outperform_bestsellers(
    spark, request, warehouse, data
):
    data_dir = request.getfixturevalue(data)
    known_customers = {
        row["customer_id"] for row in run_spec_sql("known_customers", data_dir)
    }
    training_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for line in run_spec_sql("stg_pos_transactions", data_dir):
        customer, day, item = (
            line["customer_id"],
            line["transaction_date"],
            line["item_name"],
        )
        if customer in known_customers and day and item and (line["quantity"] or 0) > 0:
            (training_items if day < HELD_OUT_FROM else holdout_items)[customer].add(
                item
            )
    buyer_counts = Counter(item for items in training_items.values() for item in items)
    bestsellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    recs_by_customer = defaultdict(list)
    for row in sorted(
        product_recommendations(spark, data_dir, warehouse.root).collect()
    ):
        recs_by_customer[row.customer_id].append(row)
    assert recs_by_customer.keys() <= training_items.keys()
    hits = {"model_hits": 0, "baseline_hits": 0}
    for customer, items in training_items.items():
        candidates, recs = [
            item for item in bestsellers if item not in items
        ], recs_by_customer[customer]
        names = {row.item_name for row in recs}
        scores = [row.score for row in recs]
        assert [row.item_rank for row in recs] == list(
            range(1, len(candidates[:5]) + 1)
        )
        assert len(names) == len(recs) and names <= set(candidates)
        assert scores == sorted(scores, reverse=True)
        hits["model_hits"] += len(holdout_items[customer] & names)
        hits["baseline_hits"] += len(
            holdout_items[customer].intersection(candidates[:5])
        )
    assert metrics(warehouse, "recommendations") == hits
    assert data == "awkward_data" or hits["model_hits"] > hits["baseline_hits"]


def test_attribution_separates_causal_effect_from_seasonal_correlation(spark, tmp_path):
    rng = np.random.default_rng(0)
    bookings = []
    reports = []
    true_lift = 0.0
    for hotel in "ABCDEFGH":
        adstock = 0.0
        for offset in range(500):
            day = str(date(2023, 1, 1) + timedelta(offset))
            seasonality = 1 + 0.4 * math.sin(2 * math.pi * offset / 365.25)
            spend = {
                "search": rng.exponential(100),
                "banner": 100 * seasonality + rng.exponential(60),
            }
            adstock = 0.7 * adstock + 0.3 * spend["search"]
            effect = 900 * adstock / (adstock + 200)
            revenue = 1000 * seasonality + effect + rng.normal(0, 20)
            true_lift += effect
            bookings.append(
                {"hotel_name": hotel, "created_at": day, "totalrevenue_idr": revenue}
            )
            reports += [
                {
                    "hotel": hotel,
                    "report_date": day,
                    "platform": platform,
                    "spend_idr": amount,
                }
                for platform, amount in spend.items()
            ]
    data_dir = write_tables(
        tmp_path, raw_bookings=[*bookings, {}], raw_marketing_performance=[*reports, {}]
    )

    results = {
        row.platform: row
        for row in marketing_mix_attribution(spark, data_dir).collect()
    }
    assert results["Search"].attributed_revenue == pytest.approx(true_lift, rel=0.1)
    assert results["Search"].half_life_days == 2
    assert results["Search"].standard_error < 0.1 * true_lift
    assert 0 <= results["Banner"].attributed_revenue < 0.1 * true_lift


def generate_synthetic_markets(platforms, days=400):
    """Generate daily spend and revenue for six markets; platform n's lift saturates at 300 + 30n."""
    rng = np.random.default_rng(1)
    spend = []
    revenue = []
    max_effects = 300 + 30 * np.arange(platforms)
    true_lift = np.zeros(platforms)
    for market in range(6):
        adstock = np.zeros(platforms)
        for day in (date(2023, 1, 1) + timedelta(offset) for offset in range(days)):
            daily_spend = rng.exponential(100, platforms)
            adstock = 0.7 * adstock + 0.3 * daily_spend
            true_lift += (effects := max_effects * adstock / (adstock + 200))
            spend += [
                (market, day, f"P{n:02}", amount)
                for n, amount in enumerate(daily_spend)
            ]
            revenue.append((market, day, 1000 + effects.sum() + rng.normal(0, 5)))
    return spend, revenue, true_lift


def test_attribution_recovers_lift_for_twenty_platforms(spark, tmp_path):
    spend, revenue, true_lift = generate_synthetic_markets(platforms=20)
    spend_columns = ("market_id", "spend_date", "platform", "spend_idr")
    revenue_columns = ("market_id", "booked_on", "net_revenue_idr")
    data_dir = write_tables(
        tmp_path,
        market_ad_spend=[dict(zip(spend_columns, row)) for row in spend],
        market_bookings=[dict(zip(revenue_columns, row)) for row in revenue],
    )
    results = sorted(source_market_attribution(spark, data_dir).collect())
    assert [row.attributed_revenue for row in results] == pytest.approx(
        true_lift, rel=0.05
    )


def test_roas_is_accurate_with_partial_booking_coverage(spark, tmp_path):
    spend, revenue, true_lift = generate_synthetic_markets(platforms=1)
    total_spend = sum(row[-1] for row in spend)
    midpoint = date(2023, 7, 20)
    data_dir = write_tables(
        tmp_path,
        raw_marketing_performance=[
            {
                "hotel": f"H{hotel}",
                "report_date": str(day),
                "platform": name,
                "spend_idr": amount,
            }
            for hotel, day, name, amount in [*spend, (0, midpoint, "Unbooked", 5.0)]
        ],
        raw_bookings=[
            {
                "hotel_name": f"H{hotel}",
                "created_at": str(day),
                "totalrevenue_idr": amount,
            }
            for hotel, day, amount in revenue
            if hotel == 1 or (hotel > 1 and day >= midpoint)
        ],
    )
    modelled, unbooked = sorted(marketing_mix_attribution(spark, data_dir).collect())
    assert modelled.incremental_roas == pytest.approx(
        true_lift[0] / total_spend, rel=0.05
    )
    assert modelled.modelled_spend == pytest.approx(total_spend / 2, rel=0.1)
    assert modelled.modelled_spend + modelled.other_spend == pytest.approx(total_spend)
    assert (unbooked.modelled_spend, unbooked.other_spend) == (0, 5)
    assert unbooked.incremental_roas is None


@pytest.mark.parametrize(
    "attribution", [marketing_mix_attribution, source_market_attribution]
)
def test_attribution_is_finite_on_edge_cases(spark, awkward_data, attribution):
    results = attribution(spark, awkward_data).collect()
    assert results and all(0 <= row.attributed_revenue < math.inf for row in results)
