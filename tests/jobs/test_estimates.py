"""Validate sketches against exact results and evaluate models on holdout data."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from statistics import fmean

import pytest

from kerbflow.jobs.estimates.failure_risk import disposal_failure_risk
from kerbflow.jobs.estimates.forecast import city_weight_forecast
from kerbflow.jobs.estimates.sketches import (
    approx_clients_served,
    approx_weight_quantiles,
)
from tests.awkward import generate_edge_case_tables
from tests.support import DAY, records, collect_sorted_rows, run_sql, sample_folder

SCORED_FROM = date(2024, 4, 1)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, inputs):
    return (
        sample_folder("sf0.1")
        if request.param == "sample"
        else inputs(**generate_edge_case_tables(3))
    )


def test_client_estimates_are_within_five_percent(spark, folder):
    _, exact_rows = run_sql(
        """SELECT area_zone, date_trunc('month', date_collected)::DATE, count(*),
                  count(DISTINCT client_id)
           FROM waste_collection JOIN collector USING (collector_id) GROUP BY ALL ORDER BY ALL""",
        folder,
    )
    for estimate, expected in zip(
        collect_sorted_rows(approx_clients_served(spark, folder)),
        exact_rows,
        strict=True,
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05, abs=2)


def test_quantiles_are_observed_weights_within_rank_tolerance(spark, folder):
    _, exact_rows = run_sql(
        """SELECT type_id, list(weight ORDER BY weight) FROM waste_collection
           WHERE weight > 0 GROUP BY type_id ORDER BY type_id""",
        folder,
    )
    estimates = collect_sorted_rows(approx_weight_quantiles(spark, folder))
    for (*group, p50, p90, p99), (type_id, weights) in zip(
        estimates, exact_rows, strict=True
    ):
        assert group == [type_id, len(weights)]
        for quantile, value in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert value in weights
            assert bisect_left(weights, value) <= (quantile + 0.002) * len(weights) + 1
            assert bisect_right(weights, value) >= (quantile - 0.002) * len(weights) - 1


@pytest.mark.parametrize(("scale", "bound"), [("sf0.01", 0.95), ("sf0.1", 0.5)])
def test_forecast_outperforms_daily_mean_baseline(spark, scale, bound):
    forecasts = city_weight_forecast(spark, sample_folder(scale)).collect()
    start = min(row.forecast_date for row in forecasts)
    _, daily_means = run_sql(
        f"""SELECT city, sum(weight) / (DATE '{start}' - min(min(date_collected)) OVER ())
            FROM waste_collection JOIN client USING (client_id)
            WHERE weight > 0 AND date_collected < DATE '{start}' GROUP BY city""",
        sample_folder(scale),
    )
    baseline = dict(daily_means)
    assert len(forecasts) == 28 * len(baseline)
    forecast_error = sum(
        (row.predicted_weight - float(row.actual_weight)) ** 2 for row in forecasts
    )
    baseline_error = sum(
        (baseline[row.city] - float(row.actual_weight)) ** 2 for row in forecasts
    )
    assert forecast_error <= bound * baseline_error


def daily_collections(weights):
    rows = [(n, DAY + timedelta(days=n), weight) for n, weight in enumerate(weights)]
    collections = records("collection_id date_collected weight", *rows)
    return {"client": [{}], "waste_collection": collections}


def test_forecast_reproduces_weekly_seasonality_without_holdout_leakage(spark, inputs):
    weekly_pattern = [70, 10, 10, 10, 20, 5, 0]
    predictions = []
    for holdout_weight in (1, 900):
        folder = inputs(**daily_collections(weekly_pattern * 3 + [holdout_weight] * 28))
        forecasts = collect_sorted_rows(city_weight_forecast(spark, folder))
        predictions.append([predicted for *_, predicted in forecasts])
    assert predictions[0] == predictions[1] == pytest.approx(weekly_pattern * 4)


@pytest.mark.parametrize(("days", "rows"), [(0, 0), (28, 0), (29, 28)])
def test_forecast_with_little_or_no_history(spark, inputs, days, rows):
    forecasts = city_weight_forecast(
        spark, inputs(**daily_collections([4] * days))
    ).collect()
    assert [row.predicted_weight for row in forecasts] == pytest.approx([4] * rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_failure_risk_auc_and_brier_score_on_holdout(spark, scale):
    scored_df = disposal_failure_risk(spark, sample_folder(scale)).filter(
        "failed IS NOT NULL"
    )
    outcomes = collect_sorted_rows(scored_df, "failure_probability", "failed")
    completed_risks = [risk for risk, failed in outcomes if not failed]
    auc = fmean(
        (bisect_left(completed_risks, risk) + bisect_right(completed_risks, risk))
        / 2
        / len(completed_risks)
        for risk, failed in outcomes
        if failed
    )
    _, [(base_rate,)] = run_sql(
        f"""SELECT avg((status = 'Failed')::INT)
            FROM disposal JOIN waste_collection USING (collection_id)
            WHERE status IN ('Failed', 'Completed') AND date_processed < DATE '{SCORED_FROM}'""",
        sample_folder(scale),
    )
    assert auc >= 0.70
    assert (
        sum(
            (risk - failed) ** 2 - (base_rate - failed) ** 2
            for risk, failed in outcomes
        )
        < 0
    )


def test_holdout_labels_do_not_affect_failure_probabilities(spark, inputs):
    tables = generate_edge_case_tables(4)
    original_scores = collect_sorted_rows(
        disposal_failure_risk(spark, inputs(**tables)).drop("failed")
    )
    for disposal in tables["disposal"]:
        if disposal["date_processed"] >= SCORED_FROM:
            disposal["status"] = "Failed"
    assert (
        collect_sorted_rows(
            disposal_failure_risk(spark, inputs(**tables)).drop("failed")
        )
        == original_scores
    )
    assert original_scores and all(0 <= risk <= 1 for _, risk in original_scores)


@pytest.mark.parametrize("history", [[], ["Failed"], ["Failed", "Completed"]])
def test_failure_risk_for_unseen_plant_with_little_or_no_history(
    spark, inputs, history
):
    training_disposals = records("disposal_id status", *enumerate(history))
    new_disposal = {"disposal_id": 9, "plant_id": 404, "date_processed": SCORED_FROM}
    folder = inputs(
        waste_collection=[{"weight": -3}], disposal=[*training_disposals, new_disposal]
    )
    (row,) = disposal_failure_risk(spark, folder).collect()
    assert row.failed is None and 0 < row.failure_probability < 1
