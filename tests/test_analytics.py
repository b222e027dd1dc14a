"""Test analytics with no SQL equivalent against brute-force references or held-out data."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pytest

from cargorisk.analytics import queries
from cargorisk.analytics.risk_model import RevisionModel
from cargorisk.plain_sql import plain_sql
from tests import edge_week
from tests.builders import day, payload, rows_of
from tests.comparison import assert_same_table, run_sql


def flood_fill_events(
    locations: list, forecasts: list, warehouses: list
) -> list[tuple]:
    grid_coords = {
        loc_id: (math.floor(lat), math.floor(lon))
        for loc_id, _, _, lat, lon in locations
        if None not in (lat, lon)
    }
    cells: dict[tuple, list] = {}
    for _, loc_id, date, _, high in forecasts:
        if high is not None and 85 <= high <= 130 and loc_id in grid_coords:
            cells.setdefault((date.toordinal(), *grid_coords[loc_id]), []).append(
                (date, loc_id, high)
            )
    events, unvisited = [], set(cells)
    while unvisited:
        event = [min(unvisited)]
        unvisited.remove(event[0])
        for cell in event:
            neighbors = unvisited.intersection(
                product(*(range(n - 1, n + 2) for n in cell))
            )
            unvisited -= neighbors
            event += neighbors
        dates, loc_ids, highs = zip(
            *(row for cell in event for row in cells[cell]), strict=True
        )
        warehouse_count = sum(loc_id in loc_ids for *_, loc_id in warehouses)
        counts = (len(event), len(set(loc_ids)), warehouse_count)
        events.append((min(dates), *event[0][1:], max(dates), *counts, max(highs)))
    return events


def test_heat_events_match_flood_fill_reference(spark, dataset):
    rng = random.Random(11)
    points = [
        (rng.randrange(-24, 24) / 4, rng.randrange(-24, 24) / 4) for _ in range(70)
    ]
    points += [(None, 1), (60, 179.5), (60, -179.5), (-999.5, 999.5)]
    locations = [(n, None, None, *point) for n, point in enumerate(points)]
    highs = [None, 84.75, 85, 130, 130.25, 97.5, *[70] * 8]
    forecasts = [
        (
            loc_id * 100 + offset,
            loc_id,
            day("1969-12-20", offset),
            None,
            rng.choice(highs),
        )
        for loc_id in range(len(points) + 1)
        for offset in range(25)
    ]
    warehouses = [(n, None, None, rng.choice([None, *range(60)])) for n in range(150)]
    data = dataset(
        locations=locations, daily_forecasts=forecasts, warehouses=warehouses
    )

    expected = flood_fill_events(locations, forecasts, warehouses)

    assert max(event[4] for event in expected) > 20
    assert rows_of(queries.heat_event_clusters(spark, data.folder)) == expected


def test_climate_clusters_converge_and_outperform_temperature_binning(spark, dataset):
    rng = random.Random(2)
    climates = [(rng.randrange(20, 100), rng.randrange(10, 95)) for _ in range(300)]
    climates += [(60, 50)] * 150
    days = [
        (loc_id, 0, high - 1, humidity)
        for loc_id, (high, humidity) in enumerate(climates)
    ]
    days += [
        (loc_id, 1, high + 1, humidity)
        for loc_id, (high, humidity) in enumerate(climates)
    ]
    days += [(0, 2, 300, 50), (0, 3, 50, None), (999, 0, 50, 101)]
    forecasts = [
        (n, loc_id, day("2024-03-01", offset), None, high, None, humidity)
        for n, (loc_id, offset, high, humidity) in enumerate(days)
    ]

    data = dataset(daily_forecasts=forecasts)
    rows = rows_of(queries.location_climate_clusters(spark, data.folder))

    assert [row[1:3] for row in rows] == climates
    assert len({row[1:] for row in rows}) == len(set(climates))
    points = np.array(climates, float)
    labels = np.array([row[3] for row in rows])
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.99
    bins = np.array_split(points[np.argsort(points[:, 0], kind="stable")], 5)
    assert ((points - centroids[labels]) ** 2).sum() < sum(
        ((b - b.mean(0)) ** 2).sum() for b in bins
    )


def test_approximate_warehouse_counts_are_within_tolerance(spark, awkward_dir):
    exact_counts = run_sql(
        plain_sql("exact_exposed_warehouses"), awkward_dir
    ).to_pylist()
    rows = queries.approx_exposed_warehouses(spark, awkward_dir).collect()
    estimates = {row[:4]: row.warehouse_count for row in rows}
    assert len(estimates) == len(exact_counts)
    for *group_key, count in (row.values() for row in exact_counts):
        assert estimates[tuple(group_key)] == pytest.approx(count, rel=0.05)


def test_risk_model_outperforms_first_forecast_on_held_out_days(spark, awkward_dir):
    predictions = queries.elevated_risk_model(spark, awkward_dir).toArrow()
    outcomes = run_sql(plain_sql("held_out_outcomes"), awkward_dir)
    assert_same_table(predictions.drop_columns("probability"), outcomes)

    baseline, labels, probs = (
        column.to_numpy().astype(float) for column in predictions.columns[-3:]
    )
    assert ((0 <= probs) & (probs <= 1)).all()
    assert ((probs - labels) ** 2).mean() < 0.85 * ((baseline - labels) ** 2).mean()


def compute_risk_probabilities(
    spark, revisions: list[tuple], first_forecasts: list[tuple]
) -> list[float]:
    """Train on (lead days, first high, final high) and return elevated-risk probabilities.

    Each (lead days, first high) forecast is scored against a temperature threshold of 70.
    """
    schema = "lead_days int, first_temp int"
    humidity_exprs = ("50 AS first_humidity", "50 AS final_humidity")
    train_df = spark.createDataFrame(revisions, f"{schema}, final_temp int").selectExpr(
        "*", *humidity_exprs
    )
    exposures_df = spark.createDataFrame(first_forecasts, schema).selectExpr(
        "*",
        *humidity_exprs,
        "60 AS cargo_temp_threshold",
        "int(NULL) AS cargo_humidity_threshold",
    )
    return [
        row.probability
        for row in RevisionModel.learn(train_df).predict(exposures_df).collect()
    ]


def test_risk_probability_changes_gradually_with_each_training_day(spark):
    probs = [
        compute_risk_probabilities(spark, [(3, 70, 74)] * n, [(3, 70)])[0]
        for n in (0, 1, 49, 50)
    ]
    assert probs == sorted(set(probs))
    assert probs[0] == pytest.approx(0.5) and probs[3] - probs[2] < 0.01


def test_risk_model_learns_long_lead_times_and_outlier_revisions(spark):
    typical = [
        (lead, 70, 70 + bias + n % 3)
        for lead, bias in ((7, -4), (15, 2))
        for n in range(180)
    ]
    unit_errors = [(7, 21, 70)] * 40
    probs = compute_risk_probabilities(
        spark, typical + unit_errors, [(7, 70), (15, 70), (15, 30)]
    )
    assert probs[0] < 0.2 and probs[1] > 0.8 and 0.01 < probs[2] < 0.1


def test_held_out_outcomes_do_not_leak_into_predictions(spark, dataset):
    def get_predictions(final_high: float) -> list[tuple]:
        rng = random.Random(4)
        training = [
            payload(
                n, "2024-01-01", steps=99, high=[rng.gauss(55, 4) for _ in range(99)]
            )
            for n in (1, 2)
        ]
        held_out = [
            payload(3, "2024-11-11", high=55),
            payload(4, "2024-11-11", high=final_high),
        ]
        data = dataset(
            **edge_week.build_stored_tables(), forecast_payloads=training + held_out
        )
        predictions_df = queries.elevated_risk_model(spark, data.folder)
        return rows_of(predictions_df, "cargo_type_id", "probability")

    cool_predictions = get_predictions(45)
    hot_predictions = get_predictions(65)
    assert len(cool_predictions) == 35
    assert np.allclose(cool_predictions, hot_predictions)


def test_anomaly_detection_distinguishes_celsius_from_cold_climate_and_seasonality(
    spark, dataset
):
    rng = random.Random(8)
    summer_highs = {1: 95, 2: 70, 3: 40}

    def sample_weather(loc_id: int, offset: int) -> tuple[float, float, float]:
        high = summer_highs[loc_id] - 0.4 * offset + rng.gauss(0, 4)
        return round(high, 2), round(high - 15, 2), round(rng.gauss(75, 5), 2)

    history = [
        (
            loc_id * 100 - offset,
            loc_id,
            day("2024-10-01", offset),
            1,
            *sample_weather(loc_id, offset),
        )
        for loc_id in summer_highs
        for offset in range(-40, 0)
    ]
    # Inject synthetic anomalies among valid responses.
    anomalies = dict.fromkeys((101, 230, 355), "celsius_as_fahrenheit")
    anomalies |= {320: "unusual_temperature", 140: "unusual_humidity"}
    payloads = []
    for loc_id, offset in product(summer_highs, range(60)):
        high, low, humidity = np.array(
            [sample_weather(loc_id, offset + n) for n in range(7)]
        ).T
        anomaly = anomalies.get(loc_id * 100 + offset)
        if anomaly == "celsius_as_fahrenheit":
            high, low = (high - 32) / 1.8, (low - 32) / 1.8
        high = high + 45 if anomaly == "unusual_temperature" else high
        humidity = humidity / 100 if anomaly == "unusual_humidity" else humidity
        series = {"high": list(high), "low": list(low), "humidity": list(humidity)}
        start_date = str(day("2024-10-01", offset))
        payloads.append(
            payload(loc_id * 100 + offset, start_date, location_id=loc_id, **series)
        )
    skipped_payloads = [
        payload(1, high=300),
        payload(2, high=None),
        payload(3, location_id=404),
    ]
    data = dataset(
        locations=[(loc_id,) for loc_id in summer_highs],
        daily_forecasts=history,
        forecast_payloads=payloads + payloads[:5] + skipped_payloads,
    )

    rows = queries.forecast_anomaly_detection(spark, data.folder).collect()

    assert len(rows) == len(payloads)
    assert {
        row.payload_id: row.suspected_cause for row in rows if row.is_anomaly
    } == anomalies


@pytest.mark.parametrize(
    "query",
    [
        queries.heat_event_clusters,
        queries.location_climate_clusters,
        queries.elevated_risk_model,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
