"""Test statistical models against brute-force results and predictions against held-out outcomes."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from subtally.layers.warehouse import open_warehouse
from subtally.models import churn, decay, markov
from subtally.models import queries as models
from subtally.registry import QUERIES
from tests.support import DataSet, assert_rows_equal, create_df, write_raw_layer


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def large(spark, data_dir):
    """Return a dataset with enough users for meaningful holdout metrics."""
    return DataSet.at(spark, data_dir / "sf0.1")


def brute_force_removal_effects(paths):
    """Solve the Markov chain with all channels, then with each one removed. Each path is (channels, converted)."""
    transition_counts = Counter(
        step
        for channels, converted in paths
        for step in pairwise([None, *channels, converted])
    )
    touch_counts = Counter(
        state for channels, _ in paths for state in [None, *channels]
    )

    states = list(touch_counts)
    transition_matrix = np.array(
        [
            [transition_counts[a, b] / touch_counts[a] for b in [*states, True]]
            for a in states
        ]
    )

    def conversion_probability(removed_channel):
        idx = [i for i, state in enumerate(states) if state != removed_channel]
        return np.linalg.solve(
            np.eye(len(idx)) - transition_matrix[np.ix_(idx, idx)],
            transition_matrix[idx, -1],
        )[0]

    effects = {
        c: 1 - conversion_probability(c) / conversion_probability(object())
        for c in states[1:]
    }
    return [
        (c, touch_counts[c], float(effect), float(effect / sum(effects.values())))
        for c, effect in effects.items()
    ]


@pytest.mark.parametrize("block_channels", [100, markov.CHANNELS_PER_BLOCK])
def test_removal_effects_match_brute_force_for_many_connected_channels(
    spark, block_channels
):
    rng = random.Random(4)
    channels = [f"c{n}" for n in range(220)]
    paths = [
        (
            rng.choices(
                channels, [1 / (n + 9) for n in range(220)], k=rng.randint(1, 6)
            ),
            rng.random() < 0.3,
        )
        for _ in range(700)
    ]
    step_counts = Counter(step for path, _ in paths for step in pairwise([None, *path]))
    conversion_counts = Counter(
        tuple([None, *path][-2:]) for path, converted in paths if converted
    )
    rows = [(*step, n, conversion_counts[step]) for step, n in step_counts.items()]
    df = create_df(
        spark, "origin string, channel string, n_steps long, n_conversions long", rows
    )
    assert_rows_equal(
        markov.removal_effects(df, block_channels), brute_force_removal_effects(paths)
    )


def test_removal_effects_are_null_without_conversions(spark):
    steps = create_df(
        spark,
        "origin string, channel string, n_steps long, n_conversions long",
        [(None, "ads", 2, 0)],
    )
    assert_rows_equal(markov.removal_effects(steps), [("ads", 2, None, None)])


def test_decay_fit_recovers_noiseless_curve_parameters(spark):
    rows = [
        ("smooth", day, 10**6, 0.2 + 0.55 * np.exp(-day / 12.3)) for day in range(1, 61)
    ] + [("single", 1, 3, 1.0)]
    curves = create_df(
        spark, "channel string, day_n int, n_eligible long, rate double", rows
    )
    single, smooth = (
        decay.fit_decay_curves(curves, "channel")
        .where("day_n = 1")
        .orderBy("channel")
        .collect()
    )
    assert (smooth.plateau, smooth.amplitude, smooth.decay_days) == pytest.approx(
        (0.2, 0.55, 12.3)
    )
    assert single.fitted == pytest.approx(1)


def assert_auc_and_calibration(scores, probability_col, label_col, min_auc):
    labeled = scores.dropna().astype({label_col: bool})
    n_pos = labeled[label_col].sum()
    auc = (
        labeled[probability_col].rank()[labeled[label_col]].mean() - (n_pos + 1) / 2
    ) / (len(labeled) - n_pos)
    assert len(labeled) >= 1000 and auc >= min_auc
    assert abs(labeled[probability_col].mean() - labeled[label_col].mean()) <= 0.05


def test_churn_model_is_accurate_and_reloaded_model_reproduces_scores(
    spark, large, tmp_path
):
    scores = models.churn_prediction(spark, large.warehouse, str(tmp_path / "model"))
    assert_auc_and_calibration(scores.toPandas(), "churn_probability", "churned", 0.63)
    cutoff_snapshot = churn.build_snapshots(
        replace(large.warehouse, as_of=date(2025, 8, 31)), n_earlier=0
    )
    assert_rows_equal(
        churn.score(PipelineModel.load(str(tmp_path / "model")), cutoff_snapshot),
        scores.collect(),
    )


def test_conversion_model_meets_auc_and_calibration_thresholds(spark, large):
    scores = models.conversion_propensity(spark, large.warehouse)
    assert_auc_and_calibration(scores.toPandas(), "pay_probability", "converted", 0.66)


def compute_early_revenue(data, n_days):
    """Return each user's signup date, with total revenue and largest payment in their first ``n_days`` days.

    Only users who signed up on or before the reporting date are included.
    """
    users = (
        data.expected("dim_users").filter("signup_date <= '2025-09-30'").set_alias("u")
    )
    condition = f"i.user_id = u.user_id AND invoice_date - signup_date BETWEEN 0 AND {n_days - 1}"
    return users.join(
        data.expected("fact_invoices").set_alias("i"), condition, "left"
    ).aggregate(
        "u.user_id, signup_date, coalesce(sum(revenue), 0) AS earned, coalesce(max(revenue), 0) AS best"
    )


def test_ltv_model_beats_mean_baseline(spark, large):
    scores = (
        models.ltv_prediction(spark, large.warehouse).toPandas().dropna().astype(float)
    )
    [(baseline,)] = (
        compute_early_revenue(large, 90)
        .filter("signup_date < '2025-04-01'")
        .aggregate("avg(earned)")
        .fetchall()
    )
    mae = (scores.predicted_revenue - scores.actual_revenue).abs().mean()
    assert (
        len(scores) >= 2000
        and mae <= 0.7 * (scores.actual_revenue - baseline).abs().mean()
    )
    assert scores.predicted_revenue.sum() == pytest.approx(
        scores.actual_revenue.sum(), rel=0.35
    )


def test_churn_training_window_is_configurable_and_defaults_to_full_history(sample):
    def get_max_months_ago(predictor):
        return predictor.examples(sample.warehouse).agg(F.max("months_ago")).first()[0]

    [(n_months,)] = (
        sample.expected("live_subscriptions")
        .aggregate("count(DISTINCT month)")
        .fetchall()
    )
    assert (
        get_max_months_ago(churn.build_predictor()),
        get_max_months_ago(churn.build_predictor(3)),
    ) == (n_months - 1, 3)


def test_user_segments_form_compact_clusters(spark, sample):
    users = models.user_segments(spark, sample.warehouse)
    event_counts_sql = ", ".join(
        f"coalesce(sum(n_events) FILTER (event_name = '{name}'), 0)"
        for name in ("APP_OPEN", "FEATURE_A", "FEATURE_B")
    )
    profiles = sample.expected("fact_user_activity").aggregate(
        f"user_id, count(DISTINCT activity_date), {event_counts_sql}"
    )
    assert_rows_equal(users.drop("segment"), profiles.fetchall())

    matrix = np.array(users.drop("user_id").collect())
    features = np.log1p(matrix[:, :-1])
    labels = matrix[:, -1]
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert set(labels) == set(range(5)) and list(centroids.sum(axis=1)) == sorted(
        centroids.sum(axis=1)
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.25 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_dau_forecast_is_accurate_without_data_leakage(spark, sample):
    forecast = models.dau_forecast(spark, sample.warehouse).collect()
    september_dau = sample.expected("dau").filter("period >= '2025-09-01'").fetchall()
    assert sorted((row.day, row.actual) for row in forecast) == sorted(september_dau)
    assert sum(abs(row.forecast - row.actual) for row in forecast) <= 0.13 * sum(
        row.actual for row in forecast
    )

    history = sample.warehouse.activity.where("activity_date < '2025-09-01'")
    train_warehouse = sample.warehouse.using({"fact_user_activity": history})
    assert_rows_equal(
        models.dau_forecast(spark, train_warehouse),
        [(row.day, row.forecast, 0) for row in forecast],
    )


@pytest.mark.parametrize(
    "strays",
    [[], [date(1, 1, 1), date(1970, 1, 1), date(1970, 1, 2)]],
    ids=["clean", "strays"],
)
@pytest.mark.parametrize("n_days", [3, 20, 53, 59, 600])
def test_constant_dau_gives_constant_forecast_for_any_history_length(
    spark, empty, n_days, strays
):
    days = [date(2025, 8, 31) - timedelta(days=offset) for offset in range(n_days)]
    rows = [(user_id, day, 1) for day in days for user_id in range(20)] + [
        (1, day, 1) for day in strays
    ]
    activity = create_df(spark, "user_id long, activity_date date, n_events long", rows)
    forecast = models.dau_forecast(
        spark, empty.warehouse.using({"fact_user_activity": activity})
    ).collect()
    assert [row.forecast for row in forecast] == pytest.approx([20] * 30)


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ == models.__name__],
)
def test_models_run_on_empty_tables(spark, empty, name):
    rows = QUERIES[name](spark, empty.warehouse).collect()
    assert [row[1:] for row in rows] == (
        [(0.0, 0)] * 30 if name == "dau_forecast" else []
    )


def test_models_return_scores_without_training_history(spark, tmp_path):
    warehouse = open_warehouse(
        spark, str(write_raw_layer(tmp_path, raw_users=[(1, "2025-08-20", None)]))
    )
    assert_rows_equal(models.conversion_propensity(spark, warehouse), [(1, 0.0, False)])
    assert_rows_equal(models.ltv_prediction(spark, warehouse), [(1, 0.0, None)])
    assert_rows_equal(models.feature_effect_adjusted(spark, warehouse), [])
