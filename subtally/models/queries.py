"""Model entry points, each taking a Spark session and a source.

The predictive models run as backtests: they train on historical data, save the model to the new folder ``model_path``
(a scratch folder by default), score with the saved model and return the actual outcome alongside each score.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from subtally.layers.warehouse import Source, Warehouse, open_warehouse
from subtally.metrics.retention import daily_retention
from subtally.models import (
    bootstrap,
    churn,
    decay,
    effects,
    forecast,
    learning,
    markov,
    newcomers,
    segments,
)
from subtally.sources.scratch import materialize, scratch_folder

CURVE_DAYS = 180


def ltv_confidence_interval(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate a 95% confidence interval for each plan's revenue per payer."""
    return bootstrap.ltv_intervals(open_warehouse(spark, source).fact_invoices)


def markov_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute conversions to channels in proportion to their removal effects."""
    tables = open_warehouse(spark, source)
    transitions = markov.count_channel_transitions(
        tables.signups, tables.visits, tables.user_invoices
    )
    return markov.removal_effects(materialize(transitions))


def retention_curve_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Return each channel's daily retention over 180 days, with a fitted decay curve and its plateau."""
    tables = open_warehouse(spark, source)
    curves = daily_retention(
        tables.dim_users, tables.activity, tables.as_of, "channel", CURVE_DAYS
    )
    return decay.fit_decay_curves(curves, "channel")


def feature_effect_adjusted(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how first-week use of each main feature relates to day-30 retention, adjusted for overall activity."""
    return effects.adjusted_feature_effects(open_warehouse(spark, source))


def churn_prediction(
    spark: SparkSession,
    source: Source,
    model_path: str | None = None,
    training_months: int = churn.TRAINING_MONTHS,
) -> DataFrame:
    """Predict churn risk in the reporting month for every subscription active at the start of that month."""
    tables = open_warehouse(spark, source)
    cutoff = tables.as_of.replace(day=1) - timedelta(days=1)
    return _backtest(
        churn.build_predictor(training_months),
        replace(tables, as_of=cutoff),
        model_path,
    )


def conversion_propensity(
    spark: SparkSession, source: Source, model_path: str | None = None
) -> DataFrame:
    """Predict each recent user's probability of paying within 30 days, based on their first week."""
    return _backtest(
        newcomers.CONVERSION_PREDICTOR, open_warehouse(spark, source), model_path
    )


def ltv_prediction(
    spark: SparkSession, source: Source, model_path: str | None = None
) -> DataFrame:
    """Predict each recent user's 90-day revenue, based on their first two weeks."""
    return _backtest(
        newcomers.VALUE_PREDICTOR, open_warehouse(spark, source), model_path
    )


def user_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Assign every active user to one of five segments, ordered from lightest to heaviest usage."""
    return segments.assign_segments(
        materialize(segments.usage_profiles(open_warehouse(spark, source).activity))
    )


def dau_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast daily active users for the reporting month as of its start, alongside the actuals."""
    tables = open_warehouse(spark, source)
    return forecast.forecast_daily_users(
        tables.active_months, tables.as_of.replace(day=1), tables.as_of
    )


def _backtest(
    predictor: learning.Predictor, tables: Warehouse, model_path: str | None
) -> DataFrame:
    model_path = model_path or f"{scratch_folder(tables.spark, 'model')}/model"
    examples = materialize(predictor.examples(tables))
    predictor.train(examples).save(model_path)
    return predictor.score(PipelineModel.load(model_path), examples)
