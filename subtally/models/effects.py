"""Association between first-week use of each main feature and retention, controlling for overall activity."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, exp, expr, lit, log1p, when

from subtally.functions.numbers import sum_or_zero
from subtally.layers.warehouse import Warehouse
from subtally.metrics.retention import FIRST_WEEK_DAYS
from subtally.models.usage import usage_after_signup
from subtally.operators.reshape import explode_records, union_all
from subtally.sources.scratch import materialize

PREDICTORS = ("feature_a", "feature_b", "log_events")

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


def adjusted_feature_effects(tables: Warehouse, day_n: int = 30) -> DataFrame:
    """Fit a logistic regression of day-N retention on :data:`PREDICTORS` and return coefficients and odds ratios.

    The result is empty unless there are both retained and non-retained users.
    """
    users = tables.signups.filter(
        date_add("signup_date", day_n) <= tables.as_of
    ).select("user_id", "signup_date")
    in_first_week = col("day_n") < FIRST_WEEK_DAYS

    def flag_if_any(condition: Column) -> Column:
        return F.max(when(condition, 1.0).otherwise(0.0))

    # Collapse users with identical predictors and label into one weighted row so each iteration scans a small table.
    weighted_examples = materialize(
        union_all(
            [
                users,
                usage_after_signup(
                    users, tables.activity, {*range(FIRST_WEEK_DAYS), day_n}
                ),
            ]
        )
        .groupBy("user_id")
        .agg(
            flag_if_any(col("day_n") == day_n).alias("label"),
            flag_if_any(in_first_week & (col("n_feature_a") > 0)).alias("feature_a"),
            flag_if_any(in_first_week & (col("n_feature_b") > 0)).alias("feature_b"),
            log1p(sum_or_zero(when(in_first_week, col("n_events")))).alias(
                "log_events"
            ),
        )
        .groupBy("label", *PREDICTORS)
        .agg(count("*").alias("weight"))
    )
    has_both_classes = weighted_examples.agg(F.min("label") < F.max("label")).first()[0]
    coefficients = (
        ridge_logistic(weighted_examples, PREDICTORS)
        if has_both_classes
        else {"intercept": 0.0}
    )
    return (
        weighted_examples.agg(F.sum("weight").alias("n_users"))
        .filter(lit(bool(has_both_classes)))
        .select(
            explode_records(
                {"term": term, "coefficient": value}
                for term, value in coefficients.items()
            ),
            "n_users",
        )
        .select(
            "term", "coefficient", exp("coefficient").alias("odds_ratio"), "n_users"
        )
    )


def ridge_logistic(
    rows: DataFrame, predictors: Sequence[str], penalty: float = 1.0
) -> dict[str, float]:
    """Return the coefficients that minimise the total log loss plus ``penalty / 2`` times their squared L2 norm.

    ``rows`` must contain the predictors, a 0/1 ``label`` and a ``weight``. The ``intercept`` is not penalised.
    The coefficients are interpreted directly, so they are solved to full precision with Newton's method. Each
    iteration computes the loss, gradient and Hessian in one aggregation, and only a few iterations are needed.
    """
    terms = ["1D", *predictors]
    penalty_matrix = np.diag([0.0] + [penalty] * len(predictors))
    agg_exprs = [
        "sum(weight * (greatest(z, 0) + log1p(exp(-abs(z))) - label * z))",
        *(f"sum(weight * (p - label) * {x})" for x in terms),
        *(f"sum(weight * p * (1 - p) * {x} * {y})" for x in terms for y in terms),
    ]

    def compute_objective_and_step(beta: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the objective value and the Newton step at ``beta``."""
        z = sum(expr(x) * float(b) for x, b in zip(terms, beta))
        scored = rows.withColumn("z", z).withColumn("p", expr("1 / (1 + exp(-z))"))
        loss, gradient, hessian = np.split(
            np.array(scored.selectExpr(*agg_exprs).first()), [1, 1 + len(terms)]
        )
        step = -np.linalg.solve(
            hessian.reshape(penalty_matrix.shape) + penalty_matrix,
            gradient + penalty_matrix @ beta,
        )
        return loss[0] + beta @ penalty_matrix @ beta / 2, step

    beta = np.zeros(len(terms))
    objective, step = compute_objective_and_step(beta)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < _TOLERANCE:
            return dict(zip(["intercept", *predictors], map(float, beta + step)))
        next_objective, next_step = compute_objective_and_step(beta + step)
        if next_objective <= objective * (1 + 1e-12):
            beta, objective, step = beta + step, next_objective, next_step
        else:
            step = step / 2
    raise ArithmeticError(f"the regression did not converge in {_MAX_ITERATIONS} steps")
