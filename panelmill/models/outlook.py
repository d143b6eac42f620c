"""Forecast next year's output with models pooled across all series.

Harvests fluctuate around a slowly moving level, so a year above a municipality's recent level tends to be followed by
a decline. Both models estimate this mean reversion from every pair of consecutive years up to the base year.
"""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile,
    regr_slope,
    rint,
    when,
)

from panelmill.accounts import (
    KEY,
    next_year_value,
    filter_valid_observations,
    series_window,
)
from panelmill.functions.numbers import years_between
from panelmill.sources.lake import load
from panelmill.sources.scratch import materialize

LAG_FEATURES = [f"past_{lag}" for lag in range(1, 7)]
FEATURES = [*LAG_FEATURES, "near_median", "far_median"]
LOOKBACK_YEARS = 10
# L2 penalty, relative to the summed training loss. It keeps coefficients near 0 with few examples and becomes
# negligible with many, so the same setting works for a panel of any size.
RIDGE_PENALTY = 1.0

# Larger log changes are mostly data errors or municipality splits. Clip them so that they don't dominate the fit.
USUAL_CHANGE = 0.6

# Log values within this bound exponentiate to finite, positive doubles.
LOG_RANGE = 700.0


def _clip(value: Column, bound: float) -> Column:
    return greatest(least(value, lit(bound)), lit(-bound))


def _median(expressions: list[str]) -> Column:
    """Return the row-wise median of the SQL expressions, ignoring nulls, which a descending sort puts last."""
    sorted_array = f"sort_array(array({', '.join(expressions)}), false)"
    count = " + ".join(f"int({expression} IS NOT NULL)" for expression in expressions)
    return expr(
        f"({sorted_array}[int(({count} - 1) / 2)] + {sorted_array}[int(({count}) / 2)]) / 2"
    )


def _estimate_yearly_drift(history: DataFrame) -> float:
    """Return the mean clipped slope of log output across municipalities.

    Unlike the slope of the totals, this is not distorted by municipalities entering or leaving the panel.
    """
    slopes = (
        history.groupBy("municipio")
        .agg(regr_slope(log("pib"), "ano").alias("slope"))
        .dropna()
    )
    return slopes.agg(avg(_clip(col("slope"), USUAL_CHANGE))).first()[0] or 0.0


def _build_features(silver: DataFrame, base_year: int) -> DataFrame:
    """Return each positive observation up to the base year with its `FEATURES` and, where known, ``next_pib``.

    The features are detrended log differences between lagged observations and the current one.
    Their medians provide a smoothed ``level`` and are used to impute missing lags in short series.
    """
    year = col("ano")
    history = filter_valid_observations(silver).where(year <= base_year)
    detrended = history.withColumn(
        "net",
        log("pib")
        - _estimate_yearly_drift(history) * years_between(lit(base_year), year),
    )

    def lag_difference(lag: int) -> Column:
        in_lookback = (
            years_between(F.lag(year, lag).over(series_window()), year)
            <= LOOKBACK_YEARS
        )
        return when(in_lookback, F.lag("net", lag).over(series_window()) - col("net"))

    lag_columns = {
        name: lag_difference(lag) for lag, name in enumerate(LAG_FEATURES, start=1)
    }
    lagged = detrended.withColumns(
        {**lag_columns, "next_pib": next_year_value("pib")}
    ).where(col("pib") > 0)

    level = col("level")
    lag_exprs = ["0d", *LAG_FEATURES]
    with_levels = lagged.withColumns(
        {"level": _median(lag_exprs[:3]), "far_level": _median(lag_exprs)}
    )
    return materialize(
        with_levels.select(
            *KEY,
            "pib",
            "next_pib",
            level,
            _clip(level, USUAL_CHANGE).alias("near_median"),
            _clip(col("far_level") - level, USUAL_CHANGE).alias("far_median"),
            *[
                _clip(coalesce(name, "far_level") - level, USUAL_CHANGE).alias(name)
                for name in LAG_FEATURES
            ],
        )
    )


def _to_training_data(examples: DataFrame, label: Column) -> DataFrame:
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        examples
    )
    return vectors.select("features", label.cast("double").alias("label"))


def _fit_ridge(examples: DataFrame, label: Column) -> Column:
    """Fit a ridge regression from a Gram matrix aggregated in one pass, and return the prediction column."""
    terms = [*FEATURES, "1d", "label"]
    upper = np.triu_indices(len(terms))
    products = ", ".join(
        f"nvl(sum({terms[row]} * {terms[column]}), 0)" for row, column in zip(*upper)
    )
    gram = np.zeros((len(terms), len(terms)))
    gram[upper] = gram.T[upper] = (
        examples.withColumn("label", label).selectExpr(f"array({products})").first()[0]
    )
    *coefficients, intercept = np.linalg.solve(
        gram[:-1, :-1] + RIDGE_PENALTY * np.eye(len(terms) - 1), gram[-1, :-1]
    )
    return _linear_score(np.array(coefficients), intercept)


def _linear_score(coefficients: np.ndarray, intercept: float) -> Column:
    return sum(
        (col(name) * float(weight) for name, weight in zip(FEATURES, coefficients)),
        lit(float(intercept)),
    )


def _with_actuals(features: DataFrame, silver: DataFrame, base_year: int) -> DataFrame:
    """Join the base-year rows to the next year's ``actual`` value, which is held out from training."""
    actuals = (
        filter_valid_observations(silver)
        .where(col("ano") == base_year + 1)
        .select("municipio", col("pib").alias("actual"))
    )
    return features.where(col("ano") == base_year).join(actuals, "municipio", "left")


def forecast_next_year(
    silver: DataFrame, base_year: int, coverage: float = 0.8
) -> DataFrame:
    """Forecast next year's output for every municipality with positive output in the base year.

    The prediction interval has the given ``coverage`` and comes from the model's historical residuals. With fewer
    training examples, the forecast shrinks towards the municipality's recent level.
    """
    features = _build_features(silver, base_year)
    examples = features.where(col("next_pib") > 0)
    log_change = log("next_pib") - log("pib")
    level = col("level")
    predicted_change = level + _fit_ridge(
        examples, _clip(log_change - level, USUAL_CHANGE)
    )

    # Bin the residuals on a fixed grid so that exact percentiles are cheap to compute and deterministic.
    residual = rint(_clip(log_change - predicted_change, 5.0) * 1000) / 1000
    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
    residual_counts = examples.groupBy(residual.alias("error")).count()
    lower, upper = residual_counts.agg(
        percentile("error", quantiles, col("count"))
    ).first()[0] or (0.0, 0.0)

    def forecast(offset: float) -> Column:
        return exp(_clip(log("pib") + predicted_change + offset, LOG_RANGE))

    return _with_actuals(features, silver, base_year).select(
        "municipio",
        col("pib").alias(f"pib_{base_year}"),
        col("actual").alias(f"pib_{base_year + 1}"),
        forecast(0.0).alias("forecast"),
        forecast(min(lower, 0.0)).alias("forecast_low"),
        forecast(max(upper, 0.0)).alias("forecast_high"),
    )


def next_year_forecast(
    spark: SparkSession, data_dir: str, base_year: int = 2020
) -> DataFrame:
    """Return each municipality's forecast, 80% prediction interval and actual value for ``base_year + 1``."""
    return forecast_next_year(load(spark, data_dir, "silver_panel"), base_year)


def estimate_decline_risk(silver: DataFrame, base_year: int) -> DataFrame:
    """Estimate by logistic regression the probability that a municipality's output declines in ``base_year + 1``.

    If the training data doesn't contain both classes, every municipality gets the Laplace-smoothed decline rate.
    """
    features = _build_features(silver, base_year)
    examples = features.dropna(subset="next_pib")
    is_decline = col("next_pib") < col("pib")
    num_examples, num_declines = examples.agg(
        F.count("*"), count_if(is_decline)
    ).first()
    risk = lit((num_declines + 1) / (num_examples + 2))
    if 0 < num_declines < num_examples:
        model = LogisticRegression(regParam=RIDGE_PENALTY / num_examples, tol=1e-4).fit(
            _to_training_data(examples, is_decline)
        )
        risk = 1 / (1 + exp(-_linear_score(model.coefficients, model.intercept)))
    declined = (col("actual") < col("pib")).alias("declined")
    return _with_actuals(features, silver, base_year).select(
        "municipio", risk.alias("risk"), declined
    )


def decline_risk(
    spark: SparkSession, data_dir: str, base_year: int = 2020
) -> DataFrame:
    """Return each municipality's probability of a decline in ``base_year + 1``, with the actual outcome."""
    return estimate_decline_risk(load(spark, data_dir, "silver_panel"), base_year)
