"""Customer lapse (churn) and spend predictions for the six months after a cut-off.

The models are trained on outcomes from the six months before the cut-off, with features as of the
start of that period. Rows dated on or after the cut-off are used only to report actual outcomes.
"""

from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import dated_purchases
from tillhouse.functions.money import total
from tillhouse.policies import ACTIVE_MONTHS
from tillhouse.storage.scratch import checkpoint

# Added to tenure to smooth the visit rate, so one recent visit does not imply daily visits.
_PRIOR_DAYS = 60
_RIDGE_PENALTY = 0.001


def _customer_stats_at(cutoff: Column) -> Column:
    """Aggregate a customer's daily totals into features before ``cutoff`` and later outcomes."""
    day, amount = F.col("sale_date"), F.col("amount")
    before_cutoff = day < cutoff
    in_recent_window = before_cutoff & (day >= F.add_months(cutoff, -ACTIVE_MONTHS))
    in_label_window = ~before_cutoff & (day < F.add_months(cutoff, ACTIVE_MONTHS))
    return F.struct(
        F.datediff(cutoff, F.max(F.when(before_cutoff, day))).alias("recency"),
        F.datediff(cutoff, F.min(F.when(before_cutoff, day))).alias("tenure"),
        F.count_if(before_cutoff).alias("visits"),
        F.count_if(in_recent_window).alias("recent_visits"),
        total(F.when(before_cutoff, amount)).alias("spend"),
        total(F.when(in_recent_window, amount)).alias("recent_spend"),
        (F.count_if(in_label_window) == 0).alias("lapsed"),
        total(F.when(in_label_window, amount)).alias("later_spend"),
    )


def _build_training_and_scoring_sets(
    facts: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Compute customer stats six months before the cut-off and at the cut-off, in one scan."""
    customer_stats = checkpoint(
        dated_purchases(facts)
        .groupBy("customer_id", "sale_date")
        .agg(F.sum("sale_amount").alias("amount"))
        .groupBy("customer_id")
        .agg(
            _customer_stats_at(F.add_months(F.lit(cutoff), -ACTIVE_MONTHS)).alias(
                "then"
            ),
            _customer_stats_at(F.lit(cutoff)).alias("now"),
        )
    )
    training_set, scoring_set = (
        customer_stats.select("customer_id", f"{snapshot}.*").filter(
            F.col("visits") > 0
        )
        for snapshot in ("then", "now")
    )
    return training_set, scoring_set


def _visit_features() -> list[Column]:
    """Return log-scaled features: visit rate, recent visits and visits expected since the last."""
    visit_rate = F.col("visits") / (F.col("tenure") + _PRIOR_DAYS)
    missed_visits = visit_rate * F.col("recency")
    return [F.log(visit_rate), F.log1p("recent_visits"), F.log1p(missed_visits)]


def _fit(
    estimator: Estimator, training_set: DataFrame, features: list[Column], label: Column
) -> Column:
    """Fit a linear model and return its predictor as a column, or 0 without training data."""
    if training_set.isEmpty():
        return F.lit(0.0)
    vector = array_to_vector(F.array(*features)).alias("features")
    model = estimator.fit(
        training_set.select(vector, label.cast("double").alias("label"))
    )
    terms = (
        x * weight
        for x, weight in zip(features, model.coefficients.toArray(), strict=True)
    )
    return sum(terms, F.lit(model.intercept))


def _lapse_probability(training_set: DataFrame) -> Column:
    estimator = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4, family="binomial")
    return 1 / (
        1 + F.exp(-_fit(estimator, training_set, _visit_features(), F.col("lapsed")))
    )


def predict_lapses(facts: DataFrame, cutoff: date) -> DataFrame:
    """Return each existing customer's probability of no purchase in six months, and the outcome."""
    training_set, scoring_set = _build_training_and_scoring_sets(facts, cutoff)
    return scoring_set.select(
        "customer_id",
        F.col("recency").alias("recency_days"),
        "lapsed",
        _lapse_probability(training_set).alias("lapse_probability"),
    )


def forecast_spend(facts: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each existing customer's six-month spend, alongside past and actual spend.

    The forecast is the retention probability times the predicted spend if retained. Spend is
    fitted on a log scale so that one very large account cannot skew the model.
    """
    training_set, scoring_set = _build_training_and_scoring_sets(facts, cutoff)
    spend_per_visit = F.greatest(F.col("spend").cast("double"), F.lit(0.0)) / F.col(
        "visits"
    )
    log_spend = _fit(
        LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"),
        training_set.filter(F.col("later_spend") > 0),
        [*_visit_features(), F.log1p(spend_per_visit)],
        F.log1p("later_spend"),
    )
    spend_if_retained = F.greatest(F.expm1(log_spend), F.lit(0.0))
    return scoring_set.select(
        "customer_id",
        F.col("recent_spend").alias("past_spend"),
        F.col("later_spend").alias("actual_spend"),
        ((1 - _lapse_probability(training_set)) * spend_if_retained).alias(
            "predicted_spend"
        ),
    )
