"""Rental cancellation prediction. Reports count a booking as revenue until it is cancelled."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hayloft.functions.dates import is_weekend
from hayloft.model.operational import EVENT_TYPES
from hayloft.model.sales import is_not_cancelled

# Cancellation risk rises with booking lead time and then plateaus. Capping the lead time at
# each of these knots (in days) gives a piecewise linear fit to that curve.
LEAD_TIME_KNOTS = (30, 60, 120, 240)


def score_cancellations(rentals: DataFrame, split_date: date) -> DataFrame:
    """Fit a logistic regression on rentals that start before `split_date` and score the rest.

    Returns `rental_code`, the true label `cancelled` and `cancel_probability`. If the training
    set has only one class, that class is predicted; if it is empty, the probability is 0.
    """
    features = _build_features()
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(
        rentals.withColumns({**features, "label": (~is_not_cancelled()).cast("double")})
    )
    is_train = F.col("rental_date") < split_date
    train_df = examples.filter(is_train)
    holdout_df = examples.filter(~is_train)

    base_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    probability = F.lit(base_rate)
    if 0 < base_rate < 1:
        model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(train_df)
        probability = _predict_probability(model)
    return holdout_df.select(
        "rental_code",
        (~is_not_cancelled()).alias("cancelled"),
        probability.alias("cancel_probability"),
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Build a probability expression from the model's coefficients and the `features` column.

    `model.transform` would send the model to the executors with its training summary. The summary
    references the session, which cannot be serialised once it has run an `Observation`.
    """
    features = vector_to_array("features")
    weights = model.coefficients.toArray().tolist()
    margin = (
        sum(features[index] * weight for index, weight in enumerate(weights))
        + model.intercept
    )
    return 1 / (1 + F.exp(-margin))


def _build_features() -> dict[str, Column]:
    """Build feature expressions using only data available at booking time."""
    lead_time = F.greatest(F.datediff("rental_date", "loaded_on"), F.lit(0))
    season_angle = F.dayofyear("rental_date") * (2 * math.pi / 365.25)
    features = {
        **{
            f"notice_up_to_{days}": F.least(lead_time, F.lit(days))
            for days in LEAD_TIME_KNOTS
        },
        **{f"is_{event}": F.col("event_type") == event for event in EVENT_TYPES},
        "season_sin": F.sin(season_angle),
        "season_cos": F.cos(season_angle),
        "starts_on_weekend": is_weekend("rental_date"),
        "lasts_several_days": F.col("return_date") > F.col("rental_date"),
        "log_price": F.log1p(F.greatest("rental_price", F.lit(0))),
    }
    return {name: value.cast("double") for name, value in features.items()}
