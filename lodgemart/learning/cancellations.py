"""Booking cancellation prediction."""

from datetime import date
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.business import CANCELLED, NO_SHOW, STAYED
from lodgemart.functions.dates import date_literal
from lodgemart.functions.text import has_text
from lodgemart.learning.metrics import report_metrics
from lodgemart.operators.dedupe import find_duplicate_values
from lodgemart.operators.skew import skew_join
from lodgemart.sources.scratch import materialize
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.bookings import is_cancelled
from lodgemart.staging.layer import Staging

SCORES_TABLE = "cancellation_scores"
SCORED_FROM = date(2024, 4, 1)
# Ridge penalty weight, in bookings. It regularises rare categories and weakens with more data.
PRIOR_STRENGTH = 4.0
HASHED_FEATURES = 4096

_CATEGORICAL_COLUMNS = (
    "hotel_name",
    "room_type",
    "channel",
    "booking_source",
    "is_loyalty_member",
)
_MEASURE_COLUMNS = (
    "check_in_date",
    "nights",
    "rate_per_night",
    "fixed_rate",
    "discount_pct",
)


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _predictors() -> dict[str, Column]:
    """Return the feature expressions by name.

    Numeric features have similar scales and are near 0 for a typical booking, so a missing value
    (treated as 0) behaves like a typical one.
    """
    lead_days = F.datediff("check_in_date", "booking_created_at")
    price = F.col("rate_per_night").cast("double") * F.col("fixed_rate")
    discount = F.col("discount_pct").cast("double")
    return {
        **{name: F.col(name).cast("string") for name in _CATEGORICAL_COLUMNS},
        "arrival_month": F.month("check_in_date").cast("string"),
        "log_lead": F.ln(F.when(lead_days.between(0, 730), lead_days + 1) / 20),
        "log_nights": F.ln(_clamp(F.col("nights"), 1, 30) / 3),
        "log_price": F.ln(_clamp(price, 1e5, 1e8) / 2e6),
        "discount": F.when(discount.between(0, 1), discount * 10),
    }


def build_labelled_bookings(staging: Staging) -> DataFrame:
    """Build features and the ``cancelled`` label for bookings with a unique id and a creation date.

    The label is null until the booking has a final outcome.
    """
    bookings = staging.bookings(
        "booking_id",
        "booking_created_at",
        "booking_status",
        *_CATEGORICAL_COLUMNS,
        *_MEASURE_COLUMNS,
    ).filter(has_text("booking_id") & F.isnotnull("booking_created_at"))
    duplicate_ids = materialize(
        find_duplicate_values(staging.bookings("booking_id"), "booking_id")
    )
    has_outcome = F.col("booking_status").isin(CANCELLED, NO_SHOW, *STAYED)
    return skew_join(
        bookings, duplicate_ids, ["booking_id"], "left_anti", staging.bookings
    ).select(
        "booking_id",
        "booking_created_at",
        F.when(has_outcome, is_cancelled()).alias("cancelled"),
        *[expr.alias(name) for name, expr in _predictors().items()],
    )


def predict_cancel_probabilities(
    train_df: DataFrame, scoring_df: DataFrame, model_dir: str
) -> DataFrame:
    """Fit and save a logistic regression, and add ``cancel_probability`` to ``scoring_df``.

    With fewer than two classes in ``train_df``, skip fitting and use the smoothed cancellation rate.
    """
    num_rows, num_cancelled = train_df.agg(
        F.count("*"), F.count_if("cancelled")
    ).first()
    if num_cancelled in (0, num_rows):
        return scoring_df.withColumn(
            "cancel_probability", F.lit((num_cancelled + 1) / (num_rows + 2))
        )
    hasher = FeatureHasher(
        inputCols=list(_predictors()), outputCol="features", numFeatures=HASHED_FEATURES
    )
    fitted_model = LogisticRegression(
        regParam=PRIOR_STRENGTH / num_rows, standardization=False, maxIter=40, tol=1e-4
    ).fit(
        hasher.transform(
            train_df.withColumn("label", F.col("cancelled").cast("double"))
        )
    )
    fitted_model.save(model_dir)
    # Reload to drop the training summary, which would otherwise be serialised with every task.
    model = LogisticRegressionModel.load(model_dir)
    # Round off floating-point noise caused by the non-deterministic order of distributed sums.
    probability = F.round(vector_to_array("probability")[1], 6)
    return model.transform(hasher.transform(scoring_df)).withColumn(
        "cancel_probability", probability
    )


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC over labelled bookings, or None unless both classes are present."""
    labelled_df = scores.dropna().withColumn("label", F.col("cancelled").cast("double"))
    if labelled_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="cancel_probability"
    ).evaluate(labelled_df)


def cancellation_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    scored_from: date = SCORED_FROM,
) -> DataFrame:
    """Train a cancellation model on bookings created before ``scored_from`` and score the rest."""
    warehouse = Warehouse(spark, warehouse_dir)
    bookings = materialize(build_labelled_bookings(Staging.of(spark, data_dir)))
    is_before_cutoff = F.col("booking_created_at") < date_literal(scored_from)
    model_dir = f"{warehouse.root}/models/cancellation-{uuid4().hex}"
    scores = predict_cancel_probabilities(
        bookings.filter(is_before_cutoff & F.isnotnull("cancelled")),
        bookings.filter(~is_before_cutoff),
        model_dir,
    ).select("booking_id", "cancelled", "cancel_probability")
    warehouse.replace(SCORES_TABLE, scores, model_dir=model_dir)
    stored_scores = warehouse.read(SCORES_TABLE)
    report_metrics(
        warehouse, SCORES_TABLE, area_under_roc=area_under_roc(stored_scores)
    )
    return stored_scores
