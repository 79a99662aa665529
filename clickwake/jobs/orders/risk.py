"""Predict order timeout risk from the user's activity in the preceding minute."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.functions.time import MINUTE_MS
from clickwake.jobs.logins.failures import is_failure
from clickwake.jobs.orders.timeouts import compute_order_outcomes
from clickwake.operators.lookups import count_events_in_range
from clickwake.operators.routing import union_tagged
from clickwake.plans.lineage import materialize
from clickwake.sources.tables import LOGIN_EVENTS, ORDER_EVENTS, PAGE_VIEWS
from clickwake.storage import create_scratch_folder

FEATURES = ("recent_views", "recent_fails")

# L2 regularization: loss = mean log loss + WEIGHT_PENALTY * sum of squared weights.
WEIGHT_PENALTY = 0.005


def build_order_examples(
    events: DataFrame, views: DataFrame, logins: DataFrame, lookback_ms: int = MINUTE_MS
) -> DataFrame:
    """Return each order's ``timed_out`` label and its user's recent view and failed-login counts."""
    orders = compute_order_outcomes(events).select(
        "create_event_id",
        "user_id",
        "create_ts_ms",
        (~F.col("is_paid")).alias("timed_out"),
    )
    activity = union_tagged(
        {
            "recent_views": views.select("user_id", "ts_ms", "view_id"),
            "recent_fails": logins.where(is_failure()).select(
                "user_id", "ts_ms", "login_id"
            ),
        }
    )
    orders_with_counts = count_events_in_range(
        materialize(orders, "orders"),
        activity,
        ["user_id"],
        times=("create_ts_ms", "ts_ms"),
        span_ms=(-lookback_ms, 0),
        counts={name: F.col("side") == name for name in FEATURES},
    )
    return orders_with_counts.select("create_event_id", "timed_out", *FEATURES)


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, FEATURES)))
    )


def fit_timeout_model(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression model, or return None if either class has no examples.

    Orders with identical features and label are aggregated into one weighted example. The loss is
    unchanged, and each optimizer iteration scans far fewer rows.
    """
    label = F.col("timed_out").cast("double").alias("label")
    weighted_examples = materialize(
        examples.groupBy(*FEATURES, label).count(), "training"
    )
    if weighted_examples.select("label").distinct().count() < 2:
        return None
    estimator = LogisticRegression(
        weightCol="count", regParam=2 * WEIGHT_PENALTY, standardization=False, tol=1e-9
    )
    return estimator.fit(_with_features(weighted_examples))


def score_orders(examples: DataFrame, model_path: str) -> DataFrame:
    """Add a ``risk`` column with the timeout probability predicted by a saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_features(examples)
    )
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("risk")
    )


def train_timeout_risk(
    spark: SparkSession, events: str, views: str, logins: str, model_path: str
) -> DataFrame:
    """Fit and save the model, overwriting any existing one, and return all orders scored with it.

    If either class has no examples, no model is saved and ``risk`` is null for every order.
    """
    examples = build_order_examples(
        ORDER_EVENTS.read(spark, events),
        PAGE_VIEWS.read(spark, views),
        LOGIN_EVENTS.read(spark, logins),
    )
    examples = materialize(examples, "examples")
    model = fit_timeout_model(examples)
    if model is None:
        return examples.withColumn("risk", F.lit(None).cast("double"))
    model.write().overwrite().save(model_path)
    return score_orders(examples, model_path)


def order_timeout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's outcome, user activity in the preceding minute, and predicted risk."""
    input_paths = [
        source.path_in(data_dir) for source in (ORDER_EVENTS, PAGE_VIEWS, LOGIN_EVENTS)
    ]
    return train_timeout_risk(
        spark, *input_paths, f"{create_scratch_folder(spark, 'risk')}/model"
    )
