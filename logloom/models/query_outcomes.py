"""Predict a count query's runtime and failure risk from its cohort definition alone.

Both models are linear in the definition's log-transformed size and features, since each additional
item or sequence join multiplies the warehouse's work. Predictions are rounded to hide
floating-point differences caused by the summation order across tasks.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.aggregates import earliest_entry
from logloom.messages import COUNT, END_ROLES, Kind
from logloom.models.evaluation import EvaluationResult, before
from logloom.plans import cohorts
from logloom.plans.entries import entries, all_not_null
from logloom.plans.runs import has_role, get_request_messages, timed_runs
from logloom.session import get_service
from logloom.sources.scratch import write_scratch

_REG_PARAM = 0.01

# Cap on ln(1 + milliseconds), about 30 years, to keep predictions finite for extreme definitions.
_MAX_LOG_MILLIS = 27.6


def extract_query_features(log: DataFrame) -> DataFrame:
    """Return (request_id, logged_at, features) from each count query's earliest start entry."""
    panels = cohorts.definition_metrics_field(get_service(log.sparkSession))
    valid_entries = log.filter(all_not_null("request_id", "logged_at"))
    feature_array = F.array(
        *(F.log1p(value) for value in cohorts.definition_metrics().values())
    )
    return (
        entries(valid_entries, Kind.COUNT_START, panels=panels)
        .withColumn("sizes", feature_array)
        .groupBy("request_id")
        .agg(earliest_entry("sizes").alias("start"))
        .select(
            "request_id",
            "start.logged_at",
            array_to_vector("start.sizes").alias("features"),
        )
    )


def score_runtime(features: DataFrame, model_path: str) -> DataFrame:
    """Add predicted_ms to the output of ``extract_query_features``, using a saved model."""
    scored = LinearRegressionModel.load(model_path).transform(features)
    clipped = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_MILLIS))
    return scored.select(
        *features.columns, F.round(F.expm1(clipped), 1).alias("predicted_ms")
    )


def score_failure(features: DataFrame, model_path: str) -> DataFrame:
    """Add failure_risk to the output of ``extract_query_features``, using a saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(features)
    risk = F.round(vector_to_array(F.col("probability"))[1], 5)
    return scored.select(*features.columns, risk.alias("failure_risk"))


def train_runtime(log: DataFrame, test_from: date, model_path: str) -> EvaluationResult:
    """Train a runtime model on queries started before ``test_from``, and score the rest.

    The metric is the mean absolute error of ln(1 + milliseconds). The baseline always predicts the
    training median. Without training data, no model is saved and every prediction is 0.
    """
    runs = timed_runs(log, [COUNT]).selectExpr("request_id", "duration_ms AS actual_ms")
    is_training = before(test_from)
    examples, stats = write_scratch(
        extract_query_features(log)
        .join(runs, "request_id")
        .withColumn("label", F.log1p("actual_ms")),
        training=F.count_if(is_training),
        median=F.percentile_approx(F.when(is_training, F.col("label")), 0.5),
    )
    test_set = examples.filter(~is_training)
    if stats["training"]:
        estimator = LinearRegression(regParam=_REG_PARAM, solver="normal")
        estimator.fit(examples.filter(is_training)).save(model_path)
        scored = score_runtime(test_set, model_path)
    else:
        scored = test_set.withColumn("predicted_ms", F.lit(0.0))
    errors = scored.agg(
        F.avg(F.abs(F.log1p("predicted_ms") - F.col("label"))).alias("error"),
        F.avg(F.abs(F.lit(stats["median"]) - F.col("label"))).alias("baseline_error"),
    )
    predictions = scored.select("request_id", "actual_ms", "predicted_ms")
    return EvaluationResult(predictions, errors.first().asDict())


def train_failure(log: DataFrame, test_from: date, model_path: str) -> EvaluationResult:
    """Train a failure classifier on queries started before ``test_from``, and score the rest.

    Without training data, no model is saved and every risk is 0.
    """
    end_messages = get_request_messages(
        log.filter(all_not_null("logged_at")), [COUNT], END_ROLES
    )
    outcomes = end_messages.groupBy("request_id").agg(
        F.bool_or(has_role("failure")).alias("failed")
    )
    labelled = outcomes.withColumn("label", F.col("failed").cast("double"))
    is_training = before(test_from)
    examples, stats = write_scratch(
        extract_query_features(log).join(labelled, "request_id"),
        training=F.count_if(is_training),
        test_failure_rate=F.avg(F.when(~is_training, F.col("label"))),
    )
    test_set = examples.filter(~is_training)
    if stats["training"]:
        estimator = LogisticRegression(regParam=_REG_PARAM, family="binomial")
        estimator.fit(examples.filter(is_training)).save(model_path)
        scored = score_failure(test_set, model_path)
    else:
        scored = test_set.withColumn("failure_risk", F.lit(0.0))
    roc_auc = None
    if stats["test_failure_rate"] not in (None, 0.0, 1.0):
        roc_auc = BinaryClassificationEvaluator(
            rawPredictionCol="failure_risk"
        ).evaluate(scored)
    return EvaluationResult(
        scored.select("request_id", "failed", "failure_risk"), {"roc_area": roc_auc}
    )
