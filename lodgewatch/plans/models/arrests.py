"""Predict the probability that a report leads to an arrest, using logistic regression on offence features.

No victim or geographic features are used.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.plans.inputs import JobInputs, output_path
from lodgewatch.plans.typed.transforms import build_typed_crimes
from lodgewatch.scratch import materialize

FIRST_SCORED_DAY = date(2023, 7, 1)

FEATURE_EXPRESSIONS = {
    "offence": "crime_code",
    "serious": "serious",
    "several_offences": "crm_cd_2 IS NOT NULL",
    "premises": "premis_cd",
    "weapon": "weapon_used_cd",
    "armed": "weapon_used_cd IS NOT NULL",
    "time_of_day": "hour(occur_timestamp) div 6",
    "delay": "floor(log2(1 + greatest(datediff(reported_on, date(occur_timestamp)), 0)))",
}
NUM_HASHED_FEATURES = 2**13

# Training runs until the loss converges. Reaching this limit raises an error.
MAX_ITERATIONS = 10_000

# L2 regularization strength, expressed as an equivalent number of reports.
PRIOR_REPORTS = 5


def score_arrests(
    crimes: DataFrame,
    cutoff_date: date,
    model_path: str,
    num_features: int = NUM_HASHED_FEATURES,
) -> DataFrame:
    """Train on bronze reports before `cutoff_date` and return the rest with a `probability` and the `arrested` label.

    Identical training rows are aggregated into weights, so cost scales with the distinct feature combinations.
    The model is saved to `model_path` and reloaded for scoring.
    """
    reports = (
        build_typed_crimes(crimes, keep=["crm_cd_2", "premis_cd", "weapon_used_cd"])
        .dropna(subset=["status", "occur_timestamp"])
        .selectExpr(
            "id_crime",
            "status = 'AR' AS arrested",
            f"date(occur_timestamp) >= date'{cutoff_date}' AS scored",
            *(
                f"string({expr}) AS {name}"
                for name, expr in FEATURE_EXPRESSIONS.items()
            ),
        )
    )
    reports = materialize(reports, "facts")
    train_df = reports.filter("NOT scored")
    scoring_df = reports.filter("scored")
    if not (train_count := train_df.count()):
        return scoring_df.selectExpr(
            "id_crime", "arrested", "double(NULL) AS probability"
        )

    hasher = FeatureHasher(
        inputCols=list(FEATURE_EXPRESSIONS),
        outputCol="features",
        numFeatures=num_features,
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_REPORTS / train_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(
        hasher.transform(
            train_df.groupBy(
                *FEATURE_EXPRESSIONS, F.expr("double(arrested) AS label")
            ).count()
        )
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The arrest model did not converge in {MAX_ITERATIONS} iterations."
        )
    # Reload the model: a freshly trained one references its session, which cannot always be serialized to executors.
    model.write().overwrite().save(model_path)
    model = LogisticRegressionModel.load(model_path)
    # Round off floating-point noise that depends on task completion order.
    probability = F.round(vector_to_array("probability")[1], 4).alias("probability")
    return model.transform(hasher.transform(scoring_df)).select(
        "id_crime", "arrested", probability
    )


def arrest_outcome_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of clearance by arrest for each report from July 2023 onwards."""
    model_path = output_path(spark, output_dir, "arrest_model")
    return score_arrests(
        JobInputs(spark, data_dir).crimes, FIRST_SCORED_DAY, model_path
    )
