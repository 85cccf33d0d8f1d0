"""Predict charge-off probability with logistic regression on features known at loan origination."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import grade_rank
from loanloom.layout import ORIGIN_COLUMNS
from loanloom.operators.ingest import typed_records
from loanloom.sources import tables
from loanloom.sources.scratch import create_scratch_folder, staged

FIRST_TEST_MONTH = date(2022, 1, 1)

_LOAN_FIELDS = ("int_rate", "term", "grade", "loan_amt")
_BORROWER_FIELDS = (
    "annual_income",
    "home_ownership",
    "dti",
    "inquiries",
    "revolving_use",
)

# Maps each feature to (lower bound, default, upper bound). Nulls are imputed with the default, and clipping
# keeps typos and misaligned values from distorting the fit. Every saved model depends on these values.
_FEATURES = {
    "int_rate": (0, 12, 40),
    "term": (12, 36, 84),
    "grade_rank": (1, 3, 7),
    "ln(loan_amt)": (6, 9.5, 12),
    "ln(annual_income)": (9, 11, 13.5),
    "int(upper(home_ownership) = 'RENT')": (0, 0, 1),
    "dti": (0, 18, 60),
    "inquiries": (0, 0, 6),
    "revolving_use": (0, 50, 120),
}


def _feature_array() -> Column:
    feature_exprs = (
        f"least(greatest(coalesce(double({feature}), {default}), {lower_bound}), {upper_bound})"
        for feature, (lower_bound, default, upper_bound) in _FEATURES.items()
    )
    return F.expr(f"array({', '.join(feature_exprs)})")


def build_examples(
    lines: DataFrame, first_test_month: date = FIRST_TEST_MONTH
) -> DataFrame:
    """Return the origin columns, ``label``, ``data_split`` and ``inputs`` for records with an issue month and a rate.

    Closed loans issued before ``first_test_month`` form the training set; the other closed loans form the test set.
    """
    records = typed_records(
        lines, "issue_month", "loan_status", *_LOAN_FIELDS, *_BORROWER_FIELDS
    )
    labeled_df = records.where(
        "issue_month IS NOT NULL AND int_rate IS NOT NULL"
    ).withColumns(
        {
            "label": F.expr(
                "CASE loan_status WHEN 'Charged Off' THEN 1 WHEN 'Fully Paid' THEN 0 END"
            ),
            "grade_rank": grade_rank("upper(grade)"),
        }
    )
    is_training_period = F.col("issue_month") < first_test_month
    split = (
        F.when(F.isnull("label"), "open")
        .when(is_training_period, "train")
        .otherwise("test")
    )
    return labeled_df.select(
        *ORIGIN_COLUMNS,
        "label",
        split.alias("data_split"),
        _feature_array().alias("inputs"),
    )


def train(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a model on the training split, or return None if the split does not contain both classes."""
    train_df = examples.where("data_split = 'train'")
    if not train_df.selectExpr("min(label) < max(label)").first()[0]:
        return None
    regression = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50)
    return regression.fit(
        train_df.select("label", array_to_vector("inputs").alias("features"))
    )


def score(examples: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Replace ``inputs`` with the predicted charge-off ``probability``, which is null if ``model`` is None."""
    passthrough_columns = [name for name in examples.columns if name != "inputs"]
    if model is None:
        return examples.selectExpr(*passthrough_columns, "double(NULL) AS probability")
    scored_df = model.transform(
        examples.withColumn("features", array_to_vector("inputs"))
    )
    return scored_df.select(
        *passthrough_columns, vector_to_array("probability")[1].alias("probability")
    )


def train_and_score(
    lines: DataFrame, model_path: str, first_test_month: date = FIRST_TEST_MONTH
) -> DataFrame:
    """Train on closed loans issued before the test period, save the model to a new path, and score every example."""
    examples = staged(build_examples(lines, first_test_month))
    model = train(examples)
    if model is not None:
        model.save(model_path)
    return score(examples, model)


def score_with_saved_model(lines: DataFrame, model_path: str) -> DataFrame:
    """Score records from new files with a saved model, without retraining."""
    return score(
        build_examples(lines).select(*ORIGIN_COLUMNS, "inputs"),
        LogisticRegressionModel.load(model_path),
    )


def charge_off_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the charge-off probability of the loans in the exports, training on those issued before 2022."""
    return train_and_score(
        tables.loan_feed(spark, data_dir),
        f"{create_scratch_folder(spark, 'charge-off')}/model",
    )
