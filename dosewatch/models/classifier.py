"""Train, persist and apply the logistic regression models used for risk scoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from dosewatch.sources.releases import Releases

# Maps feature names to SQL expressions, which must not evaluate to null.
Features = Mapping[str, str]

_MODEL_NAME = "model"


def train_risk_model(
    examples: DataFrame, features: Features, label_col: str
) -> PipelineModel:
    """Train a lightly regularised logistic regression model.

    One low-weight, all-zero example per class acts as a prior, so the model is defined even if a
    class is missing or the training set is empty.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.1D AS weight", *(f"0D AS {name}" for name in features)
    )
    observed = examples.selectExpr(
        f"double({label_col}) AS label", "1D AS weight", *_feature_columns(features)
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LogisticRegression(
        family="binomial", weightCol="weight", regParam=1e-3
    )
    return PipelineModel(
        [assembler, regression.fit(assembler.transform(observed.union(prior)))]
    )


def with_risk(df: DataFrame, model: PipelineModel, features: Features) -> DataFrame:
    """Add the predicted probability of the positive class as `risk`."""
    scored = model.transform(df.selectExpr("*", *_feature_columns(features)))
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("risk"))


def save_model(model: PipelineModel, releases: Releases) -> None:
    """Publish the model as a new release."""
    with releases.draft() as release:
        model.save(release.child(_MODEL_NAME).path)


def load_model(releases: Releases) -> PipelineModel:
    """Load the model from the latest release."""
    return PipelineModel.load(releases.latest().child(_MODEL_NAME).path)


def _feature_columns(features: Features) -> list[str]:
    return [f"double({expression}) AS {name}" for name, expression in features.items()]
