"""Helpers for training, persisting and applying Spark ML models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from clickpath.functions.times import today
from clickpath.sources import files

_NUM_HASHED_FEATURES = 4096


def default_cutoff() -> date:
    """Return the date one week ago. Models train before the cutoff and predict from it onward."""
    return today() - timedelta(weeks=1)


def fit_classifier(examples: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit a logistic regression that predicts ``label`` from numeric and string columns.

    Feature hashing handles null and unseen strings without building a vocabulary.
    If either class is missing from the training data, the model predicts a constant score.
    """
    num_examples, num_positives = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        base_rate = (num_positives + 1) / (num_examples + 2)
        constant_scorer = SQLTransformer(
            statement=f"SELECT *, double({base_rate}) AS score FROM __THIS__"
        )
        return PipelineModel([constant_scorer])
    hasher = FeatureHasher(
        inputCols=[*feature_cols],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4)
    return Pipeline(stages=[hasher, regression]).fit(examples)


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score``, the classifier's predicted probability of label 1."""
    scored = model.transform(df)
    if "probability" in scored.columns:
        scored = scored.withColumn("score", vector_to_array(col("probability"))[1])
    return scored.select(*df.columns, "score")


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save the next model version, using a temporary path so partial writes are never visible."""
    temp_path = f"{files.TemporaryFolder(spark, model_dir).path}/model"
    model.save(temp_path)
    latest = files.find_last_match(spark, f"{model_dir}/version-*") or "version-0"
    files.rename(
        spark,
        temp_path,
        f"{model_dir}/version-{int(latest.rpartition('-')[2]) + 1:06d}",
    )


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest model version from ``model_dir``."""
    latest = files.find_last_match(spark, f"{model_dir}/version-*")
    if not latest:
        raise FileNotFoundError(f"no model in {model_dir}")
    return PipelineModel.load(latest)
