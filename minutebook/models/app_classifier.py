"""Classify pull requests by app from their title and description.

The model is complement naive Bayes (Rennie et al., 2003) on binary bag-of-words features. It is
robust to class imbalance and label noise. Training is a single aggregation of integer counts, so
the result is deterministic regardless of partitioning.
"""

import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    try_divide,
    when,
)

from minutebook.periods import start_of_day_utc
from minutebook.sinks.store import Store


def with_split(pull_requests: DataFrame, train_before: date) -> DataFrame:
    """Assign labelled pull requests to ``train`` if created before the cutoff, else ``test``."""
    split = (
        when(col("app_label").isNull(), "unlabelled")
        .when(col("created_at") < start_of_day_utc(train_before), "train")
        .otherwise("test")
    )
    return pull_requests.withColumn("split", split)


def _with_words(df: DataFrame) -> DataFrame:
    text = lower(concat_ws(" ", "title", "body"))
    return df.withColumn("words", regexp_extract_all(text, lit(r"[\p{L}\p{N}_]+"), 0))


def train(labelled: DataFrame, num_features: int = 2**14) -> PipelineModel | None:
    """Train a model on pull requests with an ``app_label``, or return None if there are none.

    Words are hashed into ``num_features`` buckets, which bounds the model size per app.
    """
    indexer = StringIndexer(inputCol="app_label", outputCol="label").fit(labelled)
    if not indexer.labels:
        return None
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    # Spread one pseudocount across all buckets so that empty buckets cannot dominate a rare class.
    naive_bayes = NaiveBayes(modelType="complement", smoothing=1 / num_features)
    classifier = naive_bayes.fit(
        hashing_tf.transform(_with_words(indexer.transform(labelled)))
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_app", labels=indexer.labels
    )
    return PipelineModel([hashing_tf, classifier, decoder])


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_app``, using only the pull request's title and body."""
    if model is None:
        return df.withColumn("predicted_app", lit(None).cast("string"))
    return model.transform(_with_words(df)).select(*df.columns, "predicted_app")


def classify_pull_requests(
    pull_requests: DataFrame, train_before: date, store: Store
) -> DataFrame:
    """Train, save and reload a model, then save its predictions and test accuracy."""
    dataset = with_split(pull_requests, train_before)
    model = train(dataset.where("split = 'train'"))
    model_path = None
    if model is not None:
        model_path = store.path(f"app_models/{uuid.uuid4().hex}")
        model.save(model_path)
        model = PipelineModel.load(model_path)
    predictions = predict(model, dataset).select(
        "number", "split", "predicted_app", "app_label"
    )
    saved_predictions = store.save("app_predictions", predictions)
    correct_count = count_if(col("predicted_app") == col("app_label"))
    metrics = saved_predictions.where("split = 'test'").agg(
        count("*").alias("test_rows"),
        try_divide(correct_count, count("*")).alias("accuracy"),
        lit(model_path).cast("string").alias("model_path"),
    )
    store.save("app_accuracy", metrics)
    return saved_predictions.drop("app_label")
