"""Reports on model inputs: the train/test split, one-hot encoding and feature drift."""

from pyspark.sql import DataFrame, SparkSession

from tipmeter.operators import drift, holdout, vocabulary
from tipmeter.queries import inputs
from tipmeter.queries.predictions import request_features


def temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of each service's training and test sets and of their tipped subsets."""
    return inputs.load_holdout(spark, data_dir).sizes()


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the category levels per service and model stage, with their feature vector indices."""
    return vocabulary.build_feature_vocabulary(inputs.load_holdout(spark, data_dir).fit)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode trips as unscaled numeric and one-hot features, leaving unseen levels at zero."""
    training_df = inputs.table(spark, data_dir)
    vocabulary_df = vocabulary.build_feature_vocabulary(
        holdout.temporal_holdout(training_df).fit
    )
    return vocabulary.encode_trips(training_df, vocabulary_df)


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-vocabulary levels in test trips and requests, which the models ignore."""
    splits = inputs.load_holdout(spark, data_dir)
    vocabulary_df = vocabulary.build_feature_vocabulary(splits.fit)
    requests_df = request_features(spark, data_dir)
    return vocabulary.count_unseen_levels(
        vocabulary_df, test=splits.test, request=requests_df
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test months."""
    return drift.feature_drift(inputs.table(spark, data_dir))
