"""DataFrame helpers for unions, unpivoting and normalising missing values."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipmeter.functions.casts import nan_to_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_literals(values: Iterable[str | int]) -> Column:
    """Explode a small list of literals, repeating each input row once per value."""
    return F.explode(F.lit(list(values)))


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot features into rows of `keep`, `feature` and its string value as `level_name`.

    Grouping these rows profiles all features in a single scan.
    """
    string_cols = [F.col(feature).cast("string").alias(feature) for feature in features]
    return df.select(*keep, *string_cols).unpivot(
        list(keep), list(features), "feature", "level_name"
    )


def unpivot_metrics(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into `metric` and `metric_value`, keeping all original columns."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).cast("double").alias("metric_value"),
        )
        for name in metrics
    ]
    return df.select("*", F.inline(F.array(*metric_structs)))


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_to_null(name) for name in double_cols})
