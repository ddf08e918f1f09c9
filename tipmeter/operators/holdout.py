"""Temporal train/test split of trips by month."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipmeter.functions.features import in_fit_months, in_test_months, is_tipped


@dataclass(frozen=True)
class Holdout:
    """The fit and test sets. The second-stage model uses only the tipped trips in each."""

    fit: DataFrame
    test: DataFrame

    @property
    def tipped_fit(self) -> DataFrame:
        return self.fit.where(is_tipped())

    @property
    def tipped_test(self) -> DataFrame:
        return self.test.where(is_tipped())

    def sizes(self) -> DataFrame:
        """Count rows in the four sets and the validation month for each service that has trips."""
        fit = self.fit.withColumn("is_test", F.lit(False))
        test = self.test.withColumn("is_test", F.lit(True))
        is_test = F.col("is_test")
        return (
            fit.unionByName(test)
            .groupBy("taxi_type")
            .agg(
                F.count_if(~is_test).alias("samples_train_valid"),
                F.count_if(F.col("month_split") == "valid").alias("samples_valid"),
                F.count_if(is_test).alias("samples_test"),
                F.count_if(~is_test & is_tipped()).alias("tipped_fit"),
                F.count_if(is_test & is_tipped()).alias("tipped_test"),
            )
            .withColumn("tip_rate_test", F.try_divide("tipped_test", "samples_test"))
        )


def temporal_holdout(trips: DataFrame) -> Holdout:
    """Split by source file month, so models are tested on later data than they were trained on."""
    return Holdout(fit=trips.where(in_fit_months()), test=trips.where(in_test_months()))
