"""Cluster complexes into market segments by price level, flat size and build year."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, avg, col, lit, stddev_pop

from flatledger.functions.housing import log_price_per_m2
from flatledger.market.sales import COMPLEX_KEY, get_sales_with_complex
from flatledger.runtime import run_concurrently
from flatledger.sources.scratch import materialize

FEATURES = ("avg_log_price", "avg_area", "avg_build_year")

# A standard deviation below this fraction of the mean is rounding error on a constant feature.
_STDDEV_TOLERANCE = 1e-12


def cluster_complexes(
    trades: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each complex's mean features and its ``segment``, numbered by ascending price.

    Segments come from k-means on the standardised features. K-means can converge to a poor local
    optimum, so it is run with ``num_runs`` seeds and the lowest-cost model is kept.
    """
    profiles = materialize(
        get_sales_with_complex(trades)
        .where(col("build_year") > 0)
        .groupBy(*COMPLEX_KEY)
        .agg(
            avg(log_price_per_m2()).alias("avg_log_price"),
            avg("area").alias("avg_area"),
            avg("build_year").alias("avg_build_year"),
        ),
        "profiles",
    )
    count, *feature_stats = profiles.agg(
        F.count("*"), *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    if count == 0:
        return profiles.withColumn("segment", lit(0))

    scaled_cols = [
        _standardise(name, *stats) for name, stats in zip(FEATURES, feature_stats)
    ]
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled_cols)))
    fit_tasks = (
        partial(
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit, features_df
        )
        for seed in range(num_runs)
    )
    best_model = min(
        run_concurrently(trades.sparkSession, *fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )

    clustered = best_model.transform(features_df)
    avg_prices = dict(clustered.groupBy("prediction").avg("avg_log_price").collect())
    clusters_by_price = sorted(
        avg_prices, key=lambda cluster: (avg_prices[cluster], cluster)
    )
    segment = array_position(lit(clusters_by_price), col("prediction")) - 1
    return clustered.select(*profiles.columns, segment.cast("int").alias("segment"))


def _standardise(name: str, mean: float, stddev: float) -> Column:
    has_variance = stddev > _STDDEV_TOLERANCE * max(abs(mean), 1.0)
    return (col(name) - mean) / stddev if has_variance else lit(0.0)
