"""Queries that fit each model to the sales in an input data directory."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.models import forecast, hedonic, indexes, segments, valuation
from flatledger.sources.inputs import read_input


def mix_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a national monthly price index adjusted for the mix of complexes sold."""
    return indexes.fit_mix_adjusted_index(read_input(spark, data_dir, "apt_trade"))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quarterly price index per district from flats that sold more than once."""
    return indexes.fit_repeat_sales_index(read_input(spark, data_dir, "apt_trade"))


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of size, floor and building age on price."""
    return hedonic.hedonic_price_model(read_input(spark, data_dir, "apt_trade"))


def sale_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale prices for the latest six months using only earlier sales."""
    return valuation.backtest_valuation(read_input(spark, data_dir, "apt_trade")).rows


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each district's volume for the latest six months using only earlier sales."""
    return forecast.backtest_forecast(read_input(spark, data_dir, "apt_trade")).rows


def complex_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster complexes into five segments by price level, flat size and build year."""
    return segments.cluster_complexes(read_input(spark, data_dir, "apt_trade"))
