"""Named queries that run the audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from flatledger.audits import collection, identity, loads, quality, timeliness
from flatledger.sources.inputs import read_feed, read_input, read_inputs, read_responses


def fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch coverage and stored row counts for every district and requested month."""
    districts, trades = read_inputs(spark, data_dir, "districts", "apt_trade")
    return collection.fetch_coverage(districts, read_responses(spark, data_dir), trades)


def refetch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales added and removed between fetches of the same district and month."""
    return collection.refetch_diff(read_responses(spark, data_dir))


def withdrawn_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List previously fetched sales that the API no longer returns."""
    return collection.withdrawn_sales(read_responses(spark, data_dir))


def key_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records by sale key, as a load into an empty table would."""
    return loads.key_dedup(read_feed(spark, data_dir))


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which sales an upsert would insert, update or leave unchanged."""
    raw = read_feed(spark, data_dir)
    trades = read_input(spark, data_dir, "apt_trade")
    return loads.upsert_change_feed(raw, trades)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts from the raw feed to the marts, per district."""
    raw, trades = read_inputs(spark, data_dir, "raw_trades", "apt_trade")
    return loads.load_reconciliation(raw, trades)


def attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each sale's deal type and broker location."""
    return loads.attribute_history(read_feed(spark, data_dir))


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from contract date to first load, per district and year."""
    return timeliness.reporting_lag(read_input(spark, data_dir, "apt_trade"))


def lookback_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving sales that lookback windows of different lengths would miss."""
    raw, trades = read_inputs(spark, data_dir, "raw_trades", "apt_trade")
    return timeliness.lookback_misses(raw, trades)


def summary_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly metrics as of each load date."""
    return timeliness.summary_vintages(read_input(spark, data_dir, "apt_trade"))


def volume_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final sales volume of months that are still receiving late data."""
    return timeliness.volume_nowcast(read_input(spark, data_dir, "apt_trade"))


def stored_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows with missing or implausible values, per district and year."""
    return quality.stored_quality_audit(read_input(spark, data_dir, "apt_trade"))


def price_correction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate sales caused by price corrections."""
    return quality.price_correction_candidates(read_input(spark, data_dir, "apt_trade"))


def complex_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complexes whose sales are split across multiple spellings of the same name."""
    return identity.complex_name_variants(read_input(spark, data_dir, "apt_trade"))


def complex_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster renamed complexes by their shared source complex IDs."""
    return identity.complex_identity_clusters(read_input(spark, data_dir, "apt_trade"))
