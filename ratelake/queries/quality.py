"""Data quality checks for API responses and data lake layers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.analytics import health, responses
from ratelake.plans import screening
from ratelake.plans.lake import Lake
from ratelake.schemas import ENDPOINTS, RATES
from ratelake.sources.dataset import read_quotes, read_refined, read_responses


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a status to every response from both endpoints and quarantine unloadable ones."""
    lake = Lake.scratch(spark)
    status_dfs = (
        screening.screen_responses(
            lake, read_responses(spark, data_dir, endpoint), endpoint
        )
        for endpoint in ENDPOINTS
    )
    return reduce(DataFrame.unionByName, status_dfs)


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response fields missing from the declared schemas and when they first appeared."""
    drift_dfs = (
        responses.detect_schema_drift(read_responses(spark, data_dir, e), e)
        for e in ENDPOINTS
    )
    return reduce(DataFrame.unionByName, drift_dfs)


def unloaded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests to either endpoint with no loadable response, and the failure reason."""
    failed_dfs = (
        responses.find_failed_requests(read_responses(spark, data_dir, e), e)
        for e in ENDPOINTS
    )
    return reduce(DataFrame.unionByName, failed_dfs)


def rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers and rates that changed between the first and last response for a day."""
    return responses.detect_rate_revisions(read_responses(spark, data_dir, RATES))


def reported_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between the API's reported daily change and the close-to-close change."""
    return health.audit_change_pct(read_quotes(spark, data_dir))


def plan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending backfill job for each calendar day."""
    return health.plan_backfill(
        read_responses(spark, data_dir, RATES),
        read_quotes(spark, data_dir),
        read_refined(spark, data_dir),
    )


def reconcile_raw_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and refined layers on the dates present in both."""
    return health.reconcile_rates(
        read_quotes(spark, data_dir), read_refined(spark, data_dir)
    )


def quote_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all raw quotes and return one row per quarantined quote and violated rule."""
    tables = screening.screen_quotes(Lake.scratch(spark), read_quotes(spark, data_dir))
    return tables.quarantine.read().select(
        "quote_id", F.explode("rules").alias("rule"), "name"
    )


def refined_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure by day: null, zero and negative counts, plus min, median and max."""
    return health.profile_measures(read_refined(spark, data_dir))


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load latency and duplicate counts for each day's quotes."""
    return health.summarize_load_latency(read_quotes(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each coin's history and count the days attributable to missed loads."""
    return health.find_coverage_gaps(read_refined(spark, data_dir))


def stale_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days in which a coin's rate was unchanged."""
    return health.find_stale_runs(read_refined(spark, data_dir))


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates that differ from the centered seven-day median by more than a factor of four."""
    return health.find_rate_outliers(read_refined(spark, data_dir))
