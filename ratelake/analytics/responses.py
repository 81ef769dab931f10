"""Service health and data quality analytics derived from API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions import documents
from ratelake.functions.utc import hour_start
from ratelake.plans import transforms
from ratelake.schemas import RATES, Endpoint
from ratelake.sources.landing import is_accepted, validate_responses

LOADABLE_STATUSES = ("ok", "partial")


def with_status(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Add `endpoint`, `status` and `tickers` to responses.

    The status is the document's validation error, if any; otherwise 'partial' for rates with a
    non-numeric measure that will load as null; otherwise 'ok'. A timestamp that maps to no valid
    date does not count as a document error, although ingestion has to quarantine the response.
    """
    status = F.when(F.col("reason") != documents.INVALID_TIMESTAMP, F.col("reason"))
    if endpoint.has_timestamp:
        status = status.when(
            documents.has_unreadable_measure("body", endpoint), "partial"
        )
    return validate_responses(responses, endpoint).select(
        F.lit(endpoint.name).alias("endpoint"),
        *responses.columns,
        status.otherwise("ok").alias("status"),
        "tickers",
    )


def detect_schema_drift(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Report fields dropped by the endpoint's fixed schema, with counts and first and last dates."""

    def find_undeclared_fields(
        level: str, actual_fields: Column, declared_fields: list[str]
    ) -> Column:
        extra_fields = F.coalesce(
            F.array_except(actual_fields, F.lit(declared_fields)), F.array()
        )
        label = F.lit(level).alias("level")
        return F.transform(
            extra_fields, lambda field: F.struct(label, field.alias("field"))
        )

    undeclared_fields = F.concat(
        find_undeclared_fields(
            "document", F.json_object_keys("body"), endpoint.document.names
        ),
        find_undeclared_fields(
            "entry", documents.entry_field_names("body", endpoint), endpoint.entry.names
        ),
    )
    is_parseable = documents.is_json_object("body")
    return (
        responses.select(
            "request_date", F.inline(F.when(is_parseable, undeclared_fields))
        )
        .groupBy(F.lit(endpoint.name).alias("endpoint"), "level", "field")
        .agg(
            F.count("*").alias("responses"),
            F.min("request_date").alias("first_date"),
            F.max("request_date").alias("last_date"),
        )
    )


def summarize_hourly_health(responses: DataFrame) -> DataFrame:
    """Count failures by type per `endpoint` and UTC hour. Supports batch and streaming input."""
    status = F.col("http_status")
    failure_conditions = {
        "timeouts": status.isNull(),
        "http_errors": status != 200,
        "bad_bodies": (status == 200) & ~documents.is_success_response("body"),
    }
    flagged = responses.select(
        "endpoint",
        hour_start("fetched_at").alias("hour_start"),
        *(condition.alias(name) for name, condition in failure_conditions.items()),
    )
    hourly_counts = flagged.groupBy("endpoint", "hour_start").agg(
        F.count("*").alias("responses"),
        *(F.count_if(name).alias(name) for name in failure_conditions),
    )
    return hourly_counts.withColumn(
        "failure_share", sum(map(F.col, failure_conditions)) / F.col("responses")
    )


def find_failed_requests(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Find requests that must be retried because they have no loadable response, with the latest
    response's failure reason."""
    sort_key = F.struct("fetched_at", "response_id")
    requests = (
        validate_responses(responses, endpoint)
        .groupBy("request_date", "batch_id")
        .agg(
            F.bool_or(is_accepted()).alias("loaded"),
            F.count("*").alias("responses"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max_by("http_status", sort_key).alias("http_status"),
            F.max_by("reason", sort_key).alias("reason"),
        )
    )
    failed_requests = requests.filter(~F.col("loaded")).drop("loaded")
    return failed_requests.select(
        F.lit(endpoint.name).alias("endpoint"), *failed_requests.columns
    )


def detect_rate_revisions(responses: DataFrame) -> DataFrame:
    """Find tickers 'added', 'dropped' or 'revised' between the first and last accepted responses,
    for each batch and day that has more than one.

    Only these two documents are parsed per group, regardless of how often it was fetched.
    """
    group_keys = ["batch_id", "dt_partition"]
    sort_key = F.struct("fetched_at", "response_id")
    response = F.struct("response_id", "body")
    first_and_last = (
        validate_responses(responses, RATES)
        .filter(is_accepted())
        .groupBy(group_keys)
        .agg(
            F.min_by(response, sort_key).alias("first"),
            F.max_by(response, sort_key).alias("last"),
        )
        .filter(F.col("first.response_id") != F.col("last.response_id"))
    )
    versions = first_and_last.select(
        *group_keys,
        F.col("first.response_id").alias("first_response_id"),
        F.col("last.response_id").alias("last_response_id"),
        F.posexplode(F.array("first.body", "last.body")).alias("is_last", "body"),
    )
    entries = transforms.explode_entries(
        transforms.parse_documents(versions, RATES), "quote"
    )
    is_last = F.col("is_last") == 1
    rate = F.col("quote.rate")
    tickers = entries.groupBy(
        *group_keys, "name", "first_response_id", "last_response_id"
    ).agg(
        F.max(F.when(~is_last, rate)).alias("first_rate"),
        F.max(F.when(is_last, rate)).alias("last_rate"),
        F.bool_and(is_last).alias("is_new"),
        F.bool_and(~is_last).alias("is_gone"),
    )
    change_type = (
        F.when(F.col("is_new"), "added")
        .when(F.col("is_gone"), "dropped")
        .when(~F.col("first_rate").eqNullSafe(F.col("last_rate")), "revised")
    )
    return (
        tickers.withColumn("change", change_type)
        .dropna(subset=["change"])
        .drop("is_new", "is_gone")
    )
