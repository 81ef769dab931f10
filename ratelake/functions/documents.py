"""Parse and validate the quote service's JSON response bodies inside the JVM.

Bodies are validated against the JSON standard and the endpoint's schema. If a map contains a
duplicate ticker, only its last entry is used.

Each function takes the name of the response body column. The larger expressions are slow to
build and streaming jobs need them for every micro-batch, so they are cached.
"""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from ratelake.functions.arrays import deduplicate_map_entries, let
from ratelake.schemas import STRING, Endpoint, build_struct

INVALID_TIMESTAMP = "undatable"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_ANY_VALUE = VariantType()
_ANY_OBJECT = StructType()
_NUMERIC_OR_NULL_TYPE_PATTERN = "^(BIGINT|DECIMAL|DOUBLE|VOID)"
# Integers too large for a BIGINT are parsed as decimals.
_INTEGER_TYPE_PATTERN = r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$"

# Minimum and maximum epoch seconds in Spark's supported date range (years 1 to 9999).
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


@cache
def verdict(body: str, endpoint: Endpoint) -> Column:
    """Validate a response body without parsing its measures.

    Returns a struct of `reason`, `tickers` and `timestamp`. `reason` is null for a loadable body,
    otherwise the first rejection reason that applies:

    - malformed: not a JSON object, or its map has values other than objects and nulls
    - api_error: `success` is not true, or the map is missing
    - empty: the map has no entries
    - no_timestamp: a rates document without integer epoch seconds
    - undatable: otherwise valid, but the timestamp is outside years 1 to 9999, so it has no date
    """

    def validate(summary: Column) -> Column:
        reason = (
            F.when(summary.isNull(), "malformed")
            .when(~summary["success"] | summary["tickers"].isNull(), "api_error")
            .when(summary["tickers"] == 0, "empty")
        )
        if endpoint.has_timestamp:
            reason = reason.when(~summary["has_seconds"], "no_timestamp")
            reason = reason.when(summary["timestamp"].isNull(), INVALID_TIMESTAMP)
        has_valid_payload = F.coalesce(reason == INVALID_TIMESTAMP, F.lit(True))
        return F.struct(
            reason.alias("reason"),
            F.when(has_valid_payload, summary["tickers"]).otherwise(0).alias("tickers"),
            F.when(reason.isNull(), summary["timestamp"]).alias("timestamp"),
        )

    return let(_parse_response_summary(body, endpoint), validate)


@cache
def parse(body: str, endpoint: Endpoint) -> Column:
    """Parse a body with the endpoint's fixed schema, converting its map to an `entries` array.

    Undeclared fields are ignored. Missing fields and fields of the wrong type are null.
    """
    header_fields = [
        name for name in endpoint.document.names if name != endpoint.map_field
    ]

    def with_entries(document: Column) -> Column:
        entries = _entries(document[endpoint.map_field], body, endpoint, endpoint.entry)
        return F.struct(
            *(document[name].alias(name) for name in header_fields),
            entries.alias("entries"),
        )

    return let(F.from_json(body, endpoint.document, _STRICT_JSON_OPTIONS), with_entries)


@cache
def has_unreadable_measure(body: str, endpoint: Endpoint) -> Column:
    """Check whether any entry of a loadable body has a non-numeric measure, such as a string."""
    matches_schema = _parse_json_strict(
        body, _map_field_schema(endpoint, endpoint.entry)
    ).isNotNull()
    variant_schema = build_struct(**dict.fromkeys(endpoint.entry.names, _ANY_VALUE))

    def has_non_numeric_field(entry: Column) -> Column:
        field_types = (
            F.schema_of_variant(entry["value"][name]) for name in variant_schema.names
        )
        return F.coalesce(
            reduce(or_, (~t.rlike(_NUMERIC_OR_NULL_TYPE_PATTERN) for t in field_types)),
            F.lit(False),
        )

    return ~matches_schema & F.exists(
        _parse_entries(body, endpoint, variant_schema), has_non_numeric_field
    )


def is_json_object(body: str) -> Column:
    return _parse_json_strict(body, _ANY_OBJECT).isNotNull()


def is_success_response(body: str) -> Column:
    """Check whether the body is a JSON object whose `success` is true. Never returns null."""
    return _is_true(
        _parse_json_strict(body, build_struct(success=_ANY_VALUE))["success"]
    )


@cache
def entry_field_names(body: str, endpoint: Endpoint) -> Column:
    """Return the distinct field names across all map entries of a JSON object body."""
    entries = _parse_entries(body, endpoint, MapType(STRING, STRING))
    names = F.transform(entries, lambda entry: F.map_keys(entry["value"]))
    return F.array_distinct(F.flatten(F.array_compact(names)))


def _parse_json_strict(body: str, schema: StructType) -> Column:
    """Parse the body, returning null unless it is exactly one JSON object matching `schema`.

    Spark's parser stops after the first value. To detect trailing content, the body is wrapped in
    an array between two sentinels, which must end up directly on either side of the parsed value.
    The sentinel is the body's own hash, so the body cannot contain it.
    """
    documents_type = ArrayType(StructType([*schema, *build_struct(_seal=STRING)]))
    envelope_schema = build_struct(documents=documents_type, unreadable=STRING)

    def parse_with_sentinels(sentinel: Column) -> Column:
        sentinel_json = F.concat(F.lit('{"_seal":"'), sentinel, F.lit('"}'))
        envelope_json = F.concat(
            F.lit('{"documents":['),
            sentinel_json,
            F.lit(","),
            body,
            F.lit(","),
            sentinel_json,
            F.lit("]}"),
        )

        def unwrap_if_valid(envelope: Column) -> Column:
            first, document, last = (
                F.get(envelope["documents"], index) for index in range(3)
            )
            is_well_formed = envelope["unreadable"].isNull() & (
                F.size(envelope["documents"]) == 3
            )
            return F.when(
                is_well_formed
                & (first["_seal"] == sentinel)
                & (last["_seal"] == sentinel),
                document,
            )

        return let(
            F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS),
            unwrap_if_valid,
        )

    return let(F.sha2(body, 256), parse_with_sentinels)


def _parse_response_summary(body: str, endpoint: Endpoint) -> Column:
    """Return a (`success`, `has_seconds`, `timestamp`, `tickers`) struct, or null if malformed."""

    def parse_body(entry_type: DataType) -> Column:
        header_schema = build_struct(success=_ANY_VALUE, timestamp=_ANY_VALUE)
        return _parse_json_strict(
            body, StructType([*header_schema, *_map_field_schema(endpoint, entry_type)])
        )

    def summarize(document: Column) -> Column:
        tickers = F.array_distinct(F.map_keys(document[endpoint.map_field]))
        return F.struct(
            _is_true(document["success"]).alias("success"),
            _is_integer(document["timestamp"]).alias("has_seconds"),
            _parse_epoch_seconds(document["timestamp"]).alias("timestamp"),
            F.array_size(tickers).alias("tickers"),
        )

    def has_valid_entries_after_dedup(document: Column) -> Column:
        return F.forall(
            deduplicate_map_entries(document[endpoint.map_field]),
            lambda entry: F.coalesce(
                _variant_to_json(entry["value"]).startswith("{"), F.lit(True)
            ),
        )

    return F.coalesce(
        let(
            parse_body(_ANY_OBJECT), lambda doc: F.when(doc.isNotNull(), summarize(doc))
        ),
        let(
            parse_body(_ANY_VALUE),
            lambda doc: F.when(has_valid_entries_after_dedup(doc), summarize(doc)),
        ),
    )


def _parse_entries(body: str, endpoint: Endpoint, entry_type: DataType) -> Column:
    return _entries(_parse_map(body, endpoint, entry_type), body, endpoint, entry_type)


def _entries(
    parsed_map: Column, body: str, endpoint: Endpoint, entry_type: DataType
) -> Column:
    """Return the last entry for each key of a parsed map.

    A single non-object entry makes Spark drop the whole map. Only in that case is the body
    reparsed entry by entry.
    """
    fallback_entries = F.transform(
        deduplicate_map_entries(_parse_map(body, endpoint, _ANY_VALUE)),
        lambda e: e.withField(
            "value",
            F.from_json(_variant_to_json(e["value"]), entry_type, _STRICT_JSON_OPTIONS),
        ),
    )
    return F.coalesce(deduplicate_map_entries(parsed_map), fallback_entries)


def _parse_map(body: str, endpoint: Endpoint, entry_type: DataType) -> Column:
    return F.from_json(
        body, _map_field_schema(endpoint, entry_type), _STRICT_JSON_OPTIONS
    )[endpoint.map_field]


def _map_field_schema(endpoint: Endpoint, entry_type: DataType) -> StructType:
    return build_struct(**{endpoint.map_field: MapType(STRING, entry_type)})


def _variant_to_json(value: Column) -> Column:
    return F.when(~F.is_variant_null(value), F.to_json(value))


def _is_true(value: Column) -> Column:
    return F.to_json(value).eqNullSafe("true")


def _is_integer(value: Column) -> Column:
    return F.coalesce(
        F.schema_of_variant(value).rlike(_INTEGER_TYPE_PATTERN), F.lit(False)
    )


def _parse_epoch_seconds(value: Column) -> Column:
    seconds = F.when(F.schema_of_variant(value) == "BIGINT", value.cast("long"))
    return F.when(seconds.between(*_EPOCH_RANGE), F.timestamp_seconds(seconds))
