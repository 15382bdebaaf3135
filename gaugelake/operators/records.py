"""Parse source JSON into validated rows of the raw table."""

import datetime
import operator
from collections.abc import Callable, Collection, Mapping
from functools import lru_cache, reduce
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.functions import documents
from gaugelake.functions.numbers import percentage
from gaugelake.functions.readings import split_flags
from gaugelake.functions.times import iso_to_epoch_ms, within_days
from gaugelake.operators.relational import with_columns_no_pushdown

Normalizer = Callable[[DataFrame], DataFrame]
Rules = Mapping[str, Column | str]

# Top-level source record keys that map to raw table columns.
SOURCE_FIELDS = ("station", "datatype", "value", "date", "attributes")

# Validation rules for normalized rows. A payload that is not a JSON object fails only the first rule.
RULES: Rules = MappingProxyType(
    {
        "record": "source_record IS NOT NULL",
        "station": "source_record IS NULL OR station_id <> ''",
        "datatype": "source_record IS NULL OR datatype <> ''",
        "value": "source_record IS NULL OR value IS NOT NULL",
        "date": "source_record IS NULL OR event_time_ms IS NOT NULL",
        "attributes": "source_record IS NULL OR attributes IS NOT NULL",
    }
)

# Raw table constraints that apply regardless of the normalizer. Each rule is named after its column.
_ROW_RULES: Rules = MappingProxyType(
    {
        "station_id": "station_id <> ''",
        "datatype": "datatype <> ''",
        "value": "value IS NOT NULL",
        "event_time_ms": "event_time_ms IS NOT NULL",
        "attributes": "size(attributes) = size(array_compact(attributes)) AND attributes IS NOT NULL",
        "source_record": "document IS NOT NULL",
        "ingestion_ts": "ingestion_ts IS NOT NULL",
    }
)

# Fast path for nearly all records: a flat object with unescaped strings, an integer value and possibly null flags.
_UNESCAPED_STRING_PATTERN = r'"[^"\\\x00-\x1f]*"'
_JSON_MEMBER_PATTERN = rf'(?:"value": ?-?(?:0|[1-9]\d*)|"attributes": ?null|(?!"value"){_UNESCAPED_STRING_PATTERN}: ?{_UNESCAPED_STRING_PATTERN})'
_FLAT_RECORD_PATTERN = rf'\A\{{(?:{_JSON_MEMBER_PATTERN}(?:, ?(?=")|\}}\z)){{1,32}}+\z'


def normalize(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the raw table's columns, parsed from the JSON in ``payload``.

    Flags become an array, the date becomes epoch milliseconds and ``source_record`` holds the original
    payload. A missing or invalid field yields null, and anything but a JSON object yields all nulls.

    Fields of flat records are extracted with string functions, at a fraction of the cost of the typed
    JSON parsing used for all other records.
    """
    classified_df = records.withColumn(
        "_flat", F.col(payload).rlike(_FLAT_RECORD_PATTERN)
    )
    parsed_df = documents.with_document(
        classified_df, F.when(~F.col("_flat"), F.col(payload))
    )
    json_fields, typed_fields, output_columns = _build_normalization_projections(
        records.sparkSession, payload
    )
    typed_df = (
        parsed_df.withColumns(json_fields)
        .withColumns(typed_fields)
        .drop("_flat", "_spelling", "document")
    )
    return with_columns_no_pushdown(typed_df, **output_columns).drop(*typed_fields)


@lru_cache(maxsize=4)
def _build_normalization_projections(
    _session: SparkSession, payload: str
) -> tuple[dict[str, Column], ...]:
    """Build three projections: the record's JSON fields, their typed values, and the raw table's columns.

    Building them takes hundreds of JVM calls, so they are cached per session.
    """
    payload_col = F.col(payload)

    def choose_parse_path(flat_expr: Column, parsed_expr: Column) -> Column:
        return F.when(F.col("_flat"), flat_expr).when(
            F.isnotnull("document"), parsed_expr
        )

    def extract_after_key(name: str) -> Column:
        return F.when(
            payload_col.contains(f'"{name}":'),
            F.substring_index(payload_col, f'"{name}":', -1),
        )

    def extract_flat_string(name: str) -> Column:
        return F.substring_index(
            F.substring_index(extract_after_key(name), '"', 2), '"', -1
        )

    def extract_string(name: str) -> Column:
        return choose_parse_path(
            extract_flat_string(name), documents.string_value(F.col(f"_{name}"))
        )

    flat_value = F.substring_index(
        F.substring_index(extract_after_key("value"), ",", 1), "}", 1
    ).try_cast("long")
    has_flags = ~F.substring_index(extract_after_key("attributes"), '"', 1).contains(
        "null"
    )
    flags = F.col("_attributes")
    parsed_flags = F.when(documents.is_empty_value(flags), "").otherwise(
        documents.string_value(flags)
    )
    json_fields = {f"_{name}": documents.get_field(name) for name in SOURCE_FIELDS}
    json_fields["_spelling"] = documents.raw_literal_if_rounded(payload_col, "value")
    typed_fields = {
        "_station": extract_string("station"),
        "_datatype": extract_string("datatype"),
        "_value": choose_parse_path(
            flat_value, documents.coerce_integer(F.col("_value"), F.col("_spelling"))
        ),
        "_date": extract_string("date"),
        "_attributes": choose_parse_path(
            F.when(has_flags, extract_flat_string("attributes")).otherwise(""),
            parsed_flags,
        ),
        "_record": choose_parse_path(payload_col, payload_col),
    }
    output_columns = {
        "station_id": F.col("_station"),
        "datatype": F.col("_datatype"),
        "value": F.col("_value"),
        "event_time_ms": iso_to_epoch_ms("_date"),
        "attributes": split_flags("_attributes"),
        "source_record": F.col("_record"),
    }
    return json_fields, typed_fields, output_columns


def normalize_leniently(records: DataFrame) -> DataFrame:
    """Like ``normalize``, but map the value ``"trace"`` to 0 and also accept flags as an array of strings."""
    flags = documents.get_field("attributes", "array<variant>")
    all_strings = F.forall(flags, lambda flag: documents.string_value(flag).isNotNull())
    array_flags = F.when(
        all_strings,
        split_flags(
            F.array_join(documents.get_field("attributes", "array<string>"), ",")
        ),
    )
    trace_value = F.when(
        documents.string_value(documents.get_field("value")) == "trace", 0
    )
    payload_to_reparse = F.when(
        F.isnull("value") | F.isnull("attributes"), F.col("source_record")
    )
    lenient_columns = {
        "value": F.coalesce("value", trace_value),
        "attributes": F.coalesce("attributes", array_flags),
    }
    return (
        documents.with_document(normalize(records), payload_to_reparse)
        .withColumns(lenient_columns)
        .drop("document")
    )


def validate(normalized_df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Add ``is_valid`` and ``errors``, which lists the names of the failed rules in rule order.

    A rule is a Column or SQL predicate. It fails if it evaluates to false or null.
    """
    checks = {
        name: F.coalesce(F.expr(rule) if isinstance(rule, str) else rule, F.lit(False))
        for name, rule in rules.items()
    }
    is_valid = reduce(operator.and_, checks.values(), F.lit(True))
    no_errors = F.array().cast("array<string>")
    errors = F.concat(
        no_errors,
        *(
            F.when(passed, no_errors).otherwise(F.array(F.lit(name)))
            for name, passed in checks.items()
        ),
    )
    return normalized_df.withColumns(
        {"is_valid": is_valid, "errors": F.when(is_valid, no_errors).otherwise(errors)}
    )


def validate_rows(df: DataFrame, carried: Collection[str] = ()) -> DataFrame:
    """Validate against the raw table's strict schema: no nulls, empty IDs or null flags, and a JSON object as source.

    Raises ``ValueError`` if a column is missing, has a type that cannot be widened losslessly, or is neither
    in the schema nor among the passthrough columns in ``carried``.
    """
    expected_types = {
        column.name: column.dataType.simpleString() for column in schemas.RAW
    }
    if extra_columns := [
        name
        for name in df.columns
        if name not in expected_types and name not in carried
    ]:
        raise ValueError(f"The raw table has no field {', '.join(extra_columns)}")
    widened_types = {
        name: "bigint" if dtype == "int" else dtype for name, dtype in df.dtypes
    }
    if invalid_columns := [
        name
        for name, dtype in expected_types.items()
        if widened_types.get(name) not in (dtype, "void")
    ]:
        raise ValueError(
            f"These fields are absent or of another type than the raw table's: {', '.join(invalid_columns)}"
        )
    return validate(
        documents.with_document(df, F.col("source_record")), _ROW_RULES
    ).drop("document")


def normalize_and_validate(
    records: DataFrame, normalizer: Normalizer = normalize, rules: Rules = RULES
) -> DataFrame:
    """Normalize and validate records, optionally with a custom normalizer and rules.

    Records that pass custom validation must also pass ``validate_rows``. With the defaults, only
    ``ingestion_ts`` needs an additional check.
    """
    if normalizer is normalize and rules is RULES:
        return validate(
            normalize(records), {**RULES, "ingestion_ts": _ROW_RULES["ingestion_ts"]}
        )
    rule_checked_df = (
        validate(normalizer(records), rules)
        .drop("is_valid")
        .withColumnRenamed("errors", "_broken")
    )
    errors = F.when(F.size("_broken") > 0, F.col("_broken")).otherwise(F.col("errors"))
    schema_checked_df = validate_rows(
        rule_checked_df, carried=[*records.columns, "_broken"]
    )
    return schema_checked_df.withColumns(
        {"is_valid": F.size(errors) == 0, "errors": errors}
    ).drop("_broken")


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the normalized records that pass validation."""
    return normalize_and_validate(records).filter("is_valid").drop("is_valid", "errors")


def select_date_range(
    normalized_df: DataFrame,
    dataset_id: str,
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    """Return one dataset's records from ``start_date`` to ``end_date`` (UTC, inclusive)."""
    return normalized_df.filter(
        (F.col("dataset_id") == dataset_id)
        & within_days("event_time_ms", start_date, end_date)
    )


def summarize_load_quality(validated_df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return record counts, the validation failure rate and per-rule failure counts for each load."""
    record_count = F.count("*")
    rejected_count = F.count_if(~F.col("is_valid"))
    return validated_df.groupBy("ingestion_ts").agg(
        record_count.alias("record_count"),
        (record_count - rejected_count).alias("valid_count"),
        rejected_count.alias("rejected_count"),
        percentage(rejected_count, record_count).alias("failure_pct"),
        *(
            F.count_if(F.array_contains("errors", name)).alias(f"bad_{name}")
            for name in rules
        ),
    )


def profile_schema_drift(records: DataFrame) -> DataFrame:
    """Return the payload count and the first and last load for each top-level key and JSON type."""
    fields_df = documents.with_document(records, F.col("payload")).select(
        "ingestion_ts",
        F.explode(documents.get_field(as_type="map<string, variant>")).alias(
            "field_name", "member"
        ),
    )
    return (
        fields_df.groupBy(
            "field_name", documents.json_type(F.col("member")).alias("json_type")
        )
        .agg(
            F.count("*").alias("record_count"),
            F.min("ingestion_ts").alias("first_ingestion_ts"),
            F.max("ingestion_ts").alias("last_ingestion_ts"),
        )
        .withColumn("is_known", F.col("field_name").isin(*SOURCE_FIELDS))
    )
