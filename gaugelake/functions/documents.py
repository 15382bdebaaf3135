"""Strict, typed access to JSON objects.

Spark's JSON readers stop after the first complete value and ignore trailing content. To detect it, the text
is parsed as the first element of an array, followed by a sentinel. The sentinel ends up at index 1 only if
the text was exactly one value. The result is stored in the ``document`` column; read it with ``get_field``.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.session import validate_session

# The sentinel is randomized per process so that input text cannot contain it.
MARKER = f"marker-{secrets.token_hex(12)}"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PARTS_PATTERN = r"\A(-?)(\d+)\.?(\d*)(?:[eE]([-+]?\d+))?\z"
# Resume at the end of the previous match, skip string literals and punctuation, then capture the next number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][-+.\deE]*+)'


def with_document(df: DataFrame, json_text: Column) -> DataFrame:
    """Parse ``json_text`` into a ``document`` column, which is null unless the text is exactly one JSON object."""
    validate_session(df.sparkSession)
    wrapped = F.concat(F.lit("["), json_text, F.lit(f',"{MARKER}"]'))
    parsed_df = df.withColumn(
        "document",
        F.when(json_text.rlike(r"\A[ \t\r\n]*\{"), F.try_parse_json(wrapped)),
    )
    is_single_value = F.try_variant_get("document", "$[1]", "string") == MARKER
    return parsed_df.withColumn("document", F.when(is_single_value, F.col("document")))


def quote_numbers(json_text: Column, tag: str = "") -> Column:
    """Convert each number in valid JSON to a string, with ``tag`` on both sides, so parsers cannot round it."""
    return F.regexp_replace(json_text, _NEXT_NUMBER_PATTERN, f'$1"{tag}$2{tag}"')


def get_field(path: str = "", as_type: str = "variant") -> Column:
    """Return the value at a dotted ``path`` in ``document``, or null if absent. An empty path selects the root."""
    return F.try_variant_get("document", f"$[0].{path}" if path else "$[0]", as_type)


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``, or null for an absent value."""
    type_map = {
        "STRING": "string",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    spark_type = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(type_map)), F.lit(list(type_map.values()))),
        spark_type,
    )


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def integer_value(value: Column) -> Column:
    """Return the value of a JSON integer literal that fits in 64 bits, or null for anything else."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def coerce_integer(value: Column, raw_literal: Column) -> Column:
    """Coerce an integral number (including ``12.0``), digit string or boolean to a long.

    Other values and overflows yield null. ``raw_literal`` is the result of ``raw_literal_if_rounded`` for the value.
    """
    spark_type = F.schema_of_variant(value)
    text = value.try_cast("string")
    is_integral = (
        spark_type.isin("BIGINT", "BOOLEAN")
        | (spark_type.startswith("DECIMAL") & ~text.contains("."))
        | ((spark_type == "STRING") & text.rlike(_INTEGER_PATTERN))
    )
    return F.when(raw_literal.isNotNull(), _parse_exact_integer(raw_literal)).when(
        is_integral, value.try_cast("long")
    )


def raw_literal_if_rounded(json_text: Column, field_name: str) -> Column:
    """Return the original literal of a top-level field if ``document`` stores it as a double, otherwise null."""
    raw_literal = F.from_json(quote_numbers(json_text), f"`{field_name}` string")[
        field_name
    ]
    return F.when(F.schema_of_variant(get_field(field_name)) == "DOUBLE", raw_literal)


def _parse_exact_integer(literal: Column) -> Column:
    """Parse a JSON number literal as an integer, shifting its digits to avoid rounding."""
    sign, int_part, fraction, exponent = (
        F.regexp_extract(literal, _NUMBER_PARTS_PATTERN, group) for group in range(1, 5)
    )
    digits = F.regexp_replace(F.concat(int_part, fraction), "0+$", "")
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    trailing_zeros = power + F.length(int_part) - F.length(digits)
    expanded = F.concat(sign, digits, F.repeat(F.lit("0"), trailing_zeros.cast("int")))
    return F.when(digits == "", 0).when(
        trailing_zeros.between(0, 18), expanded.try_cast("long")
    )


def is_empty_value(value: Column) -> Column:
    """Check whether a value is absent, ``null``, ``false``, zero, ``""``, ``[]`` or ``{}``."""
    text = value.try_cast("string")
    is_string = F.schema_of_variant(value) == "STRING"
    return text.isNull() | F.when(is_string, text == "").otherwise(
        text.isin("false", "0", "0.0", "-0.0", "[]", "{}")
    )
