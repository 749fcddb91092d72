"""Strict JSON parsing against a declared schema.

``from_json`` is too permissive for validation: it coerces numbers and arrays to strings and ignores
trailing content after the first value. Parsing to ``VARIANT`` preserves the JSON type of every field, but
that parser rejects some valid JSON, such as very long strings and duplicate keys. The few records it
rejects fall back to a Python parser.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tokenloom.session import ship_package


def parse_object(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse a JSON column, adding ``well_formed`` and one column per string or integer field of ``schema``.

    ``well_formed`` is true if the text is exactly one JSON object, of any size. A field is null unless its top-level
    value has the expected JSON type and fits the field's data type. For duplicate keys, the last value is used.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("array<string>")
    def parse_fallback(texts: pa.Array) -> pa.Array:
        field_values = (
            text and _parse_fields_as_strings(text, schema)
            for text in texts.to_numpy(zero_copy_only=False)
        )
        return pa.array(field_values, pa.list_(pa.string()))

    # The parser stops after one value. To detect trailing content, wrap the text in an array with its
    # own hash as a sentinel, and check that the sentinel is parsed as the second element.
    text, sentinel = F.col(column), F.xxhash64(column)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    starts_with_brace = text.rlike(r"\A[ \t\r\n]*\{")
    field_cols = {
        field.name: F.when(F.col("_whole"), _extract_field(field)).otherwise(
            F.get("_again", i).try_cast(field.dataType)
        )
        for i, field in enumerate(schema)
    }
    return (
        df.withColumn(
            "_json", F.when(starts_with_brace, F.try_parse_json(wrapped_json))
        )
        .withColumn(
            "_whole", F.try_variant_get("_json", "$[1]", "bigint").eqNullSafe(sentinel)
        )
        .withColumn(
            "_again",
            parse_fallback(
                F.when(starts_with_brace & ~F.col("_whole"), F.make_valid_utf8(text))
            ),
        )
        .withColumns(
            {"well_formed": F.col("_whole") | F.isnotnull("_again"), **field_cols}
        )
        .drop("_json", "_whole", "_again")
    )


def _extract_field(field: StructField) -> Column:
    value = F.try_variant_get("_json", f"$[0].{field.name}", "variant")
    json_type = F.schema_of_variant(value)
    type_matches = json_type == (
        "STRING" if field.dataType == StringType() else "BIGINT"
    )
    if isinstance(
        field.dataType, DecimalType
    ):  # Decimal fields also accept integers wider than 64 bits.
        type_matches |= (
            json_type.like("DECIMAL(%,0)") & value.try_cast("bigint").isNull()
        )
    return F.when(type_matches, value.try_cast(field.dataType))


def _parse_fields_as_strings(text: str, schema: StructType) -> list[str | None] | None:
    """Return the correctly typed fields as strings, or ``None`` for invalid JSON. Assumes ``text`` starts with ``{``."""
    try:
        parsed = json.loads(
            text, parse_int=Decimal, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return None
    values_and_types = (
        (parsed.get(field.name), str if field.dataType == StringType() else Decimal)
        for field in schema
    )
    return [
        (
            str(value).encode(errors="replace").decode()
            if isinstance(value, expected_type)
            else None
        )
        for value, expected_type in values_and_types
    ]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"JSON has no {constant}")
