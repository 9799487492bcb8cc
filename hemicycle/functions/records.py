"""Strict validation of JSON records and lenient type coercion of their values.

Values are parsed as Spark variants wherever their original JSON type matters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from hemicycle.functions.columns import as_column

# Disable the non-standard syntax that Spark's JSON reader accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_VARIANT = VariantType()
_CHARSET_ERROR_MESSAGE = (
    "this JVM would garble accents in JSON text; start it with -Dfile.encoding=UTF-8"
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key when parsing variants. By default Spark rejects the record."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_blank(line: Column | str) -> Column:
    """Return true if the line is null, empty or contains only spaces and tabs."""
    return F.coalesce(F.ltrim(line, F.lit(" \t")), F.lit("")) == ""


def is_record(text: Column | str) -> Column:
    """Return true if the text is exactly one JSON object, and false otherwise, including for null.

    Spark's parsers ignore anything after the first value. To detect trailing content, the text is wrapped
    in an array with its own hash as a sentinel, which must be parsed as the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    json_array = F.concat(
        F.lit("["), text, F.lit(',{"_own_hash":'), sentinel, F.lit("}]")
    )
    hashes = F.from_json(
        json_array, "array<struct<_own_hash: string>>", STRICT_JSON_OPTIONS
    )["_own_hash"]
    return F.array_position(hashes, sentinel).eqNullSafe(2) & F.ltrim(
        text, F.lit(" \t\r\n")
    ).startswith("{")


def check_variant_charset(text: Column | str) -> Column:
    """Return a string extracted from a variant unchanged, or fail the job if the JVM charset would corrupt it.

    Spark decodes variants with the JVM's default charset, which depends on the system locale before
    Java 18. The check references the row so that it runs on the executor instead of being constant-folded.
    """
    text = as_column(text)
    probe = F.parse_json(F.concat(F.lit('"é"'), F.left(text, F.lit(0)))).cast("string")
    is_garbled = (F.octet_length(text) > F.length(text)) & (probe != "é")
    return F.when(is_garbled, F.raise_error(_CHARSET_ERROR_MESSAGE)).otherwise(text)


def extract_json_objects(
    record: Column | str, field: str, lone_too: bool = False
) -> Column:
    """Extract the objects in the array ``field`` as compact JSON strings; empty if there is no such array.

    If ``lone_too`` is set, a single object is treated as a one-element array.
    """
    json_strings = F.from_json(record, f"{field} array<string>")[field]
    field_variant = F.try_variant_get(F.try_parse_json(record), f"$.{field}", "variant")
    variants = field_variant.try_cast("array<variant>")
    if lone_too:
        json_strings = F.coalesce(
            json_strings, F.array(F.from_json(record, f"{field} string")[field])
        )
        variants = F.coalesce(variants, F.array(field_variant))
    non_string_items = F.zip_with(
        json_strings,
        variants,
        lambda text, item: F.when(F.schema_of_variant(item) != "STRING", text),
    )
    # The variant type check is only needed when a string starts with a brace and could be mistaken for an object.
    candidates = F.when(
        as_column(record).rlike(r'"(?:\{|\\u007[bB])'), non_string_items
    ).otherwise(json_strings)
    return F.coalesce(
        F.filter(candidates, lambda text: text.startswith("{")), F.array()
    )


def extract_json_text(record: Column | str, path: str) -> Column:
    """Extract the value at a dot-separated path as a string, or null if it is missing."""
    return reduce(
        lambda text, name: F.from_json(text, f"{name} string")[name],
        path.split("."),
        record,
    )


def json_value_type(value: Column | str) -> Column:
    """Classify a variant's type as ``null``, ``text``, ``number`` or ``other``."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return (
        F.when(type_name == "STRING", "text")
        .when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), "number")
        .when(type_name == "VOID", "null")
        .otherwise("other")
    )


def parse_number(text: Column, target_type: NumericType) -> Column:
    """Parse a numeric string like ``-12.50``. Returns null for other formats or if it doesn't fit ``target_type``."""
    if isinstance(target_type, IntegralType):
        numeric_text = F.when(
            text.rlike(r"^-?\d+(?:\.0+)?\z"), F.substring_index(text, ".", 1)
        )
    else:
        numeric_text = F.when(text.rlike(r"^-?\d+(?:\.\d+)?\z"), text)
    return numeric_text.try_cast(target_type.simpleString())


def safe_cast(
    value: Column, target_type: DataType, source_type: DataType = _VARIANT
) -> Column:
    """Cast from ``source_type`` to ``target_type``. Incompatible values become null without affecting other fields.

    All JSON type coercion follows this rule, which depends only on the value itself. Numeric notation is
    irrelevant: ``1e3`` and ``1000.0`` are both integers. Integers can be cast to strings, and numeric
    strings like ``-12.50`` to numbers. Missing nested fields become typed nulls, and extra struct
    fields are preserved.
    """
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(target_type, StructType):
        if source_type == _VARIANT:
            variant_schema = StructType(
                [StructField(name, _VARIANT) for name in target_type.names]
            )
            return _safe_cast_struct(
                value.try_cast(variant_schema), target_type, variant_schema
            )
        if isinstance(source_type, StructType):
            return _safe_cast_struct(value, target_type, source_type)
    elif isinstance(target_type, ArrayType):
        if source_type == _VARIANT:
            return safe_cast(
                value.try_cast("array<variant>"), target_type, ArrayType(_VARIANT)
            )
        if isinstance(source_type, ArrayType):
            return F.transform(
                value,
                lambda item: safe_cast(
                    item, target_type.elementType, source_type.elementType
                ),
            )
    elif not isinstance(source_type, (StructType, ArrayType, MapType, NullType)):
        return _safe_cast_scalar(value.cast("variant"), target_type)
    return F.lit(None).cast(target_type)


def _safe_cast_struct(
    value: Column, target_type: StructType, source_type: StructType
) -> Column:
    declared_fields = [
        (
            safe_cast(
                value[field.name], field.dataType, source_type[field.name].dataType
            ).alias(field.name)
            if field.name in source_type.names
            else F.lit(None).cast(field.dataType).alias(field.name)
        )
        for field in target_type
    ]
    extra_fields = [
        value[name].alias(name)
        for name in source_type.names
        if name not in target_type.names
    ]
    return F.when(value.isNotNull(), F.struct(*declared_fields, *extra_fields))


def _safe_cast_scalar(value: Column, target_type: DataType) -> Column:
    type_name = F.schema_of_variant(value)
    as_string = value.try_cast("string")
    as_double = value.try_cast("double")
    integer_text = F.when(
        as_double % 1 == 0, as_double.try_cast("decimal(38, 0)").cast("string")
    )
    text = F.when(type_name == "DOUBLE", integer_text).otherwise(as_string)
    if isinstance(target_type, StringType):
        return F.when(type_name == "STRING", check_variant_charset(as_string)).when(
            text.rlike(r"^-?\d+\z"), text
        )
    if isinstance(target_type, FractionalType):
        return F.when(type_name == "DOUBLE", as_double.try_cast(target_type)).otherwise(
            parse_number(as_string, target_type)
        )
    return (
        parse_number(text, target_type)
        if isinstance(target_type, IntegralType)
        else value.try_cast(target_type)
    )
