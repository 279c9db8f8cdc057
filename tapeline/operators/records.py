"""Validate raw JSON records against an Avro schema before they are published to the topic."""

from __future__ import annotations

import json
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions import json_values
from tapeline.scaling.evaluation import (
    without_whole_stage_codegen,
    with_pushdown_barrier,
)
from tapeline.scaling.sizing import ensure_parallelism
from tapeline.schemas.avro import Field, FieldPath
from tapeline.schemas.layers import STRING, columns

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# JSON literals guaranteed to be valid for each type: no escapes, no exponents, limited digits.
_CANONICAL_VALUE_PATTERNS = {
    "string": r'"[^"\\\x00-\x1f]*+"',
    "int": r"-?(?:0|[1-9][0-9]{0,8})",
    "long": r"-?(?:0|[1-9][0-9]{0,17})",
    "double": r"-?(?:0|[1-9][0-9]{0,17})(?:\.[0-9]{1,17})?",
}


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse a string column for ``json_values``, yielding null unless it is a single JSON object."""
    parsed = with_pushdown_barrier(
        df, "_sealed", json_values.parse_json_variant(F.col(input_col))
    )
    variant = F.col("_sealed")
    json_object = F.when(
        json_values.is_single_json_object(variant, F.col(input_col)), variant
    )
    return with_pushdown_barrier(parsed, output_col, json_object).drop("_sealed")


def validate_records(
    df: DataFrame, schema: Field, coerce_fields: Collection[str] = ()
) -> DataFrame:
    """Validate the JSON in the ``record`` column against ``schema`` and add these columns:

    - ``problems``: a struct with each field's schema violation, if any.
    - ``fits``: whether the record is valid. If not, ``error_message`` lists all violations.
    - ``data``: a valid record as a typed struct, with defaults for missing fields.
    - ``defaulted``: the comma-separated names of the fields that were set to their defaults.

    Unknown fields are ignored, and null is distinct from missing. Numeric strings are accepted as
    numbers only in the top-level fields listed in ``coerce_fields``.
    """
    validated = _with_schema_violations(ensure_parallelism(df), schema, coerce_fields)
    violations = {
        name: F.col("problems")[name]
        for name in validated.schema["problems"].dataType.names
    }
    is_valid = F.coalesce(*violations.values()).isNull()
    error_messages = [
        F.concat(F.lit(f"{name}: "), violation)
        for name, violation in violations.items()
    ]
    defaulted_fields = [
        F.when(_is_absent(p), field.name)
        for p, field in schema.walk()
        if field.has_default
    ]
    # Parsing a valid record with from_json is faster than casting each variant field separately.
    parse_schema = columns(schema.spark_type, **dict.fromkeys(coerce_fields, STRING))
    return validated.withColumn(
        "_written", F.when(is_valid, F.from_json("record", parse_schema))
    ).select(
        *df.columns,
        "problems",
        is_valid.alias("fits"),
        F.when(~is_valid, F.concat_ws("; ", *error_messages)).alias("error_message"),
        _with_defaults(F.col("_written"), (), schema).alias("data"),
        F.concat_ws(",", *defaulted_fields).alias("defaulted"),
    )


def explode_schema_violations(validated: DataFrame, key: str) -> DataFrame:
    """Unpivot ``validate_records`` output into one (``field``, ``problem``) row per violation."""
    rejected = validated.filter(~F.col("fits")).select(key, "problems.*")
    return rejected.unpivot(key, None, "field", "problem").filter(
        F.col("problem").isNotNull()
    )


def default_literal(field: Field) -> Column:
    """Return a field's default as a typed literal, or null if it has no default."""
    return F.parse_json(F.lit(json.dumps(field.default))).cast(field.spark_type)


def _with_schema_violations(
    df: DataFrame, schema: Field, coerce_fields: Collection[str]
) -> DataFrame:
    """Add ``problems``, and the helper columns ``_is_plain``, ``_parsed`` and ``_types``.

    Most records are in canonical form and take a fast path: a single regex match. Only the rest
    are parsed and validated field by field, which is ten times as expensive.
    """
    record = F.col("record")
    is_canonical = F.col("_is_plain")
    parsed = F.col("_parsed")
    fields = list(schema.walk())
    types = [
        json_values.type_at(parsed, path).alias(_dotted_path(path))
        for path, _ in fields
    ]
    violations = [F.when(parsed.isNull(), "not_object").alias("record")]
    violations += [
        _field_violation(p, field, _dotted_path(p) in coerce_fields).alias(
            _dotted_path(p)
        )
        for p, field in fields
    ]

    matches_canonical = record.rlike(
        rf"\A{_build_canonical_pattern(schema)}\z"
    ).eqNullSafe(True)
    flagged = with_pushdown_barrier(df, "_is_plain", matches_canonical)
    with_parse_input = flagged.withColumn("_doubtful", F.when(~is_canonical, record))
    with_parsed = with_json_object(with_parse_input, "_doubtful", "_parsed")
    with_types = with_pushdown_barrier(
        with_parsed, "_types", F.when(parsed.isNotNull(), F.struct(*types))
    )
    violations_struct = without_whole_stage_codegen(
        F.when(~is_canonical, F.struct(*violations))
    )
    return with_pushdown_barrier(
        with_types.withColumn("_problems", violations_struct),
        "problems",
        F.col("_problems"),
    )


def _build_canonical_pattern(field: Field) -> str:
    """Build a regex that matches a valid value with all fields present and in schema order."""
    match field.kind:
        case "record":
            field_patterns = (
                f'"{re.escape(child.name)}": ?{_build_canonical_pattern(child)}'
                for child in field.fields
            )
            pattern = r"\{" + ", ?".join(field_patterns) + r"\}"
        case "enum":
            pattern = '"(?:' + "|".join(map(re.escape, field.symbols)) + ')"'
        case kind:
            pattern = _CANONICAL_VALUE_PATTERNS[kind]
    return f"(?:{pattern}|null)" if field.nullable else pattern


def _dotted_path(path: FieldPath) -> str:
    return ".".join(path)


def _json_type(path: FieldPath) -> Column:
    return F.col(f"_types.`{_dotted_path(path)}`")


def _is_absent(path: FieldPath) -> Column:
    return ~F.col("_is_plain") & _json_type(path).isNull()


def _field_violation(
    path: FieldPath, field: Field, allow_numeric_string: bool
) -> Column:
    parsed = F.col("_parsed")
    json_type = _json_type(path)
    parent = path[:-1]
    parent_is_object = (
        _json_type(parent).startswith("OBJECT") if parent else parsed.isNotNull()
    )
    violation = (
        F.when(
            json_type.isNull(),
            None if field.has_default else F.when(parent_is_object, "absent"),
        )
        .when(json_type == "VOID", None if field.nullable else "null_value")
        .when(~_has_type(path, field, allow_numeric_string), "wrong_type")
    )
    if field.kind != "enum":
        return violation
    is_enum_symbol = json_values.value_at(parsed, path, "string").isin(*field.symbols)
    return violation.when(~is_enum_symbol, "not_in_enum")


def _has_type(path: FieldPath, field: Field, allow_numeric_string: bool) -> Column:
    parsed = F.col("_parsed")
    json_type = _json_type(path)

    def is_number_or_coercible(is_number: Column, pattern: str) -> Column:
        if not allow_numeric_string:
            return is_number
        return is_number | json_values.string_at(parsed, path).rlike(
            pattern
        ).eqNullSafe(True)

    match field.kind:
        case "record":
            return json_type.startswith("OBJECT")
        case "string" | "enum":
            return json_type == "STRING"
        case "double":
            return is_number_or_coercible(
                json_type.rlike("^(DECIMAL|BIGINT|DOUBLE)"), _DECIMAL_PATTERN
            )
    is_in_range = json_values.value_at(parsed, path, field.kind).isNotNull()
    return is_number_or_coercible(json_type == "BIGINT", _INTEGER_PATTERN) & is_in_range


def _with_defaults(parsed: Column, path: FieldPath, field: Field) -> Column:
    def resolve_field(child: Field) -> Column:
        return _with_defaults(parsed[child.name], (*path, child.name), child).alias(
            child.name
        )

    if field.kind == "record":
        value = F.when(parsed.isNotNull(), F.struct(*map(resolve_field, field.fields)))
    else:
        value = parsed.cast(field.spark_type.simpleString())
    if field.default is None:
        return value
    return F.when(_is_absent(path), default_literal(field)).otherwise(value)
