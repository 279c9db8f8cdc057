"""Strict JSON parsing using Spark's variant type.

A variant distinguishes a missing field from a null one, and the number ``7`` from the string
``"7"``. ``from_json`` with a typed schema does neither.

Spark stops parsing after the first JSON value, so two records concatenated on one line would be
accepted as one. To detect trailing content, the input is wrapped in an array with its own hash as
the second element. The hash is only parsed at that index if the input is exactly one JSON value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_variant(text: Column) -> Column:
    """Parse JSON into the wrapped variant this module expects, or null if it is malformed."""
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text), F.lit("]"))
    )


def is_single_json_object(variant: Column, text: Column) -> Column:
    """Check that ``text``, parsed as ``variant``, is one JSON object with no trailing content."""
    is_single_value = F.try_variant_get(variant, "$[1]", "long") == F.xxhash64(text)
    return F.coalesce(is_single_value & text.rlike(r"\A\s*\{"), F.lit(False))


def type_at(variant: Column, path: Sequence[str]) -> Column:
    """Return a field's type, e.g. STRING or OBJECT<...>; VOID if JSON null, SQL null if missing."""
    return F.schema_of_variant(value_at(variant, path, "variant"))


def value_at(variant: Column, path: Sequence[str], spark_type: str) -> Column:
    """Return a field cast to ``spark_type``, or null if it is missing or the cast fails."""
    return F.try_variant_get(variant, ".".join(("$[0]", *path)), spark_type)


def string_at(variant: Column, path: Sequence[str]) -> Column:
    """Return a field's string value, or null if it isn't a JSON string."""
    return F.when(type_at(variant, path) == "STRING", value_at(variant, path, "string"))
