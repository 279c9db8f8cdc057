"""Profile the fields and types that producers send, including those silently dropped on publish."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.json_values import (
    is_single_json_object,
    parse_json_variant,
    value_at,
)
from tapeline.scaling.evaluation import with_pushdown_barrier
from tapeline.scaling.scratch import materialize_with_metrics
from tapeline.schemas.avro import Field

_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
# JSON Pointer to the record root. Rows with this path are used to count records.
_ROOT = ""


def profile_fields(feed: DataFrame, schema: Field) -> DataFrame:
    """Return the record count, first and last send time, and an example per JSON Pointer and type.

    Records that are not JSON objects are skipped, and arrays are not traversed. The feed is read
    once. Each later pass expands the nested objects found by the previous pass.
    """
    record, variant = F.col("record"), F.col("sealed")
    parsed = with_pushdown_barrier(feed, "sealed", parse_json_variant(record))
    objects = parsed.filter(is_single_json_object(variant, record)).withColumns(
        {"path": F.lit(_ROOT), "object": value_at(variant, (), "variant")}
    )
    levels, record_count, has_nested = [], 0, True
    while has_nested:
        metrics = [F.count_if(F.col("path") == _ROOT), F.count("object")]
        level, (root_count, has_nested) = materialize_with_metrics(
            _explode_members(objects), metrics
        )
        levels.append(level.drop("object"))
        record_count = record_count + root_count
        objects = level.filter(F.isnotnull("object"))

    members = reduce(DataFrame.union, levels).filter(F.col("path") != _ROOT)
    declared_paths = ["/" + "/".join(path) for path, _ in schema.walk()]
    return members.groupBy("path", "json_type").agg(
        F.col("path").isin(declared_paths).alias("declared"),
        F.count("*").alias("record_count"),
        (F.count("*") / max(record_count, 1)).alias("record_share"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.min("seq").alias("example_seq"),
    )


def _explode_members(objects: DataFrame) -> DataFrame:
    """Explode each ``object`` into one narrow row per member, keeping values only for objects."""
    spark = objects.sparkSession
    path = F.col("path")
    variant_type = F.col("kind")
    exploded = objects.lateralJoin(
        spark.tvf.variant_explode_outer(F.col("object").outer())
    )
    typed = exploded.withColumn(
        "kind", F.substring_index(F.schema_of_variant("value"), "<", 1)
    )
    json_type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    escaped_key = F.replace(
        F.replace("key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
    )
    # Emit one root row per record, from its first member or from the null row of an empty record.
    is_first = (path == _ROOT) & (F.coalesce("pos", F.lit(0)) == 0)
    paths = F.array(F.concat(path, F.lit("/"), escaped_key), F.when(is_first, _ROOT))
    path_rows = typed.select(
        F.explode(paths).alias("path"), "kind", "value", "seq", "sent_at"
    )
    return path_rows.dropna(subset="path").select(
        "path",
        F.coalesce(json_type_map[variant_type], F.lit("number")).alias("json_type"),
        F.when((variant_type == "OBJECT") & (path != _ROOT), F.col("value")).alias(
            "object"
        ),
        "seq",
        "sent_at",
    )
