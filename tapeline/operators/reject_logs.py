"""Parse sender dead-letter files: JSON lines with an error, the rejected record and a timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions import json_values
from tapeline.functions.times import parse_iso, utc_date
from tapeline.operators.records import with_json_object


def summarize_errors(log: DataFrame) -> DataFrame:
    """Count lines, files and traders per day and error pattern.

    Errors that differ only in their numbers share a pattern. Duplicate rows are counted once, and
    malformed lines are grouped into a single row with null keys.
    """
    entry = F.col("entry")
    entries = with_json_object(log.distinct(), "line", "entry").select(
        "log_file",
        json_values.string_at(entry, ["error_message"]).alias("error"),
        json_values.string_at(entry, ["failed_at"]).alias("failed_at"),
        json_values.string_at(entry, ["failed_record", "trader_id"]).alias("trader_id"),
    )
    with_date = entries.withColumn("date", utc_date(parse_iso(F.col("failed_at"))))
    is_well_formed = F.col("error").isNotNull() & F.col("date").isNotNull()
    return with_date.groupBy(
        F.when(is_well_formed, F.col("date")).alias("failed_date"),
        F.when(is_well_formed, F.regexp_replace("error", "[0-9]+", "#")).alias(
            "error_pattern"
        ),
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("log_file").alias("file_count"),
        F.count_distinct(F.when(is_well_formed, F.col("trader_id"))).alias(
            "trader_count"
        ),
    )


def extract_rejected_records(log: DataFrame) -> DataFrame:
    """Deduplicate log lines, keeping the first file by name, and extract ``record`` if present."""
    lines = log.groupBy("line").agg(F.min("log_file").alias("log_file"))
    has_record = json_values.type_at(F.col("entry"), ["failed_record"]).startswith(
        "OBJECT"
    )
    record = F.when(has_record, F.get_json_object("line", "$.failed_record")).alias(
        "record"
    )
    return with_json_object(lines, "line", "entry").select("log_file", "line", record)
