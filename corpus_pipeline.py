"""Convert raw documents into training batches in five stages.

Each stage takes a SparkSession, the previous stage's output, and the input tables directory.
All but the last return the ``documents`` schema: doc_id, text, lang, source and n_chars.
Stages that send text to Python workers set a small Arrow batch size unless one is configured.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.bpe import Vocabulary
from tapeline.llm.jaccard_join import drop_near_duplicates
from tapeline.llm.language_id import LanguageIdentifier
from tapeline.llm.mixing import apply_mixture
from tapeline.llm.packing import write_batches
from tapeline.llm.recipe import (
    standard_batches,
    standard_mixture,
    standard_token_batches,
)
from tapeline.llm.secret_scan import SecretScanner
from tapeline.scaling.scratch import create_scratch_folder, scratch_scope
from tapeline.scaling.sizing import ensure_parallelism
from tapeline.session import SMALL_ARROW_BATCHES, create_session, set_defaults
from tapeline.storage import Location

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on labelled documents and drop documents in unknown languages.

    Null texts and texts with no letters are dropped. Unlabelled documents are classified by their
    text like any other. If no document is labelled, the result is empty.
    """
    set_defaults(spark, SMALL_ARROW_BATCHES)
    return LanguageIdentifier.train(docs).accepted(ensure_parallelism(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each cluster.

    Clustering uses a Jaccard similarity threshold of 0.8 on five-word shingles. Duplicate rows are
    kept once. Rows with no words or a null ID never match and are all kept.
    """
    return drop_near_duplicates(docs, words=5, similarity=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` accordingly, preserving all rows and null values."""
    set_defaults(spark, SMALL_ARROW_BATCHES)
    redacted = SecretScanner(Vocabulary(spark)).redacted("text")
    n_chars = F.col("n_chars") + F.coalesce(
        F.length(redacted) - F.length("text"), F.lit(0)
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most 3x) to match the target source weights.

    Copies keep their ``doc_id``. Null is treated as a separate source. Rows with no words or a
    null ID are dropped.
    """
    return apply_mixture(docs, standard_mixture(docs))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's sequences to batches and slots. Null text yields only the end token."""
    return standard_batches(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir`` and deleted
    once the next stage's output has been written.
    """
    return _run_stages(spark, sf_dir, STAGES)


@scratch_scope()
def export(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Write the output of ``run`` to a new directory, with padded tokens for the redacted text."""
    mixed_df = _run_stages(spark, sf_dir, STAGES[:-1])
    write_batches(standard_token_batches(mixed_df), Location(spark, output))


def _run_stages(spark: SparkSession, sf_dir: str, stages: Sequence[Stage]) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_dir = None
    for name, stage in stages:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            stage_dir.write(result_df)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result_df.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the batches of tokens, as Parquet"
    )
    args = parser.parse_args()
    export(create_session("corpus-pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
