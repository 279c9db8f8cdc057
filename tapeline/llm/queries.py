"""Queries that run each operator on a folder's ``documents``, ``embeddings`` or ``pages`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import url_filter
from tapeline.llm.block_max_search import exact_top_k, quantize
from tapeline.llm.bpe import Vocabulary
from tapeline.llm.curve_search import approximate_neighbours
from tapeline.llm.jaccard_join import find_near_duplicate_groups
from tapeline.llm.kneser_ney import KneserNey
from tapeline.llm.language_id import LanguageIdentifier
from tapeline.llm.recipe import standard_batches, standard_mixture
from tapeline.llm.secret_scan import KNOWN_PATTERNS, RANDOM, SecretScanner
from tapeline.llm.sharding import with_shards
from tapeline.llm.url_filter import ALLOW, BLOCK
from tapeline.scaling.scratch import materialize
from tapeline.scaling.sizing import ensure_parallelism

# The (action, host, path) site rules applied by ``url_verdicts``.
SITE_POLICY = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, known-pattern span digest, and all spans."""
    findings = F.col("found")

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(findings, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(texts, ",")

    spans = SecretScanner(Vocabulary(spark)).spans("text")
    scanned = _read_documents(spark, sf_dir).select("doc_id", spans.alias("found"))
    return scanned.select(
        "doc_id",
        *(count_kind(pattern.kind) for pattern in KNOWN_PATTERNS),
        F.sha2(
            format_spans(F.filter(findings, lambda s: s["kind"] != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans(findings).alias("spans"),
        count_kind(RANDOM),
    )


def length_bucket_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document's sequences with their bucket, batch and slot assignments."""
    return standard_batches(_read_documents(spark, sf_dir))


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 other vectors by quantized inner product for every 100th vector."""
    embeddings = _table(spark, sf_dir, "embeddings")
    docs = embeddings.select("vec_id", quantize("embedding").alias("weights"))
    return exact_top_k(docs, docs.filter("vec_id % 100 = 0"), k=10)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.9 on three-word shingles."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, sf_dir), words=3, similarity=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "representative")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target in the standard mixture."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mixture = standard_mixture(_read_documents(spark, sf_dir))
    return mixture.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram model trained with one of seven folds held out."""
    docs = _read_documents(spark, sf_dir)
    held_out = _in_fold(2, of=7)
    model = KneserNey.train(docs.filter(~held_out), order=3)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one of three folds held out."""
    docs = _read_documents(spark, sf_dir)
    held_out = _in_fold(1, of=3)
    prediction = LanguageIdentifier.train(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def stratified_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a manifest of document positions, sizes and checksums for 40 row-balanced shards."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = _table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return with_shards(materialize(records), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's verdict by site ``rule``, falling back to a non-content ``pattern``."""
    sites = url_filter.build_literal_rules(
        spark, ["action", "host", "path"], SITE_POLICY
    )
    non_content_rules = [
        (BLOCK, pattern) for pattern in url_filter.NON_CONTENT_PATTERNS
    ]
    patterns = url_filter.build_literal_rules(
        spark, ["action", "pattern"], non_content_rules
    )
    rules = url_filter.build_site_rules(sites).union(
        url_filter.build_pattern_rules(patterns)
    )
    is_site_rule = F.col("priority") == url_filter.SITE_PRIORITY
    return url_filter.apply_url_rules(_table(spark, sf_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return five approximate cosine nearest neighbours for every 50th vector, via curve search."""
    embeddings = _table(spark, sf_dir, "embeddings")
    return approximate_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(_table(spark, folder, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
