"""Named queries that run the corpus operators on the full tables of a dataset.

The tables are ``documents`` (``doc_id, text, lang, source, n_chars``), ``embeddings`` (``vec_id,
embedding, label``) and ``pages`` (``page_id, url, html``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm import bpe
from eventmill.llm.embedding_duplicates import near_duplicate_vectors
from eventmill.llm.language import identify_language, train_language_model
from eventmill.llm.licenses import scan_licenses
from eventmill.llm.main_text import extract_main_text, train_extractor
from eventmill.llm.mixing import (
    Mixture,
    MixtureTargets,
    assign_rates,
    fit_mixture,
    train_domain_model,
)
from eventmill.llm.near_duplicates import ChosenPathConfig, near_duplicate_groups
from eventmill.llm.page_layouts import generate_synthetic_pages
from eventmill.llm.quality import score_quality, train_quality_model
from eventmill.llm.secret_model import generate_labelled_samples, train_markov_model
from eventmill.llm.secret_scan import (
    RANDOM_TOKEN_RULE,
    RULES,
    SecretScanner,
    find_secrets,
)
from eventmill.sources.datasets import load

TOKENIZER_FILE = "byte_bpe_50k.json"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and keep flag from a weakly supervised model."""
    docs = load(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return tokenize_documents(load(spark, data_dir, "documents")).drop("token_ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    return near_duplicate_groups(
        load(spark, data_dir, "documents"), ChosenPathConfig(shingle_words=4)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, their spans and the most restrictive family."""
    licenses = F.col("licenses")
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        F.size(licenses).cast("bigint").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct(licenses["license"])), ",").alias(
            "license_ids"
        ),
        "license_family",
        F.array_max(licenses["coverage"]).alias("coverage"),
        _format_spans(licenses, "license").alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group vectors that share a label and have a cosine similarity of at least 0.98."""
    return near_duplicate_vectors(load(spark, data_dir, "embeddings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of rule-based spans, and all spans.

    Rule-based spans cover the full match, so an assignment's span includes the variable name.
    """
    docs = load(spark, data_dir, "documents")

    def count_secrets(kind: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    rule_spans = F.filter(
        "secrets", lambda span: span["kind"] != RANDOM_TOKEN_RULE.kind
    )
    return find_secrets(docs, build_secret_scanner(docs), whole_matches=True).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        F.sha2(_format_spans(rule_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
        count_secrets(RANDOM_TOKEN_RULE.kind),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    model = train_extractor(generate_synthetic_pages(spark))
    return extract_main_text(load(spark, data_dir, "pages"), model).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document sampling rates for a mixture that upweights small sources and languages."""
    docs = load(spark, data_dir, "documents")
    return assign_rates(docs, fit_language_mixture(docs, MixtureTargets())).select(
        "doc_id", "source", "domain", "domain_posterior", "n_tokens", "rate", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out 25% of documents from training."""
    docs = load(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    return identify_language(
        docs, train_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        _format_spans(F.col("spans"), "lang").alias("spans"),
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode ``docs`` with the vocabulary in ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.Vocabulary.load(os.path.join(vocabulary_dir, TOKENIZER_FILE))
    ids_text = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(docs, bpe.compile_encoder(docs, vocabulary)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_text, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def build_secret_scanner(docs: DataFrame) -> SecretScanner:
    """Build a scanner whose model is trained to treat words from ``docs`` as non-random."""
    return SecretScanner(train_markov_model(generate_labelled_samples(docs)))


def fit_language_mixture(docs: DataFrame, targets: MixtureTargets) -> Mixture:
    """Fit sampling rates with languages as domains, training on rows that have a language label."""
    model = train_domain_model(
        docs.select("doc_id", "text", F.col("lang").alias("domain"))
    )
    return fit_mixture(docs, model, targets)


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
