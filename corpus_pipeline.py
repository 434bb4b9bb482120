"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, fits any model or statistics it needs on its input, and
returns documents with the same columns. The final stage returns token ids instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.llm.mixing import MixtureTargets, resample
from eventmill.llm.near_duplicates import drop_near_duplicates
from eventmill.llm.quality import drop_low_quality, train_quality_model
from eventmill.llm.queries import (
    fit_language_mixture,
    build_secret_scanner,
    tokenize_documents,
)
from eventmill.llm.runtime import ScratchStorage
from eventmill.llm.secret_scan import redact_secrets
from eventmill.sources.datasets import load

# Upsampling would reintroduce duplicates, so large groups are downsampled instead.
MIX = MixtureTargets(token_share=2 / 3, max_rate=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the weakly supervised classifier, including null or blank text."""
    return drop_low_quality(docs, train_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. Null text stays null."""
    redacted_df = redact_secrets(docs, build_secret_scanner(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to two thirds of the tokens, favouring underrepresented sources and languages.

    A null source is treated as its own group. Documents with no words are excluded.
    """
    return resample(docs, fit_language_mixture(docs, MIX))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and digests. Null text yields no tokens."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table, materialising each stage's output."""
    scratch = ScratchStorage(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.release(previous_docs)
    return docs
