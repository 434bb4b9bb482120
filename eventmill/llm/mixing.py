"""Resample a corpus to target mixture weights using soft domain assignments.

A classifier trained on labelled data predicts each document's posterior over domains. Projected
gradient descent then fits a sampling rate per document, between 0 and a maximum, to minimize the
squared error between each domain's expected and target token counts. Sources are fitted jointly
as a second set of groups with hard assignments. Token counts are word counts.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.llm.linear import HashedClassifier, fit_classifier
from eventmill.llm.runtime import (
    ScratchStorage,
    make_arrow_udf,
    map_batches,
    uniform,
    sanitize_text,
    with_struct_fields,
)
from eventmill.llm.words import Words, to_list_array
from eventmill.operators.joins import lookup_join

MAX_DOMAINS = 256
# Relative convergence tolerance. Fitting stops when every group is within this tolerance of its
# target, or when no group changes by more than a tenth of the tolerance between passes.
TOLERANCE = 0.002


@dataclass(frozen=True)
class MixtureTargets:
    """Target mixture settings. Weights need not sum to one, and unlisted groups get zero weight.

    If weights are omitted, each group is weighted by its token count raised to ``smoothing``, which
    upsamples small groups. Each source is a group, including the null source. ``token_share`` is
    the output size as a multiple of the corpus size, and ``max_rate`` is the maximum sampling rate
    per document.
    """

    domain_weights: Mapping[str, float] | None = None
    source_weights: Mapping[str, float] | None = None
    smoothing: float = 0.7
    token_share: float = 1.0
    max_rate: float = 4.0


@dataclass(frozen=True)
class DomainModel:
    """Text domain classifier. ``domains`` is ``[None]`` if the training data had no labels."""

    domains: list[str | None]
    classifier: HashedClassifier

    def describe(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return ``source, n_tokens, posteriors`` for a batch with ``source`` and ``text``."""
        words = Words.of(batch["text"])
        posteriors = self.classifier.posteriors(words).ravel()
        offsets = np.arange(len(batch) + 1) * len(self.domains)
        return pa.record_batch(
            [batch["source"], words.counts, to_list_array(offsets, posteriors)],
            names=["source", "n_tokens", "posteriors"],
        )


@dataclass(frozen=True)
class OptimizerState:
    """State shared by all documents: initial and maximum rates, and per-domain gradient steps.

    Each gradient step is one scalar per group. Replaying the steps recomputes a document's rate
    from its group memberships, so rates are never persisted between passes or joined to the texts.
    """

    start_rate: float
    max_rate: float
    domain_steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray, source_steps: pa.ListArray) -> np.ndarray:
        """Replay the steps with Nesterov momentum, clipping to ``[0, max_rate]`` after each."""
        source_step_matrix = _to_matrix(source_steps, len(self.domain_steps))
        rates = prev_rates = np.full(len(posteriors), self.start_rate)
        for i, step in enumerate(self.domain_steps):
            lookahead = rates + _momentum(i) * (rates - prev_rates)
            unclipped_rates = lookahead - posteriors @ step - source_step_matrix[:, i]
            prev_rates = rates
            rates = np.clip(unclipped_rates, 0, self.max_rate)
        return rates


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. ``groups`` is a materialized table with one row per domain or source.

    Its columns include ``is_domain, name, wanted_tokens, expected_tokens`` and ``steps``.
    """

    model: DomainModel
    descent: OptimizerState
    groups: DataFrame


def train_domain_model(labelled_df: DataFrame, sample_size: int = 5000) -> DomainModel:
    """Train on up to ``sample_size`` rows of ``labelled_df`` (``doc_id, text, domain``).

    Rows with a null domain are ignored. More than ``MAX_DOMAINS`` domains raises ``ValueError``.
    """
    labelled_df = labelled_df.filter("domain IS NOT NULL").select(
        "doc_id", sanitize_text().alias("text"), F.col("domain").cast("string")
    )
    domain_rows = labelled_df.select("domain").distinct().take(MAX_DOMAINS + 1)
    if len(domain_rows) > MAX_DOMAINS:
        raise ValueError(f"the labelled table has more than {MAX_DOMAINS} domains")
    domains = sorted(row.domain for row in domain_rows) or [None]

    def one_hot_encode(batch: pa.RecordBatch) -> np.ndarray:
        return np.eye(len(domains))[
            pc.index_in(batch["domain"], pa.array(domains)).to_numpy()
        ]

    return DomainModel(
        domains,
        fit_classifier(
            labelled_df, _features, one_hot_encode, len(domains), sample_size
        ),
    )


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    targets: MixtureTargets = MixtureTargets(),
    max_passes: int = 60,
) -> Mixture:
    """Fit sampling rates for ``docs`` (``text``, ``source``), approximating infeasible targets.

    Texts are read once. Each pass joins group memberships to the per-source gradient steps and
    sums tokens by group. The join is broadcast if the steps table is small, and otherwise salted
    for skewed sources. Only domain steps are collected to the driver. Errors are weighted by
    inverse group size, so all groups share a stable step size: 1/2, as each document belongs to
    two groups.
    """
    scratch = ScratchStorage(docs.sparkSession, "mixture")
    memberships_df = scratch.store(
        map_batches(
            docs.select(*_input_columns()),
            model.describe,
            "source string, n_tokens bigint, posteriors array<double>",
        ).withColumn("doc_id", F.monotonically_increasing_id())
    )
    descent = OptimizerState(
        float(min(targets.token_share, targets.max_rate)), targets.max_rate
    )
    groups_df = _init_groups(
        memberships_df, model, targets, descent.start_rate, scratch
    )
    step, _ = _get_step_and_convergence(groups_df, model)
    for _ in range(max_passes):
        descent = replace(descent, domain_steps=(*descent.domain_steps, step))
        updated_groups_df = groups_df.withColumn(
            "steps", F.array_append("steps", _next_step())
        )
        prev_groups_df = groups_df
        groups_df = scratch.store(
            _update_expected_tokens(memberships_df, model, descent, updated_groups_df)
        )
        scratch.release(prev_groups_df)
        step, converged = _get_step_and_convergence(groups_df, model)
        if converged:
            break
    scratch.release(memberships_df)
    return Mixture(model, descent, groups_df)


def assign_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``domain, domain_posterior, n_tokens, rate`` and the sampled number of ``copies``.

    ``copies`` is the rate stochastically rounded using a hash of ``doc_id`` and ``text``, so it is
    unbiased, deterministic and identical for duplicate rows. Null and blank texts get zero tokens
    and a rate of 0. Ties between domains are broken by name. Sources not seen during fitting have
    no gradient steps, so their rates depend only on the domain posteriors.
    Existing output columns are overwritten and others are preserved. Empty input returns no rows.
    """
    docs, rate_struct, temp_col = _prepare_rates(docs, mixture)
    rate_struct = rate_struct.withField(
        "copies", _sample_copy_count(rate_struct["rate"], seed)
    )
    fields = "domain", "domain_posterior", "n_tokens", "rate", "copies"
    return with_struct_fields(docs, rate_struct, *fields).drop(temp_col)


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by the ``copies`` count from ``assign_rates``."""
    docs, rate_struct, temp_col = _prepare_rates(docs, mixture)
    row = F.struct("*").dropFields(temp_col)
    copy_counts_df = docs.select(
        row.alias("row"), _sample_copy_count(rate_struct["rate"], seed).alias("copies")
    )
    return copy_counts_df.select(F.inline(F.array_repeat("row", "copies")))


def _input_columns() -> list[Column]:
    return [
        F.col("source").cast("string").alias("source"),
        sanitize_text().alias("text"),
    ]


def _features(words: Words) -> list[np.ndarray]:
    return [words.folded_hashes]


def _to_matrix(rows: pa.ListArray, width: int) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), width)


def _momentum(step_number: int | Column) -> float | Column:
    return step_number / (step_number + 3)


def _sample_copy_count(rate: Column, seed: int) -> Column:
    return F.floor(rate + uniform(F.lit(seed), "doc_id", "text")).cast("int")


def _init_groups(
    memberships_df: DataFrame,
    model: DomainModel,
    targets: MixtureTargets,
    start_rate: float,
    scratch: ScratchStorage,
) -> DataFrame:
    """Build the initial table of available and target token counts for each group."""
    tokens = F.col("available_tokens")
    domain_tokens_df = memberships_df.select(
        "n_tokens", F.posexplode("posteriors")
    ).select(
        F.lit(True).alias("is_domain"),
        F.lit(model.domains).cast("array<string>")[F.col("pos")].alias("name"),
        (F.col("col") * F.col("n_tokens")).alias("tokens"),
    )
    group_tokens_df = domain_tokens_df.union(
        memberships_df.select(F.lit(False), "source", "n_tokens")
    )
    group_sizes_df = scratch.store(
        group_tokens_df.groupBy("is_domain", "name").agg(
            F.sum("tokens").alias("available_tokens")
        )
    )
    domain_weights = targets.domain_weights
    domain_weights = (
        None
        if domain_weights is None
        else {name: domain_weights.get(name, 0.0) for name in model.domains}
    )
    shares_df = _with_shares(
        group_sizes_df.filter("is_domain"), domain_weights, targets.smoothing
    ).union(
        _with_shares(
            group_sizes_df.filter("NOT is_domain"),
            targets.source_weights,
            targets.smoothing,
        )
    )
    total_tokens = memberships_df.agg(F.sum("n_tokens")).first()[0] or 0
    groups_df = scratch.store(
        shares_df.select(
            *group_sizes_df.columns,
            (F.col("share") * targets.token_share * total_tokens).alias(
                "wanted_tokens"
            ),
            (tokens * start_rate).alias("expected_tokens"),
            (tokens * start_rate).alias("earlier_tokens"),
            F.array().cast("array<double>").alias("steps"),
        )
    )
    scratch.release(group_sizes_df)
    return groups_df


def _with_shares(
    groups_df: DataFrame, target_weights: Mapping[str, float] | None, smoothing: float
) -> DataFrame:
    if target_weights is None:
        tokens = F.col("available_tokens")
        weighted_df = groups_df.withColumn(
            "weight", F.when(tokens > 0, tokens**smoothing)
        )
        weights = np.array([weighted_df.agg(F.sum("weight")).first()[0] or 0.0])
    else:
        weights = np.array(list(target_weights.values()), float)
        weights_table = pa.table(
            {"named": pa.array(list(target_weights), pa.string()), "weight": weights}
        )
        weights_df = groups_df.sparkSession.createDataFrame(weights_table)
        weighted_df = groups_df.join(weights_df, F.expr("name <=> named"), "left")
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    share = F.coalesce("weight", F.lit(0.0)) / float(weights.sum() or 1)
    return weighted_df.select(*groups_df.columns, share.alias("share"))


def _next_step() -> Column:
    available = F.col("available_tokens")
    expected = F.col("expected_tokens")
    lookahead = expected + _momentum(F.size("steps")) * (
        expected - F.col("earlier_tokens")
    )
    step = (lookahead - F.col("wanted_tokens")) / F.greatest(available, F.lit(1e-9)) / 2
    return F.when(available > 0, step).otherwise(0.0)


def _get_step_and_convergence(
    groups_df: DataFrame, model: DomainModel
) -> tuple[np.ndarray, bool]:
    """Return each domain's next step and a convergence flag. Sources are collected as one row."""
    target = F.col("wanted_tokens")
    expected = F.col("expected_tokens")
    abs_tolerance = TOLERANCE * F.when(target > 0, target).otherwise(
        F.col("available_tokens") / 10
    )
    rows = (
        groups_df.groupBy(
            "is_domain", F.when(F.col("is_domain"), F.col("name")).alias("domain")
        )
        .agg(
            F.max(_next_step()).alias("step"),
            F.every(F.abs(expected - target) <= abs_tolerance).alias("reached"),
            F.every(
                F.abs(expected - F.col("earlier_tokens")) <= abs_tolerance / 10
            ).alias("still"),
        )
        .collect()
    )
    step_by_domain = {row.domain: row.step for row in rows if row.is_domain}
    converged = all(row.reached for row in rows) or all(row.still for row in rows)
    return (
        np.array([step_by_domain.get(name, 0.0) for name in model.domains]),
        converged,
    )


def _update_expected_tokens(
    memberships_df: DataFrame,
    model: DomainModel,
    descent: OptimizerState,
    groups_df: DataFrame,
) -> DataFrame:
    """Recompute each group's expected token count after applying the gradient steps."""
    partial_sums_df = map_batches(
        _with_source_steps(memberships_df, groups_df, "steps"),
        partial(_sum_tokens_by_group, model.domains, descent),
        "is_domain boolean, name string, tokens double",
    )
    return (
        groups_df.unionByName(partial_sums_df, allowMissingColumns=True)
        .groupBy("is_domain", "name")
        .agg(
            F.max("available_tokens").alias("available_tokens"),
            F.max("wanted_tokens").alias("wanted_tokens"),
            F.sum("tokens").alias("expected_tokens"),
            F.max("expected_tokens").alias("earlier_tokens"),
            F.flatten(F.collect_list("steps")).alias("steps"),
        )
    )


def _sum_tokens_by_group(
    domains: list[str | None], descent: OptimizerState, batch: pa.RecordBatch
) -> pa.RecordBatch:
    posteriors = _to_matrix(batch["posteriors"], len(domains))
    tokens = descent.rates(posteriors, batch["steps"]) * batch["n_tokens"].to_numpy()
    sources = batch["source"].dictionary_encode(null_encoding="encode")
    names = pa.concat_arrays(
        [pa.array(domains, sources.dictionary.type), sources.dictionary]
    )
    sums = np.concatenate(
        [tokens @ posteriors, np.bincount(sources.indices.to_numpy(), tokens)]
    )
    is_domain = np.arange(len(names)) < len(domains)
    return pa.record_batch({"is_domain": is_domain, "name": names, "tokens": sums})


def _with_source_steps(
    rows: DataFrame, groups_df: DataFrame, output_col: str
) -> DataFrame:
    """Join the gradient steps on ``source`` as ``output_col``; unmatched sources get null."""

    def make_join_key(col_name: str) -> Column:
        # Make the join null-safe. The prefix keeps other sources from colliding with the null key.
        prefixed = F.concat(F.lit("="), F.col(col_name).cast("string"))
        return F.coalesce(prefixed, F.lit("")).alias("key")

    steps_df = groups_df.filter("NOT is_domain").select(make_join_key("name"), "steps")
    # doc_id spreads a skewed source across salts even if its rows are identical or unhashable.
    keyed_df = rows.select(
        make_join_key("source"), "doc_id", F.struct("*").alias("row")
    )
    return lookup_join(keyed_df, steps_df, ["key"]).select(
        "row.*", F.col("steps").alias(output_col)
    )


def _prepare_rates(docs: DataFrame, mixture: Mixture) -> tuple[DataFrame, Column, str]:
    """Return ``docs`` with a temporary steps column, the rate struct, and that column's name."""
    temp_col = f"steps_{uuid4().hex}"
    steps = F.coalesce(
        temp_col, F.array_repeat(F.lit(0.0), len(mixture.descent.domain_steps))
    )
    schema = "domain string, domain_posterior double, n_tokens bigint, rate double"
    rate_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_compute_batch_rates, mixture.model, mixture.descent),
        schema,
    )
    rate_struct = rate_udf(F.struct(*_input_columns(), steps.alias("steps")))
    return _with_source_steps(docs, mixture.groups, temp_col), rate_struct, temp_col


def _compute_batch_rates(
    model: DomainModel, descent: OptimizerState, rows: pa.StructArray
) -> pa.StructArray:
    batch = pa.RecordBatch.from_struct_array(rows)
    memberships = model.describe(batch)
    posteriors = _to_matrix(memberships["posteriors"], len(model.domains))
    token_counts = memberships["n_tokens"].to_numpy()
    columns = {
        "domain": pa.array(model.domains, pa.string()).take(posteriors.argmax(axis=1)),
        "domain_posterior": posteriors.max(axis=1),
        "n_tokens": token_counts,
        "rate": np.where(
            token_counts > 0, descent.rates(posteriors, batch["steps"]), 0.0
        ),
    }
    return pa.record_batch(columns).to_struct_array()
