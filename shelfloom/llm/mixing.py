"""Corpus mixing to match target weights for sources and for domains with soft membership.

A document of n tokens sampled at rate r contributes r * n tokens to its source, and r * n times
its posterior to each domain. The rates are fitted by non-negative least squares so that these
expected totals match their targets. An upper bound on the rates is optional.

The solver is projected gradient descent with lazy projection (Zinkevich, "Online convex
programming and generalized infinitesimal gradient ascent", 2003) and momentum. A document's
gradient is a linear combination of its memberships, so the sum of all steps reduces to one
coefficient per target, and a rate is that sum projected onto the allowed range. Each step is
therefore one aggregation over a narrow table, and rates are never stored, shuffled or collected.
Per-source totals, targets and coefficients stay in a materialized table, so there is no limit on
the number of sources. All row processing runs in the JVM.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from shelfloom.llm.domains import DomainClassifier, tokens
from shelfloom.llm.frames import (
    with_lookup_value,
    nested_literal,
    let,
    uniform,
    with_struct_fields,
)
from shelfloom.operators.joins import make_unique_column_name
from shelfloom.sources.scratch import ScratchTable, materialize

TOLERANCE = 1e-3

# Momentum makes the loss oscillate, so progress is measured over this many steps.
_PROGRESS_STEPS = 5


@dataclass(frozen=True)
class MixtureTargets:
    """Relative token weights per domain, in the classifier's order, and per source.

    `sources` is a mapping or a DataFrame of (source, weight). All unlisted sources, including the
    null source, share the `other_sources` weight. Without source weights only the domains are
    mixed, and vice versa.
    """

    domains: Sequence[float] = ()
    sources: Mapping[str, float] | DataFrame | None = None
    other_sources: float = 0.0


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. Each list has one entry per domain, then one for unlisted sources.

    `sources` has each listed `source` with its `coefficient`, `target_tokens` and `expected_tokens`.
    """

    n_domains: int
    sources: ScratchTable
    base_rate: float
    max_rate: float
    coefficients: Sequence[float]
    target_tokens: Sequence[float | None] = ()
    expected_tokens: Sequence[float] = ()

    def with_source(
        self, docs: DataFrame, source: str, output_col: str, *fields: str
    ) -> DataFrame:
        """Add `output_col`, a struct of `fields` for each row's source, or null if it is unlisted."""
        lookup = replace(
            self.sources, rows=self.sources.rows.select("source", struct(*fields))
        )
        return with_lookup_value(docs, col(source).cast("string"), lookup, output_col)

    def rate(self, source_coefficient: Column) -> Column:
        """Return the sampling rate expression. Requires a `posteriors` column."""
        coefficients = nested_literal(list(self.coefficients), "array<double>")
        domain_terms = (
            col("posteriors")[k] * coefficients[k] for k in range(self.n_domains)
        )
        source_term = coalesce(source_coefficient, coefficients[self.n_domains])
        return self.projected(sum(domain_terms, self.base_rate + source_term))

    def projected(self, rate: Column) -> Column:
        """Clamp `rate` to the range [0, `max_rate`]."""
        return least(greatest(rate, lit(0.0)), lit(self.max_rate))


def with_memberships(
    docs: DataFrame, classifier: DomainClassifier, text: str = "text"
) -> DataFrame:
    """Add `n_tokens` and the domain `posteriors`. A null text has no tokens and gets the priors."""

    def compute_memberships(words: Column) -> Column:
        n_tokens = size(words).cast("bigint")
        posteriors = classifier.posteriors(words)
        return struct(n_tokens.alias("n_tokens"), posteriors.alias("posteriors"))

    return with_struct_fields(docs, let(tokens(text), compute_memberships))


def tempered_targets(
    docs: DataFrame, n_domains: int, exponent: float, source: str = "source"
) -> MixtureTargets:
    """Build targets by raising token totals to `exponent`: 1 keeps the mix, and less flattens it.

    Each source gets its own weight, and rows with a null source count as one additional source.
    """

    def compute_weight(n_tokens: Column) -> Column:
        return when(F.sum(n_tokens) > 0, F.sum(n_tokens) ** exponent).otherwise(0.0)

    n_tokens = col("n_tokens")
    by_domain = (
        compute_weight(n_tokens * col("posteriors")[k]) for k in range(n_domains)
    )
    *domains, other_sources = docs.agg(
        *by_domain, compute_weight(when(isnull(source), n_tokens))
    ).first()
    by_source = docs.where(isnotnull(source)).groupBy(source)
    return MixtureTargets(
        domains,
        by_source.agg(compute_weight(n_tokens)).toDF("source", "weight"),
        other_sources,
    )


def fit_mixture(
    docs: DataFrame,
    targets: MixtureTargets,
    source: str = "source",
    *,
    token_share: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = TOLERANCE,
) -> Mixture:
    """Fit sampling rates so that `docs`, a materialized `with_memberships` result, meets `targets`.

    The token budget is `token_share` of the corpus. Gradient descent starts from uniform rates and
    stops when every total is within `tolerance` of its target, relative to the tokens available
    for it. Infeasible targets, such as a weight for a missing source, produce a warning and the
    least-squares solution, where the loss has plateaued and its projected gradient vanishes.
    Compare `expected_tokens` with `target_tokens` to see which targets were missed.
    """
    docs = docs.select(
        col(source).cast("string").alias("source"), "n_tokens", "posteriors"
    )
    n_domains = len(targets.domains)
    weights = _source_weights(docs.sparkSession, targets)
    identity_mixture = Mixture(n_domains, weights, 1.0, 1.0, [0.0] * (n_domains + 1))
    mixture = _with_expected_tokens(
        docs, identity_mixture, n_tokens=F.sum("expected_tokens")
    )
    weights.discard()

    available_tokens = mixture.expected_tokens
    budget = token_share * _get_metric(mixture.sources, "n_tokens")
    weight_sums = (
        sum(targets.domains),
        _get_metric(weights, "weight") + targets.other_sources,
    )
    domain_scale, source_scale = (
        budget / total if total else None for total in weight_sums
    )
    weights_and_scales = zip(
        [*targets.domains, targets.other_sources],
        [domain_scale] * n_domains + [source_scale],
    )
    target_tokens = [
        None if scale is None else weight * scale
        for weight, scale in weights_and_scales
    ]
    step_size = 1 / max(sum(map(bool, weight_sums)), 1)

    mixture = replace(
        mixture,
        base_rate=min(token_share, max_rate),
        max_rate=max_rate,
        target_tokens=target_tokens,
    )
    updates = {
        "supply": col("expected_tokens"),
        "target_tokens": col("weight") * lit(source_scale).cast("double"),
        "reached": col("coefficient"),
    }
    shortfall = col("target_tokens") - col("expected_tokens")
    source_residual = coalesce(try_divide(shortfall, "supply"), lit(0.0))
    error_metrics = {
        "loss": F.sum(col("supply") * source_residual**2),
        "gap": F.max(F.abs(source_residual)),
        "n_missed": count_if(F.abs(shortfall) > tolerance * col("supply")),
    }
    losses, iterate, steps_since_restart = [], mixture.coefficients, 0
    while True:
        prev_sources = mixture.sources
        mixture = _with_expected_tokens(
            docs, _with_source_columns(mixture, updates), **error_metrics
        )
        prev_sources.discard()
        residuals = [
            (target - total) / available if available and target is not None else 0.0
            for target, total, available in zip(
                target_tokens, mixture.expected_tokens, available_tokens
            )
        ]
        loss = sum(
            available * residual**2
            for available, residual in zip(available_tokens, residuals)
        )
        loss += _get_metric(mixture.sources, "loss")
        if max(_get_metric(mixture.sources, "gap"), *map(abs, residuals)) <= tolerance:
            break
        if not math.isfinite(loss):
            raise ValueError("Weights, token counts and posteriors must be finite")
        steps_since_restart = (
            steps_since_restart + 1 if losses and loss <= losses[-1] else 0
        )
        losses.append(loss)
        prev_best_loss = min(losses[:-_PROGRESS_STEPS], default=math.inf)
        if loss >= (1 - tolerance) * prev_best_loss:
            with_residuals = _with_source_columns(mixture, {"gap": source_residual})
            if _is_infeasible_optimum(
                docs, with_residuals, residuals, loss, budget, tolerance
            ):
                break

        momentum = steps_since_restart / (steps_since_restart + 3)
        prev_iterate = iterate
        iterate = [
            coef + step_size * residual
            for coef, residual in zip(mixture.coefficients, residuals)
        ]
        lookahead = [
            curr + momentum * (curr - prev) for curr, prev in zip(iterate, prev_iterate)
        ]
        mixture = replace(mixture, coefficients=lookahead)
        source_iterate = col("coefficient") + step_size * source_residual
        updates = {
            "reached": source_iterate,
            "coefficient": source_iterate
            + momentum * (source_iterate - col("reached")),
        }

    n_missed = int(_get_metric(mixture.sources, "n_missed")) + sum(
        target is not None and abs(target - total) > tolerance * available
        for target, total, available in zip(
            target_tokens, mixture.expected_tokens, available_tokens
        )
    )
    if n_missed:
        warnings.warn(f"The closest mix misses {n_missed} of its targets", stacklevel=2)
    return mixture


def with_copy_counts(
    docs: DataFrame, mixture: Mixture, key: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Add the sampling `rate` and its unbiased stochastic rounding, `n_copies`.

    Rounding is seeded only by the key and token count, so reruns and duplicate rows agree.
    """
    n_copies = floor(col("rate") + uniform("copies", key, "n_tokens")).cast("int")
    lookup_col = make_unique_column_name("_source", docs)
    joined = mixture.with_source(docs, source, lookup_col, "coefficient")
    with_rates = joined.withColumn(
        "rate", mixture.rate(col(lookup_col)["coefficient"])
    ).drop(lookup_col)
    return with_rates.withColumn("n_copies", n_copies)


def resample(docs: DataFrame) -> DataFrame:
    """Repeat each row `n_copies` times, adding a zero-based `copy` index."""
    # A filter on `n_copies` would be pushed down below the classifier and evaluate it again.
    copy_indices = F.slice(sequence(lit(0), "n_copies"), 1, col("n_copies"))
    return docs.withColumn("copy", explode(copy_indices))


def _source_weights(spark: SparkSession, targets: MixtureTargets) -> ScratchTable:
    """Materialize each listed source with its total weight and an initial coefficient of zero."""
    weights = targets.sources
    if not isinstance(weights, DataFrame):
        weight_map = nested_literal(dict(weights or {}), "map<string, double>")
        weights = spark.range(1, numPartitions=1).select(explode(weight_map))
    listed_sources = weights.toDF("source", "weight").where("source IS NOT NULL")
    totals = listed_sources.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum("weight").cast("double").alias("weight"), lit(0.0).alias("coefficient")
    )
    return materialize(totals, weight=F.sum("weight"))


def _with_source_columns(mixture: Mixture, columns: dict[str, Column]) -> Mixture:
    rows = mixture.sources.rows.withColumns(columns)
    return replace(mixture, sources=replace(mixture.sources, rows=rows))


def _with_expected_tokens(
    docs: DataFrame, mixture: Mixture, **metrics: Column
) -> Mixture:
    """Return the mixture with recomputed expected tokens and a newly materialized sources table."""
    n_sampled = mixture.rate(col("own.coefficient")) * col("n_tokens")
    contributions = {
        f"domain_{k}": n_sampled * col("posteriors")[k]
        for k in range(mixture.n_domains)
    }
    contributions["unnamed"] = when(isnull("own"), n_sampled)
    token_exprs = {"expected_tokens": n_sampled, **contributions}
    doc_tokens = mixture.with_source(docs, "source", "own", "coefficient").select(
        when(isnotnull("own"), col("source")).alias("source"),
        *(expr.alias(name) for name, expr in token_exprs.items()),
    )
    source_state = mixture.sources.rows.drop("expected_tokens")
    by_source = doc_tokens.unionByName(source_state, allowMissingColumns=True).groupBy(
        "source"
    )
    totals = by_source.agg(
        *(F.max(name).alias(name) for name in source_state.columns if name != "source"),
        *(coalesce(F.sum(name), lit(0.0)).alias(name) for name in token_exprs),
    )
    table = materialize(
        totals, **{name: F.sum(name) for name in contributions}, **metrics
    )
    listed_sources = replace(
        table, rows=table.rows.where("source IS NOT NULL").drop(*contributions)
    )
    return replace(
        mixture,
        sources=replace(listed_sources, n_rows=mixture.sources.n_rows),
        expected_tokens=[_get_metric(table, name) for name in contributions],
    )


def _is_infeasible_optimum(
    docs: DataFrame,
    mixture: Mixture,
    residuals: Sequence[float],
    loss: float,
    budget: float,
    tolerance: float,
) -> bool:
    """Check whether the targets are infeasible and every source's projected step is negligible.

    Small steps alone could just mean slow convergence. Rates that met the targets would increase
    the negative gradient, summed over the sampled tokens, by `loss`. The targets are therefore
    infeasible if even the upper bound on that sum, given `budget` and `max_rate`, falls short.
    """
    rate = mixture.rate(col("own.coefficient"))
    n_tokens = col("n_tokens")
    domain_terms = (
        col("posteriors")[k] * residuals[k] for k in range(mixture.n_domains)
    )
    neg_grad = sum(domain_terms, coalesce("own.gap", lit(residuals[-1])))
    joined = mixture.with_source(
        docs.where(n_tokens > 0), "source", "own", "coefficient", "gap"
    )
    token_delta = F.abs(mixture.projected(rate + neg_grad) - rate) * n_tokens
    by_source = joined.groupBy("source").agg(
        (F.sum(token_delta) / F.sum(n_tokens)).alias("moved"),
        F.max(neg_grad).alias("strongest"),
        F.sum(neg_grad * rate * n_tokens).alias("drawn"),
        F.sum(
            when(neg_grad > 0, neg_grad * mixture.max_rate * n_tokens).otherwise(0.0)
        ).alias("allowed"),
    )
    upper_bound = least(budget * F.max("strongest"), F.sum("allowed"))
    is_infeasible = upper_bound < F.sum("drawn") + loss
    return by_source.agg(is_infeasible & (F.max("moved") <= tolerance)).first()[0]


def _get_metric(table: ScratchTable, name: str) -> float:
    return table.metrics[name] or 0.0
