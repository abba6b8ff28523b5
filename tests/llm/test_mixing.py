"""Test fitted sampling rates against their targets and a per-document reference solver."""

import random

import numpy as np
import pytest

from corpus_pipeline import mix_sources
from shelfloom.llm.domains import fit_domain_classifier
from shelfloom.llm.mixing import (
    MixtureTargets,
    fit_mixture,
    resample,
    with_copy_counts,
    with_memberships,
)
from shelfloom.llm.queries import mixing_rates
from shelfloom.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TABLES,
    collect_ordered_by_id,
    documents,
    make_df,
    generate_text,
    write_corpus,
)
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def members(spark):
    rng = np.random.default_rng(7)
    sources = rng.choice(["big", "big", "big", "small", None], 600).tolist()
    posteriors = rng.dirichlet([2, 1, 0.5], 600).tolist()
    rows = zip(range(600), sources, rng.integers(0, 100, 600).tolist(), posteriors)
    columns = ["doc_id", "source", "n_tokens", "posteriors"]
    return materialize(spark.createDataFrame(rows, columns).coalesce(2)).rows


def test_posteriors_split_for_mixed_text_and_equal_priors_for_null_text(spark):
    rng = random.Random(8)
    labelled_rows = [
        (1, generate_text(rng, 300, lang), lang)
        for lang in ["north", "north", "south"] * 9
    ]
    classifier = fit_domain_classifier(
        make_df(spark, "documents", labelled_rows), "lang"
    )
    docs_df = documents(spark, [generate_text(rng, 50), "ka\tla", None])
    north, mixed, empty = collect_ordered_by_id(
        with_memberships(docs_df, classifier), "posteriors"
    )
    assert (
        north[0] > 0.99
        and 0.1 < mixed[0] < 0.9
        and empty == pytest.approx([2 / 3, 1 / 3])
    )


def test_mixture_meets_soft_domain_and_source_targets_jointly(members):
    targets = MixtureTargets([0.45, 0.3, 0.25], {"big": 2, "small": 2}, other_sources=1)
    rates_pdf = with_copy_counts(
        members, fit_mixture(members, targets, token_share=0.8)
    ).toPandas()
    shares = rates_pdf.rate * rates_pdf.n_tokens / (0.8 * rates_pdf.n_tokens.sum())
    assert rates_pdf.rate.min() == 0 and rates_pdf.rate.max() <= 4
    assert shares @ np.stack(rates_pdf.posteriors) == pytest.approx(
        targets.domains, abs=2e-3
    )
    source_shares = shares.groupby(rates_pdf.source, dropna=False).sum()
    assert list(source_shares) == pytest.approx([0.4, 0.4, 0.2], abs=2e-3)


def test_infeasible_targets_yield_least_squares_mixture(members):
    mixture = fit_mixture(members, MixtureTargets([0.1, 0.1, 0.8]), max_rate=2.0)
    members_pdf = members.toPandas()
    posteriors = np.stack(members_pdf.posteriors)
    target_tokens = np.array(mixture.target_tokens[:3])
    tokens = members_pdf.n_tokens.to_numpy()[:, None] * posteriors
    rates = np.ones(len(members_pdf))
    available_tokens = tokens.sum(axis=0)
    for _ in range(5000):
        rates = np.clip(
            rates + posteriors @ ((target_tokens - rates @ tokens) / available_tokens),
            0,
            2,
        )
    assert mixture.expected_tokens[:3] == pytest.approx(rates @ tokens, rel=0.02)


def test_resample_replicates_rows_by_sampling_rate(members):
    targets = MixtureTargets(sources={"big": 1, "small": 1, "absent": 0})
    rates_df = with_copy_counts(members, fit_mixture(members, targets))
    rates_pdf = rates_df.toPandas()
    sampled_pdf = resample(rates_df).toPandas()
    assert (abs(rates_pdf.n_copies - rates_pdf.rate) < 1).all() and len(
        sampled_pdf
    ) == rates_pdf.n_copies.sum()
    assert (
        not sampled_pdf.duplicated(["doc_id", "copy"]).any()
        and sampled_pdf.source.notna().all()
    )
    source_shares = (
        sampled_pdf.groupby("source").n_tokens.sum() / rates_pdf.n_tokens.sum()
    )
    assert list(source_shares) == pytest.approx([0.5, 0.5], abs=0.05)


def test_mixing_rates_rebalance_true_languages_and_sources(spark, sample_dir):
    rates_pdf = mixing_rates(spark, sample_dir).toPandas()
    languages = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    for group_key in (rates_pdf.source, rates_pdf.doc_id.map(languages)):
        weights = rates_pdf.n_tokens.groupby(group_key).sum() ** 0.5
        shares = (rates_pdf.rate * rates_pdf.n_tokens).groupby(
            group_key
        ).sum() / rates_pdf.n_tokens.sum()
        assert list(shares) == pytest.approx(list(weights / weights.sum()), abs=0.015)


def test_many_equal_sized_sources_keep_each_document_once(spark):
    rows = [(doc_id, "ka ro ti", "north", f"site{doc_id}") for doc_id in range(2000)]
    mixed_pdf = mix_sources(spark, make_df(spark, "documents", rows), "").toPandas()
    assert sorted(mixed_pdf.doc_id) == list(range(2000)) and np.allclose(
        mixed_pdf.rate, 1
    )


def test_many_sources_are_weighted_by_square_root_of_size(spark, tmp_path, as_if_large):
    sizes = 1 + np.arange(1500) % 9
    sources = [None, *(f"site{i}" for i in range(1499))]
    rows = [
        (doc_id, "ka " * sizes[doc_id], None, source)
        for doc_id, source in enumerate(sources)
    ]
    rates = collect_ordered_by_id(
        mixing_rates(spark, write_corpus(tmp_path, documents=rows)), "rate"
    )
    assert rates == pytest.approx(
        sizes**-0.5 * sizes.sum() / (sizes**0.5).sum(), abs=1e-3
    )


def test_tiny_source_is_upsampled_to_its_target(spark, tmp_path):
    sizes = np.array([1] + [100] * 20)
    rows = [
        (doc_id, "ka " * size, None, f"site{doc_id}")
        for doc_id, size in enumerate(sizes)
    ]
    rates = collect_ordered_by_id(
        mixing_rates(spark, write_corpus(tmp_path, documents=rows)), "rate"
    )
    assert rates[0] == pytest.approx(sizes.sum() / (sizes**0.5).sum(), abs=1e-3)


def test_mixture_meets_targets_despite_slow_convergence(spark):
    rows = [(0, "a", 100, [0.51, 0.49]), (1, "a", 100, [0.49, 0.51])]
    similar_docs_df = spark.createDataFrame(
        rows, ["doc_id", "source", "n_tokens", "posteriors"]
    )
    similar_docs_df = materialize(similar_docs_df.coalesce(1)).rows
    mixture = fit_mixture(
        similar_docs_df, MixtureTargets([0.508, 0.492]), tolerance=0.011
    )
    assert mixture.expected_tokens[:2] == pytest.approx([101.6, 98.4], abs=1.1)


def test_infeasible_targets_are_reported(members):
    with pytest.warns(UserWarning, match="misses 1 of its targets"):
        mixture = fit_mixture(members, MixtureTargets(sources={"big": 1, "absent": 1}))
    below_target_df = mixture.sources.rows.where(
        "expected_tokens < 0.99 * target_tokens"
    )
    assert [row.source for row in below_target_df.collect()] == ["absent"]


def test_mixing_rates_handle_edge_case_and_empty_corpora(
    spark, odd_corpus, empty_corpus
):
    rates_pdf = mixing_rates(spark, odd_corpus).toPandas()
    assert len(rates_pdf) == len(EDGE_CASE_TABLES["documents"])
    assert np.isfinite(rates_pdf.rate).all() and rates_pdf.rate.min() >= 0
    sizes = rates_pdf.n_tokens.groupby(rates_pdf.source, dropna=False).sum()
    sampled_tokens = (
        (rates_pdf.rate * rates_pdf.n_tokens)
        .groupby(rates_pdf.source, dropna=False)
        .sum()
    )
    target_tokens = sizes.sum() * sizes**0.5 / (sizes**0.5).sum()
    assert list(sampled_tokens / sizes) == pytest.approx(
        list(target_tokens / sizes), abs=1e-3
    )
    assert mixing_rates(spark, empty_corpus).collect() == []
