"""Language identification with interpolated Kneser-Ney character models.

Spark counts the character n-grams of labelled documents. Each language's counts become sorted
arrays of n-gram hashes with probabilities and back-off weights (Chen and Goodman, "An empirical
study of smoothing techniques for language modeling", 1998). A text is assigned the language with
the lowest cross-entropy per character, and is rejected if that cross-entropy is far above what is
expected for held-out texts of the same language and length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    get,
    greatest,
    lit,
    percentile_approx,
    when,
)

from shelfloom.llm.frames import (
    nested_literal,
    uniform,
    sanitize_text,
    with_struct_fields,
)
from shelfloom.llm.text_batches import (
    find_sorted,
    mix64,
    apply_text_udf,
    split_batches,
    window_hashes,
)
from shelfloom.operators.arrow_batches import serialize_matrix, deserialize_matrix
from shelfloom.sources.scratch import materialize

UNDETERMINED = "und"
ORDER = 4
DOCS_PER_LANGUAGE = 5_000
MAX_LANGUAGES = 1_000
FALSE_REJECTION_RATE = 0.005

_MIN_CALIBRATION_DOCS = 20
_NORMAL_IQR = 1.349
# Cross-entropy variance decreases with text length, but levels off beyond this many characters
# because topics differ. Variance estimates are clamped to the floor, in squared bits.
_VARIANCE_SCALE_CHARS = 1_000
_VARIANCE_FLOOR = 0.005
_SPACE = ord(" ")


@dataclass(frozen=True)
class _NgramTable:
    """Sorted hashes, discounted probabilities and back-off weights for one n-gram order."""

    ngrams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    """One language's n-gram model, with the mean and variance of its held-out cross-entropy."""

    levels: list[_NgramTable]
    mean_bits: float = 0.0
    variance: float = math.inf

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from distinct n-grams (rows of code points) and their counts."""
        levels = []
        while ngrams.shape[1]:
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            contexts, context_ids = np.unique(
                _row_hashes(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            keys = _row_hashes(ngrams)
            sort_order = np.argsort(keys)
            probs = (counts - discount) / totals[context_ids]
            backoffs = discount * np.bincount(context_ids) / totals
            levels.insert(
                0, _NgramTable(keys[sort_order], probs[sort_order], contexts, backoffs)
            )
            # Lower orders use continuation counts: the number of distinct preceding characters.
            _, first_indices, counts = np.unique(
                _row_hashes(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return cls(levels)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models that back off to a shared alphabet plus an unknown character."""

    order: int
    alphabet_size: int
    by_language: dict[str, CharacterModel]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last character | preceding characters) for each language and n-gram."""
        result = np.full(
            (len(self.by_language), len(ngrams)), 1 / (self.alphabet_size + 1)
        )
        for depth in range(self.order):
            suffixes = ngrams[:, self.order - depth - 1 :]
            keys, key_ids = np.unique(_row_hashes(suffixes), return_inverse=True)
            contexts, context_ids = np.unique(
                _row_hashes(suffixes[:, :-1]), return_inverse=True
            )
            for row, model in zip(result, self.by_language.values()):
                level = model.levels[depth]
                row *= _lookup_values(level.contexts, level.backoffs, contexts, 1.0)[
                    context_ids
                ]
                row += _lookup_values(level.ngrams, level.shares, keys, 0.0)[key_ids]
        return result

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character, shaped (texts, languages), and each text's character count."""
        ngrams, ngram_ids, offsets = _extract_ngrams(texts, self.order)
        lengths = np.diff(offsets)
        bits = np.zeros((len(texts), len(self.by_language)))
        nonempty = np.flatnonzero(lengths)
        if len(nonempty):
            for column, surprisals in enumerate(-np.log2(self.probabilities(ngrams))):
                bits[nonempty, column] = np.add.reduceat(
                    surprisals[ngram_ids], offsets[nonempty]
                )
        return bits / np.maximum(lengths, 1)[:, None], lengths


def fit_language_models(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    *,
    order: int = ORDER,
    docs_per_language: int = DOCS_PER_LANGUAGE,
) -> LanguageModels:
    """Fit character models on a sample of about `docs_per_language` documents per label.

    Rows with a null label or no letters are ignored, and duplicates count once. The models keep
    every sampled n-gram, because the rarest determine the discounts and continuation counts, so
    model size grows with the sample. Raises `ValueError` for more than `MAX_LANGUAGES` labels.

    The sample is first scored with two-fold cross-validation to detect and drop mislabelled
    documents and to calibrate the rejection threshold on the rest. A language with too few
    documents to calibrate never rejects a text.
    """
    labelled = docs.select(col(label).cast("string"), sanitize_text(text)).toDF(
        "lang", "text"
    )
    labelled = labelled.where("lang IS NOT NULL")
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has more than {MAX_LANGUAGES} values, so it names no languages"
        )
    n_docs = nested_literal(doc_counts, "map<string, bigint>")[col("lang")]
    sampled = labelled.where(
        uniform("sample", "text") * n_docs < docs_per_language
    ).distinct()
    with_folds = sampled.withColumn("in_first", uniform("half", "text") < 0.5)
    sample = materialize(with_folds.sortWithinPartitions("lang"))

    counts = _collect_ngram_counts(sample.rows, order)
    folds = counts["n_first"], pc.subtract(counts["n"], counts["n_first"])
    scored = materialize(
        _cross_validate(
            sample.rows, [_estimate_models(counts, n, order) for n in folds]
        )
    )
    inliers = scored.rows.where(_is_inlier(scored.rows))
    if inliers.count() < scored.n_rows:
        counts = _collect_ngram_counts(inliers, order)
    models = _estimate_models(counts, counts["n"], order)
    for language, mean_bits, variance in _cross_entropy_moments(inliers):
        if model := models.by_language.get(language):
            models.by_language[language] = replace(
                model, mean_bits=mean_bits, variance=variance
            )
    sample.discard()
    scored.discard()
    return models


def with_language(
    docs: DataFrame,
    models: LanguageModels,
    text: str = "text",
    *,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> DataFrame:
    """Add `lang_pred`, `score`, `cross_entropy` (bits per character) and `rejected`.

    Texts are lowercased, and each run of non-letters is collapsed to one space. Ties go to the
    first language by name. A text is rejected if its cross-entropy exceeds a threshold that, by
    Cantelli's inequality, at most `false_rejection_rate` of in-language texts reach. Rejected texts
    keep the closest language as `lang_pred`. `score` is that language's posterior probability,
    scaled down as the text approaches the threshold, where it is halved.

    Null texts and texts without letters are labelled `und` with score 0 and rejected. If `models`
    contains no languages, every text is labelled `und` and no other texts are rejected.
    """
    predict = partial(
        _predict_languages, models, math.sqrt(1 / false_rejection_rate - 1)
    )
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return with_struct_fields(docs, apply_text_udf(predict, schema, text))


def _predict_languages(
    models: LanguageModels, max_deviations: float, texts: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    bits, lengths = models.cross_entropies(texts)
    candidates = models.by_language or {UNDETERMINED: CharacterModel([])}
    if not models.by_language:
        bits = np.zeros((len(texts), 1))
    undetermined = (lengths == 0) | (not models.by_language)
    best = bits.argmin(axis=1)
    min_bits = bits.min(axis=1)
    posterior = 1 / np.exp2((min_bits[:, None] - bits) * lengths[:, None]).sum(axis=1)
    moments = np.array(
        [(model.mean_bits, model.variance) for model in candidates.values()]
    )
    means, variances = moments[best].T
    stddev = np.sqrt(variances * (1 + _VARIANCE_SCALE_CHARS / np.maximum(lengths, 1)))
    outlier_score = np.maximum(min_bits - means, 0) / (stddev * max_deviations)
    return {
        "lang_pred": pc.if_else(
            undetermined, UNDETERMINED, pa.array(list(candidates)).take(best)
        ),
        "score": np.where(undetermined, 0.0, posterior / (1 + outlier_score**2)),
        "cross_entropy": pa.array(min_bits, mask=undetermined),
        "rejected": (lengths == 0) | (outlier_score > 1),
    }


def _estimate_models(
    ngrams: pa.Table, counts: pa.ChunkedArray, order: int
) -> LanguageModels:
    observed = (
        ngrams.select(["lang", "ngram"])
        .append_column("n", counts)
        .filter(pc.field("n") > 0)
    )
    by_language, alphabet = {}, set()
    for language in sorted(observed["lang"].unique().to_pylist()):
        lang_counts = observed.filter(pc.field("lang") == language)
        rows = deserialize_matrix(lang_counts["ngram"].combine_chunks(), np.uint32)
        by_language[language] = CharacterModel.estimate(
            rows, lang_counts["n"].to_numpy()
        )
        alphabet.update(np.unique(rows).tolist())
    return LanguageModels(order, len(alphabet), by_language)


def _cross_validate(sample: DataFrame, fold_models: list[LanguageModels]) -> DataFrame:
    """Add each text's `length`, and its `bits` under the other fold's model of its language."""
    by_name = {
        f"{in_first}/{language}": model
        for in_first, fold in zip(("true", "false"), fold_models)
        for language, model in fold.by_language.items()
    }
    combined = LanguageModels(
        fold_models[0].order, max(fold.alphabet_size for fold in fold_models), by_name
    )

    def score_texts(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        bits, lengths = combined.cross_entropies(texts)
        return {"bits": pa.array(bits.tolist()), "length": lengths}

    model_indices = nested_literal(
        {name: i for i, name in enumerate(by_name)}, "map<string, int>"
    )
    held_out_bits = get("bits", model_indices[concat_ws("/", ~col("in_first"), "lang")])
    scored = with_struct_fields(
        sample, apply_text_udf(score_texts, "bits array<double>, length bigint", "text")
    )
    return scored.withColumn("bits", when(col("length") > 0, held_out_bits))


def _is_inlier(scored: DataFrame) -> Column:
    """Check each text against a threshold based on its language's outlier-robust quartiles."""
    quartiles = percentile_approx("bits", [0.25, 0.5, 0.75])
    stats = scored.groupBy("lang").agg(count("bits"), quartiles).collect()
    by_language = {
        language: values for language, n, values in stats if n >= _MIN_CALIBRATION_DOCS
    }
    lang_quartiles = nested_literal(by_language, "map<string, array<double>>")[
        col("lang")
    ]
    variance = greatest(
        ((lang_quartiles[2] - lang_quartiles[0]) / _NORMAL_IQR) ** 2,
        lit(_VARIANCE_FLOOR),
    )
    excess = greatest(col("bits") - lang_quartiles[1], lit(0.0))
    return _variance_ratio() * excess**2 <= variance * (1 / FALSE_REJECTION_RATE - 1)


def _cross_entropy_moments(scored: DataFrame) -> list[tuple[str, float, float]]:
    """Estimate (language, mean, variance) of the held-out cross-entropy for long texts."""
    sums = (F.sum(_variance_ratio() * col("bits") ** power) for power in range(3))
    moments = scored.groupBy("lang").agg(count("bits"), *sums)
    return [
        (
            language,
            sum_bits / weight,
            max((sum_sq - sum_bits**2 / weight) / (n - 1), _VARIANCE_FLOOR),
        )
        for language, n, weight, sum_bits, sum_sq in moments.collect()
        if n >= _MIN_CALIBRATION_DOCS
    ]


def _variance_ratio() -> Column:
    """Return the variance for a very long text divided by that for a text of this `length`."""
    return col("length") / (col("length") + _VARIANCE_SCALE_CHARS)


def _collect_ngram_counts(sample: DataFrame, order: int) -> pa.Table:
    schema = "lang string, ngram binary, n bigint, n_first bigint"
    return (
        sample.select("lang", "in_first", "text")
        .mapInArrow(partial(_count_ngrams, order=order), schema)
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"), F.sum("n_first").alias("n_first"))
        .toArrow()
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, both overall and in the first fold."""
    for batch in split_batches(batches):
        for language in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], language))
            ngrams, ngram_ids, offsets = _extract_ngrams(lang_batch["text"], order)
            in_first = np.repeat(
                lang_batch["in_first"].to_numpy(False), np.diff(offsets)
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "ngram": serialize_matrix(ngrams),
                    "n": np.bincount(ngram_ids, minlength=len(ngrams)),
                    "n_first": np.bincount(ngram_ids[in_first], minlength=len(ngrams)),
                }
            )


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the id of the n-gram ending at each character, and text offsets.

    Each text is reduced to its letters plus a space after each word, and left-padded with spaces.
    """
    padded = [f"{' ' * (order - 1)}{text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    alphabet = np.arange(code_points.max() + 1, dtype=np.uint32)
    code_points = np.where(
        np.strings.isalpha(alphabet.view("U1")), alphabet, _SPACE
    ).take(code_points)
    score_mask = code_points != _SPACE
    score_mask[1:] |= code_points[:-1] != _SPACE
    starts = np.cumsum([0, *map(len, padded)])[:-1]
    offsets = np.concatenate(
        [[0], np.cumsum(np.add.reduceat(score_mask, starts, dtype=np.int64))]
    )

    keep_mask = score_mask.copy()
    keep_mask[starts[:, None] + np.arange(order - 1)] = True
    code_points = code_points[keep_mask]
    ngram_starts = np.flatnonzero(score_mask[keep_mask]) - (order - 1)
    encoded = pa.array(
        window_hashes(mix64(alphabet).take(code_points), order)[ngram_starts]
    ).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy().astype(np.intp)
    distinct_starts = np.empty(len(encoded.dictionary), np.intp)
    distinct_starts[ngram_ids] = ngram_starts
    return code_points[distinct_starts[:, None] + np.arange(order)], ngram_ids, offsets


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = mix64(hashes + column)
    return hashes


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    result = np.full(len(queries), default)
    found, indices = find_sorted(keys, queries)
    result[found] = values[indices]
    return result
