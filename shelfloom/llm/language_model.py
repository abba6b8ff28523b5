"""Scoring whole documents with a gated recurrent language model that is trained on the corpus.

Spark counts every word. The most frequent ones are the network's vocabulary. For any other word
the network predicts "unknown", and that probability is shared out by the smoothed counts, so the
model covers every word, and its scores can be compared with those of the plain counts.

Training reads every training document once. In each of a few phases, every task trains its own
copy on a fresh share of its documents, and the copies are averaged by a grouping (McDonald, Hall
and Mann, "Distributed training strategies for the structured perceptron", 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    when,
)

from shelfloom.llm.frames import uniform, sanitize_text, with_struct_fields
from shelfloom.llm.gru import END, UNKNOWN, Network
from shelfloom.llm.text_batches import (
    to_list_array,
    apply_text_udf,
    split_batches,
    iter_text_slices,
)
from shelfloom.operators.arrow_batches import serialize_matrix, deserialize_matrix
from shelfloom.operators.joins import skew_lookup_join
from shelfloom.sources.scratch import materialize

SMOOTHING = 0.1
# At most this many word counts are serialized with the model. The rest are looked up with a join.
MAX_COMMON_WORDS = 1 << 19

# Cumulative document fractions. Early phases are short because replicas diverge most at the start.
_PHASE_BOUNDARIES = (0.0, 0.1, 0.4, 1.0)
_END_WORD = ""
_WORD_SLICE_BYTES = 8 << 20
_STREAM_BYTES = 32 << 20
_PARAMETERS_PER_ROW = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters: network size, truncated backpropagation window and learning rate."""

    n_words: int = 4096
    n_hidden: int = 16
    n_classes: int = 40
    window: int = 16
    learning_rate: float = 0.2


@dataclass(frozen=True)
class Lexicon:
    """Common words and their counts, plus corpus-wide totals.

    The end-of-text token comes first, followed by words in descending frequency. The first
    `n_modelled` entries form the network's vocabulary.
    """

    words: pa.Array
    counts: np.ndarray
    n_modelled: int
    n_tokens: int
    n_distinct: int

    @property
    def total_mass(self) -> float:
        """The sum of the smoothed counts of all words, including one unseen word."""
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)

    @property
    def masses(self) -> np.ndarray:
        """The portion of `total_mass` assigned to each of the network's token ids."""
        vocab_masses = self.counts[: self.n_modelled] + SMOOTHING
        return np.append(
            max(self.total_mass - vocab_masses.sum(), SMOOTHING), vocab_masses
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, with a materialized (word, count) table of words outside its lexicon."""

    network: Network
    parameters: np.ndarray
    lexicon: Lexicon
    rare_counts: DataFrame


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    *,
    training: TrainingConfig = TrainingConfig(),
    max_common_words: int = MAX_COMMON_WORDS,
) -> LanguageModel:
    """Count words and train the network on all of `docs`, without deduplicating rows.

    Texts are ASCII-lowercased and split on ASCII whitespace. Every text, including a null one, gets
    an end-of-text token. If `docs` is empty, the network stays untrained.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    counts = materialize(
        texts.mapInArrow(_count_words, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        n_tokens=F.sum("count"),
        n_texts=F.sum(when(col("word") == _END_WORD, col("count"))),
    )
    words = counts.rows.where(col("word") != _END_WORD)
    is_common = col("count") >= _common_word_threshold(words, max_common_words)
    common = words.where(is_common).toArrow()
    common = common.sort_by([("count", "descending"), ("word", "ascending")])
    lexicon = Lexicon(
        words=pa.concat_arrays(
            [pa.array([_END_WORD]), *common["word"].cast(pa.string()).chunks]
        ),
        counts=np.append(counts.metrics["n_texts"] or 0, common["count"]),
        n_modelled=min(training.n_words, len(common) + 1),
        n_tokens=counts.metrics["n_tokens"] or 0,
        n_distinct=counts.n_rows,
    )

    network = Network(lexicon.masses, training.n_hidden, training.n_classes)
    parameters = network.initial_parameters()
    vocabulary = lexicon.words.take(np.arange(lexicon.n_modelled))
    phase_draw = uniform("phase", "text")
    for low, high in pairwise(_PHASE_BOUNDARIES):
        replicas = texts.where((phase_draw >= low) & (phase_draw < high)).mapInArrow(
            partial(_train_replica, network, parameters, vocabulary, training),
            "place bigint, n_tokens bigint, weighted binary",
        )
        parameters = _average_parameters(replicas, parameters)
    return LanguageModel(network, parameters, lexicon, words.where(~is_common))


def score_documents(
    docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return (key, n_tokens, n_known, base_score, score) per row. Keys may be null or duplicated.

    `score` is the log10 probability of the whole text under the model, and `base_score` is the same
    under the smoothed unigram baseline. `n_known` counts the tokens that were seen in training.
    """
    schema = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<string>"
    score_texts = partial(_score, model.network, model.parameters, model.lexicon)
    scores = apply_text_udf(score_texts, schema, "text", _STREAM_BYTES)
    texts = docs.select(key, text).toDF("key", "text")
    scored = materialize(
        with_struct_fields(texts, scores)
        .drop("text")
        .withColumn("row", monotonically_increasing_id())
    ).rows

    # Both scores treated rare words as unseen. Correct them using the actual counts.
    rare_words = scored.select("row", explode("rare").alias("word"))
    corrections = (
        skew_lookup_join(rare_words, model.rare_counts, "word", "inner")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain"),
        )
    )
    return (
        scored.join(corrections, "row", "left")
        .fillna(0, ["n_rare", "gain"])
        .select(
            col("key").alias(key),
            "n_tokens",
            (col("n_known") + col("n_rare")).alias("n_known"),
            (col("base_score") + col("gain")).alias("base_score"),
            (col("score") + col("gain")).alias("score"),
        )
    )


def _common_word_threshold(words: DataFrame, max_words: int) -> int:
    """Return the smallest power-of-two count threshold that keeps at most `max_words` words."""
    running_total = 0
    histogram = words.groupBy(length(F.bin("count"))).count()
    for n_bits, n_words in sorted(histogram.collect(), reverse=True):
        running_total += n_words
        if running_total > max_words:
            return 1 << n_bits
    return 1


def _tokenize(texts: pa.Array) -> pa.Array:
    """Split texts into a flat token array. An appended space yields the empty end-of-text token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded)).flatten()


def _token_indices(tokens: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each token's index in `words`, or -1 if it is missing."""
    return pc.index_in(tokens, words).fill_null(-1).to_numpy()


def _network_ids(indices: np.ndarray, n_words: int) -> np.ndarray:
    return np.where((indices >= 0) & (indices < n_words), indices + END, UNKNOWN)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _STREAM_BYTES):
        texts = batch["text"]
        tokens = pa.chunked_array(
            [_tokenize(texts[part]) for part in iter_text_slices(texts)]
        )
        yield pa.record_batch(tokens.value_counts().flatten(), ["word", "count"])


def _train_replica(
    network: Network,
    parameters: np.ndarray,
    vocabulary: pa.Array,
    training: TrainingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the parameters, weighted by token count, as indexed rows."""

    def encode_texts(texts: pa.Array) -> np.ndarray:
        indices = [
            _token_indices(_tokenize(texts[part]), vocabulary)
            for part in iter_text_slices(texts)
        ]
        return _network_ids(np.concatenate(indices), len(vocabulary))

    streams = (
        encode_texts(batch["text"]) for batch in split_batches(batches, _STREAM_BYTES)
    )
    trained, n_tokens = network.train(
        parameters, streams, training.window, training.learning_rate
    )
    if n_tokens:
        padding = -len(trained) % _PARAMETERS_PER_ROW
        rows = np.pad(trained, (0, padding)).reshape(-1, _PARAMETERS_PER_ROW)
        yield _parameter_rows(
            np.arange(len(rows)), np.full(len(rows), n_tokens), rows * n_tokens
        )


def _parameter_rows(
    indices: np.ndarray, n_tokens: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    weighted = serialize_matrix(sums.astype(np.float32))
    return pa.record_batch(
        {"place": indices, "n_tokens": n_tokens, "weighted": weighted}
    )


def _sum_parameter_rows(
    n_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Incrementally sum parameter rows by index (`place`), holding at most one model in memory."""
    n_tokens = np.zeros(n_rows, np.int64)
    weighted = np.zeros((n_rows, _PARAMETERS_PER_ROW))
    for batch in filter(len, batches):
        indices = batch["place"].to_numpy()
        np.add.at(n_tokens, indices, batch["n_tokens"].to_numpy())
        np.add.at(weighted, indices, deserialize_matrix(batch["weighted"], np.float32))
    indices = np.flatnonzero(n_tokens)
    yield _parameter_rows(indices, n_tokens[indices], weighted[indices])


def _average_parameters(replicas: DataFrame, previous: np.ndarray) -> np.ndarray:
    """Return the token-weighted mean of replica parameters, or `previous` if none saw any tokens."""
    sum_rows = partial(
        _sum_parameter_rows, math.ceil(len(previous) / _PARAMETERS_PER_ROW)
    )
    sums = (
        replicas.repartition("place")
        .mapInArrow(sum_rows, replicas.schema)
        .toArrow()
        .sort_by("place")
    )
    if not len(sums):
        return previous
    means = (
        deserialize_matrix(sums["weighted"].combine_chunks(), np.float32)
        / sums["n_tokens"][0].as_py()
    )
    return means.ravel()[: len(previous)].astype(np.float32)


def _score(
    network: Network, parameters: np.ndarray, lexicon: Lexicon, texts: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    stats_batches, streams = zip(
        *(
            _score_by_counts(lexicon, texts[part])
            for part in iter_text_slices(texts, _WORD_SLICE_BYTES)
        )
    )
    stats = pa.concat_batches(stats_batches)
    network_scores = network.log_likelihoods(
        parameters, np.concatenate(streams)
    ) / np.log(10)
    columns = dict(zip(stats.column_names, stats.columns))
    return {**columns, "score": stats["score"].to_numpy() + network_scores}


def _score_by_counts(
    lexicon: Lexicon, texts: pa.Array
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each text's count-based statistics, and the texts encoded as network token ids."""
    # Index -1 selects the last entry, which represents any word outside the lexicon.
    counts = np.append(lexicon.counts, 0)
    unigram_log_probs = np.log10((counts + SMOOTHING) / lexicon.total_mass)
    log_probs_given_unknown = np.log10((counts + SMOOTHING) / lexicon.masses[UNKNOWN])
    log_probs_given_unknown[: lexicon.n_modelled] = 0

    tokens = _tokenize(texts)
    indices = _token_indices(tokens, lexicon.words)
    ends = np.flatnonzero(indices == 0)
    rare_positions = np.flatnonzero(indices < 0)
    starts = np.append(0, ends[:-1] + 1)
    stats = {
        "n_tokens": ends - starts + 1,
        "n_known": np.add.reduceat((counts > 0)[indices], starts, dtype=np.int64),
        "base_score": np.add.reduceat(unigram_log_probs[indices], starts),
        "score": np.add.reduceat(log_probs_given_unknown[indices], starts),
        "rare": to_list_array(
            np.searchsorted(ends, rare_positions),
            tokens.take(rare_positions),
            len(ends),
        ),
    }
    return pa.record_batch(stats), _network_ids(indices, lexicon.n_modelled)
