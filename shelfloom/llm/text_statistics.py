"""Statistics that distinguish prose from low-quality text in any whitespace-delimited language."""

import numpy as np
import pyarrow as pa

from shelfloom.llm.text_batches import WHITESPACE, Words, run_starts, window_hashes

_CHARACTER_KINDS = {
    "upper_case_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
    "space_share": WHITESPACE,
    "full_stop_share": b".",
    "pause_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@\\^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
STATISTICS = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "ended_line_share",
    "repeated_line_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    *_CHARACTER_KINDS,
)

_PHRASE_WORDS = 5
_HASH_BITS = np.uint64(40)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per non-null text. Empty texts get all zeros."""
    words = Words.of(texts, WHITESPACE)
    hashes = words.hashes()
    text_idx = words.owners
    n_texts = len(texts)

    def sum_by_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, n_texts)

    def count_duplicate_ngrams(n: int) -> np.ndarray:
        ngrams = window_hashes(hashes, n)
        valid_idx = np.flatnonzero(text_idx[: len(ngrams)] == text_idx[n - 1 :])
        ngram_text_idx, counts = _count_values_per_text(
            text_idx[valid_idx], ngrams[valid_idx]
        )
        return sum_by_text(ngram_text_idx, counts - 1)

    is_line_start = np.append(run_starts(text_idx), True)
    is_line_start[
        np.searchsorted(words.starts, np.flatnonzero(words.raw == ord("\n")))
    ] = True
    line_bounds = np.flatnonzero(is_line_start)
    line_text_idx = text_idx[line_bounds[:-1]]
    line_hashes = np.diff(np.cumulative_sum(hashes, include_initial=True)[line_bounds])
    distinct_line_text_idx, line_counts = _count_values_per_text(
        line_text_idx, line_hashes
    )
    has_terminal_punct = np.isin(
        words.raw[words.ends[line_bounds[1:] - 1] - 1], list(b'.!?"')
    )

    distinct_word_text_idx, word_counts = _count_values_per_text(text_idx, hashes)
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, distinct_word_text_idx, word_counts)

    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(sum_by_text(line_text_idx), 1)
    stats = {
        "n_words": words.counts,
        "mean_word_length": sum_by_text(text_idx, words.ends - words.starts) / n_words,
        "words_per_line": words.counts / n_lines,
        "ended_line_share": sum_by_text(line_text_idx, has_terminal_punct) / n_lines,
        "repeated_line_share": sum_by_text(distinct_line_text_idx, line_counts - 1)
        / n_lines,
        "stutter_share": sum_by_text(text_idx[~run_starts(text_idx, hashes)]) / n_words,
        "top_word_share": top_word_counts / n_words,
        "repeated_word_share": sum_by_text(distinct_word_text_idx, word_counts - 1)
        / n_words,
        "repeated_pair_share": count_duplicate_ngrams(2) / n_words,
        "repeated_phrase_share": count_duplicate_ngrams(_PHRASE_WORDS) / n_words,
        **_character_shares(words),
    }
    return np.column_stack([stats[name] for name in STATISTICS])


def _character_shares(words: Words) -> dict[str, np.ndarray]:
    sizes = np.diff(words.offsets)
    bins = np.repeat(256 * np.arange(len(sizes)), sizes) + words.raw
    counts = np.bincount(bins, minlength=256 * len(sizes)).reshape(-1, 256)
    counts[:, ord(" ")] -= 1
    shares = counts / np.maximum(sizes - 1, 1)[:, None]
    return {
        name: shares[:, list(chars)].sum(axis=1)
        for name, chars in _CHARACTER_KINDS.items()
    }


def _count_values_per_text(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    keys = np.sort(
        (text_idx.astype(np.uint64) << _HASH_BITS) | (hashes >> (64 - _HASH_BITS))
    )
    starts = np.flatnonzero(run_starts(keys))
    return (keys[starts] >> _HASH_BITS).astype(np.intp), np.diff(
        starts, append=len(keys)
    )
