"""Executor-side logic for the Jaccard join: shingle set sizes, signatures and exact overlaps."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfloom.graph.components import label_components
from shelfloom.llm.text_batches import (
    WHITESPACE,
    Words,
    to_list_array,
    expand_counts,
    mix64,
    run_starts,
    split_batches,
    window_hashes,
)

_MIN_BAND_RATIO = 1.35
# Extra segments beyond the required minimum, so a text can skip segments it shares with others.
_SPARE_SEGMENT_SHARE, _SPARE_SEGMENTS = 0.15, 2
# Shingles in more than this fraction of a tile's texts are counted by dense matrix multiplication,
# in chunks of this many cells.
_DENSE_SHARE, _DENSE_CELLS = 1 / 32, 1 << 22


@dataclass(frozen=True)
class _Segments:
    """Segmented shingle sets, with each segment's set, index in that set, signature and size."""

    sets: np.ndarray
    numbers: np.ndarray
    signatures: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray


class Partitioning:
    """Partitioning of the shingle hash space into segments for each band of set sizes.

    Two sets are compared in the band of the larger one, so a set is assigned to its own band and,
    if it could have a match there, to the next. Its allowance in a band is the maximum number of
    shingles by which it can differ from a matching set.
    """

    def __init__(self, shingle_words: int, min_percent: int):
        if shingle_words < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 100"
            )
        self.shingle_words = shingle_words
        self.min_percent = min_percent
        ratio = max((100 / min_percent) ** 2, _MIN_BAND_RATIO)
        limits = [1]
        while limits[-1] < 100 << 31:
            limits.append(math.ceil(limits[-1] * ratio))
        self.band_limits = np.array(limits)
        max_allowances = self.allowances(self.band_limits, np.arange(len(limits)))
        n_spare = (max_allowances * _SPARE_SEGMENT_SHARE).astype(
            np.int64
        ) + _SPARE_SEGMENTS
        self.n_segments = max_allowances + 1 + n_spare

    def allowances(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference allowed for each set size in the given band."""
        max_match_sizes = np.minimum(
            self.band_limits[bands], sizes * 100 // self.min_percent
        )
        return (
            (100 - self.min_percent)
            * (sizes + max_match_sizes)
            // (100 + self.min_percent)
        )

    def profile(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Return each text's distinct shingle count and its list of (band, allowance) entries."""
        _, sizes = self._hashed_sets(texts)
        rows, bands = self._bands(sizes)
        allowances = self.allowances(sizes[rows], bands)
        entries = pa.StructArray.from_arrays([bands, allowances], ["band", "allowance"])
        return {"n_shingles": sizes, "bands": to_list_array(rows, entries, len(texts))}

    def filled_segments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield (signature, text_hash XOR band) per non-empty segment of (text_hash, text) rows."""
        for batch in split_batches(batches):
            shingles, sizes = self._hashed_sets(batch["text"])
            rows, bands = self._bands(sizes)
            segments = self._cut(shingles, sizes, rows, bands)
            set_keys = (batch["text_hash"].to_numpy()[rows] ^ bands)[segments.sets]
            mask = segments.sizes > 0
            yield pa.record_batch(
                {"signature": segments.signatures[mask], "owner": set_keys[mask]}
            )

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield inverted index postings for every segment of (node, bands, text) rows.

        Each segment has one full signature (`whole`) and one per single-shingle deletion.
        `spare` is the number of probes the set can skip, out of two per segment.
        """
        for batch in split_batches(batches):
            shingles, sizes = self._hashed_sets(batch["text"])
            rows = batch["bands"].value_parent_indices().to_numpy()
            bands = batch["bands"].flatten().to_numpy().astype(np.int64)
            segments = self._cut(shingles, sizes, rows, bands)
            n_full = len(segments.sizes)
            segment_idx = np.append(
                np.arange(n_full), np.repeat(np.arange(n_full), segments.sizes)
            )
            signatures = segments.signatures[segment_idx]
            signatures[n_full:] -= segments.shingles
            spare_probes = (
                2 * self.n_segments[bands] - self.allowances(sizes[rows], bands) - 1
            )
            set_idx = segments.sets[segment_idx]
            yield pa.record_batch(
                {
                    "signature": signatures,
                    "whole": np.arange(len(segment_idx)) < n_full,
                    "node": batch["node"].to_numpy()[rows][set_idx],
                    "band": bands[set_idx],
                    "spare": spare_probes[set_idx],
                    "segment": segments.numbers[segment_idx],
                }
            )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return (src, dst) edges spanning each connected component of similar (id, text) rows.

        Shingles are compared exactly here, by their words rather than their hashes.
        """
        words = Words.of(tile["text"].combine_chunks(), WHITESPACE)
        token_ids = (
            words.strings().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        )
        padded, text_idx, starts = self._windows(words, token_ids)
        shingles = padded[starts]
        for offset in range(1, self.shingle_words):
            prefixes = pa.array((shingles << 32) | padded[starts + offset])
            shingles = prefixes.dictionary_encode().indices.to_numpy().astype(np.int64)
        entries = np.sort(shingles * len(tile) + text_idx)
        shingles, text_idx = np.divmod(entries[run_starts(entries)], len(tile))

        sizes = np.bincount(text_idx, minlength=len(tile))
        overlaps = _count_overlaps(shingles, text_idx, len(tile))
        is_similar = 100 * overlaps >= self.min_percent * (
            sizes[:, None] + sizes - overlaps
        )
        roots = label_components(*np.nonzero(np.triu(is_similar, 1)), len(tile))
        src_idx = np.flatnonzero(roots != np.arange(len(tile)))
        return pa.table(
            {"src": tile["id"].take(src_idx), "dst": tile["id"].take(roots[src_idx])}
        )

    def _windows(self, words: Words, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return tokens zero-padded after each text, and each shingle's text index and start."""
        padding = self.shingle_words - 1
        counts = words.counts
        padded = np.zeros(len(tokens) + padding * len(counts), tokens.dtype)
        padded[np.arange(len(tokens)) + padding * words.owners] = tokens
        text_idx, offsets = expand_counts(
            np.maximum(counts - padding, np.minimum(counts, 1))
        )
        return padded, text_idx, words.bounds[text_idx] + padding * text_idx + offsets

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes (concatenated) and their count."""
        words = Words.of(texts, WHITESPACE)
        padded, text_idx, starts = self._windows(words, words.hashes())
        shingles = mix64(window_hashes(padded, self.shingle_words)[starts])
        for start, end in pairwise(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)).tolist()
        ):
            shingles[start:end].sort()
        is_first = run_starts(text_idx, shingles)
        return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(texts))

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, band) for every band that each non-empty set is assigned to."""
        first_band = np.searchsorted(self.band_limits, sizes)
        last_band = np.searchsorted(self.band_limits, sizes * 100 // self.min_percent)
        rows, offsets = expand_counts(
            np.where(sizes > 0, last_band - first_band + 1, 0)
        )
        return rows, first_band[rows] + offsets

    def _cut(
        self,
        shingles: np.ndarray,
        sizes: np.ndarray,
        rows: np.ndarray,
        bands: np.ndarray,
    ) -> _Segments:
        """Split each set into segments and compute their signatures.

        A signature is the hash of (band, segment index) plus the segment's shingle hashes, so a
        shingle can be deleted by subtracting its hash.
        """
        n_segments = self.n_segments[bands]
        sets, indices = expand_counts(n_segments)
        signatures = mix64((bands[sets] << 48) | indices)
        shingle_sets, offsets = expand_counts(sizes[rows])
        shingles = shingles[(np.cumsum(sizes) - sizes)[rows][shingle_sets] + offsets]
        buckets = ((shingles >> 33).view(np.int64) * n_segments[shingle_sets]) >> 31
        segment_idx = (np.cumsum(n_segments) - n_segments)[shingle_sets] + buckets
        np.add.at(signatures, segment_idx, shingles)
        counts = np.bincount(segment_idx, minlength=len(sets))
        return _Segments(
            sets, indices, signatures.view(np.int64), counts, shingles.view(np.int64)
        )


def _count_overlaps(
    shingles: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count shared shingles per text pair (upper triangle). Input must be sorted by shingle."""
    overlaps = np.zeros((n_texts, n_texts), np.int64)
    doc_freq = np.bincount(shingles)[shingles]
    is_dense = doc_freq > max(1, n_texts * _DENSE_SHARE)

    rows = text_idx[is_dense]
    columns = np.cumsum(run_starts(shingles[is_dense])) - 1
    chunks, columns = np.divmod(columns, max(_DENSE_CELLS // n_texts, 1))
    for start, end in pairwise([*np.flatnonzero(run_starts(chunks)), len(chunks)]):
        incidence = np.zeros((n_texts, columns[end - 1] + 1), np.float32)
        incidence[rows[start:end], columns[start:end]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)

    padded, offset = np.append(shingles, -1), 1
    indices = np.flatnonzero(~is_dense)
    while len(indices := indices[padded[indices + offset] == shingles[indices]]):
        np.add.at(
            overlaps.reshape(-1),
            text_idx[indices] * n_texts + text_idx[indices + offset],
            1,
        )
        offset += 1
    return overlaps
