"""Detect benchmark contamination in documents with Wu-Manber multi-pattern search.

Patterns are word n-grams of the benchmark items, and each word is one symbol (Wu and Manber, "A
fast algorithm for multi-pattern searching", 1994). A shift table over word blocks determines how
far the search can skip. At a zero shift, the block's hash bucket lists the patterns with that
suffix, and those whose prefix also matches are verified against the text word by word.

Documents are searched within their existing partitions. A large benchmark is split into shards,
and only the hits, never the texts, are materialized between passes.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfloom.llm.frames import with_lookup_value, text_digest, sanitize_text
from shelfloom.llm.text_batches import (
    NOT_ALPHANUMERIC,
    Words,
    to_list_array,
    expand_counts,
    apply_text_udf,
    window_hashes,
)
from shelfloom.operators.joins import make_unique_column_name
from shelfloom.sources.scratch import ScratchTable, materialize

WINDOW_WORDS = 13
# Amount of benchmark text compiled and sent to the tasks per shard.
MAX_SHARD_BYTES = 8 << 20

_HIT_LISTS = ("hit_words", "item_ids")
_BLOCK_WORDS = 3
# The scan is vectorized over many cursors, each of which covers this many words.
_WORDS_PER_CURSOR = 96


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    *,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = 5,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Flag the words in each document that match a passage of `benchmark` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every
    `window` consecutive words of an item form a pattern; a shorter item is a single pattern. Adds
    `n_words`, `hit_words` (zero-based positions of the words in any match), `item_ids` (the matched
    items, sorted) and `contaminated` (true if at least one word, and at least `min_hit_percent` of
    all words, matched).

    Null text in either table is treated as empty. Rows sharing an item id count as one item. An
    item with a null id flags words but is omitted from `item_ids`. A benchmark larger than
    `max_shard_bytes` is searched in one pass per shard, with the same result.
    """
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    n_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_shards = math.ceil(n_bytes / max_shard_bytes)
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"n_words bigint, hit_words array<int>, item_ids array<{id_type}>"

    def search_shard(shard_id: int) -> Column:
        shard = items.where(
            pmod(xxhash64("item_id", "text"), n_shards) == shard_id
        ).toArrow()
        return apply_text_udf(
            partial(_search, _compile_benchmark(shard, window)), schema, text
        )

    temp_col = make_unique_column_name("_found", docs)
    hits = search_shard(0)
    result = col(temp_col)
    if stored_hits := _materialize_hits(
        docs, text, map(search_shard, range(1, n_shards))
    ):
        docs = with_lookup_value(docs, text_digest(text), stored_hits, temp_col)
        hits = _merge_hits(hits, result)
    docs = docs.withColumn(temp_col, hits)

    n_hits = size(result["hit_words"]).cast("bigint")
    return docs.withColumns(
        {
            "n_words": result["n_words"],
            "hit_words": sort_array(result["hit_words"]),
            "item_ids": sort_array(array_compact(result["item_ids"])),
            "contaminated": (n_hits > 0)
            & (100 * n_hits >= min_hit_percent * result["n_words"]),
        }
    ).drop(temp_col)


def _materialize_hits(
    docs: DataFrame, text: str, searches: Iterable[Column]
) -> ScratchTable | None:
    """Materialize (digest, hits) for each distinct text with a hit, or return None if no searches.

    Duplicate texts have identical hits, so each group collects at most two lists: the previously
    stored one and the new one.
    """
    merged_lists = [
        array_distinct(flatten(collect_set(f"hits.{name}"))).alias(name)
        for name in _HIT_LISTS
    ]
    stored = None
    for result in searches:
        hits = docs.select(text_digest(text), result.dropFields("n_words")).toDF(
            "digest", "hits"
        )
        hits = hits.where("size(hits.hit_words) > 0")
        by_digest = (hits.union(stored.rows) if stored else hits).groupBy("digest")
        previous = stored
        stored = materialize(by_digest.agg(struct(*merged_lists).alias("hits")))
        if previous:
            previous.discard()
    return stored


def _merge_hits(current: Column, stored: Column) -> Column:
    merged_lists = (
        array_union(current[name], coalesce(stored[name], array())).alias(name)
        for name in _HIT_LISTS
    )
    return struct(current["n_words"].alias("n_words"), *merged_lists)


@dataclass(frozen=True)
class _PatternTables:
    """Wu-Manber lookup tables for all distinct patterns of one length.

    Each length has its own tables because the shortest pattern in a table caps all of its shifts.
    Patterns are sorted by `keys` (suffix block hash, then prefix block hash), so each bucket is a
    contiguous range. Pattern p starts at word offset `places[p]` in the benchmark and belongs to
    `items[item_bounds[p]:item_bounds[p + 1]]`.
    """

    length: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray


@dataclass(frozen=True)
class _CompiledBenchmark:
    """A compiled benchmark shard. `codes` holds its words as indices into `vocabulary`."""

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    tables: list[_PatternTables]


def _compile_benchmark(items: pa.Table, window: int) -> _CompiledBenchmark:
    words = Words.of(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    encoded_words = words.strings().dictionary_encode()
    encoded_ids = (
        items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    codes = encoded_words.indices.to_numpy()
    item_codes = encoded_ids.indices.to_numpy()
    word_hashes = words.hashes()
    lengths = np.minimum(words.counts, window)
    tables = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows, offsets = expand_counts(
            np.where(lengths == length, words.counts - length + 1, 0)
        )
        tables.append(
            _build_pattern_tables(
                word_hashes,
                codes,
                words.bounds[rows] + offsets,
                item_codes[rows],
                length,
            )
        )
    return _CompiledBenchmark(
        encoded_ids.dictionary, encoded_words.dictionary, codes, tables
    )


def _build_pattern_tables(
    word_hashes: np.ndarray,
    codes: np.ndarray,
    starts: np.ndarray,
    items: np.ndarray,
    length: int,
) -> _PatternTables:
    block_size = min(_BLOCK_WORDS, (length + 1) // 2)
    block_hashes = window_hashes(word_hashes, block_size)
    windows = np.lib.stride_tricks.sliding_window_view(codes, length)[starts]
    _, first_indices, patterns = np.unique(
        windows, axis=0, return_index=True, return_inverse=True
    )
    keys = _bucket_keys(block_hashes, starts[first_indices], length - block_size)
    order = np.argsort(keys)
    starts = starts[first_indices[order]]
    patterns, items = _distinct_pairs(np.argsort(order)[patterns.ravel()], items)

    max_shift = min(length - block_size + 1, np.iinfo(np.uint8).max)
    shifts = np.full(1 << (8 * len(word_hashes)).bit_length(), max_shift, np.uint8)
    for shift in reversed(range(max_shift)):
        shifts[
            block_hashes[starts + length - block_size - shift]
            & np.uint64(len(shifts) - 1)
        ] = shift
    item_bounds = np.searchsorted(patterns, np.arange(len(starts) + 1))
    return _PatternTables(
        length, block_size, shifts, keys[order], starts, item_bounds, items
    )


def _bucket_keys(
    hashes: np.ndarray, starts: np.ndarray, suffix_offset: int
) -> np.ndarray:
    return (hashes[starts + suffix_offset] << np.uint64(32)) | (
        hashes[starts] >> np.uint64(32)
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((left.astype(np.int64) << 32) | right), 1 << 32)


def _search(
    benchmark: _CompiledBenchmark, texts: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    words = Words.of(texts, NOT_ALPHANUMERIC)
    word_hashes = words.hashes()
    word_to_doc = words.owners
    is_hit = np.zeros(len(word_hashes), dtype=bool)
    doc_item_pairs = [np.empty((2, 0), np.int64)]
    for table in benchmark.tables:
        starts, patterns = _find_candidates(table, word_hashes)
        positions = starts[:, None] + np.arange(table.length)
        is_match = word_to_doc[starts] == word_to_doc[starts + table.length - 1]
        is_match &= _verify_matches(words, positions, benchmark, table.places[patterns])
        is_hit[positions[is_match]] = True
        docs, patterns = _distinct_pairs(
            word_to_doc[starts[is_match]], patterns[is_match]
        )
        pairs, offsets = expand_counts(
            table.item_bounds[patterns + 1] - table.item_bounds[patterns]
        )
        doc_item_pairs.append(
            [docs[pairs], table.items[table.item_bounds[patterns[pairs]] + offsets]]
        )

    hits = np.flatnonzero(is_hit)
    docs, items = _distinct_pairs(*np.concatenate(doc_item_pairs, axis=1))
    return {
        "n_words": words.counts,
        "hit_words": to_list_array(
            word_to_doc[hits], hits - words.bounds[word_to_doc[hits]], len(texts)
        ),
        "item_ids": to_list_array(docs, benchmark.item_ids.take(items), len(texts)),
    }


def _find_candidates(
    table: _PatternTables, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (start, pattern) candidates with a zero shift and equal prefix and suffix hashes."""
    block_hashes = window_hashes(word_hashes, table.block)
    suffix_offset = table.length - table.block
    cursors = np.arange(suffix_offset, len(block_hashes), _WORDS_PER_CURSOR)
    limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(block_hashes))
    zero_shift_positions = [cursors[:0]]
    while len(cursors):
        shifts = table.shifts[block_hashes[cursors] & np.uint64(len(table.shifts) - 1)]
        zero_shift_positions.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < limits
        cursors = cursors[is_active]
        limits = limits[is_active]

    starts = np.concatenate(zero_shift_positions) - suffix_offset
    keys = _bucket_keys(block_hashes, starts, suffix_offset)
    bucket_starts = np.searchsorted(table.keys, keys)
    indices, offsets = expand_counts(
        np.searchsorted(table.keys, keys, "right") - bucket_starts
    )
    return starts[indices], bucket_starts[indices] + offsets


def _verify_matches(
    words: Words,
    positions: np.ndarray,
    benchmark: _CompiledBenchmark,
    pattern_starts: np.ndarray,
) -> np.ndarray:
    """Return a mask of the rows of `positions` whose words exactly match their pattern."""
    unique_positions = np.unique(positions)
    codes = np.empty(len(words.starts), np.int32)
    if len(unique_positions):
        codes[unique_positions] = pc.index_in(
            words.strings(unique_positions), benchmark.vocabulary
        ).fill_null(-1)
    expected = benchmark.codes[pattern_starts[:, None] + np.arange(positions.shape[1])]
    return (codes[positions] == expected).all(axis=1)
