"""Redact personal identifiers and the terms that disclose them.

E-mail addresses, IP addresses, card numbers and phone numbers are the protected entities. Redacting
them is not enough if a name or place always co-occurs with one. These terms are learned from the
corpus: a term t discloses an entity c if their pointwise mutual information (PMI) is at least the
information content of c divided by a strictness factor (Sanchez and Batet, "C-sanitized: a privacy
model for document redaction and sanitization", 2016). Disclosing terms are generalised or redacted
across the corpus, including in texts that do not mention the entity.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    inline_outer,
    isnotnull,
    lit,
    log2,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
)

from shelfloom.llm.frames import (
    with_lookup_value,
    join_scratch_table,
    text_digest,
    sanitize_text,
)
from shelfloom.llm.spans import sort_spans, replace_spans
from shelfloom.llm.text_batches import (
    NOT_ALPHANUMERIC,
    Words,
    to_list_array,
    expand_counts,
    apply_text_udf,
    run_starts,
    split_batches,
)
from shelfloom.operators.joins import skew_lookup_join, make_unique_column_name
from shelfloom.sources.scratch import ScratchTable, materialize

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
TERM_KIND = "term"
STRICTNESS = 1.05
CONTEXT_WORDS = 10
MIN_CONTEXTS = 3

# Group 1 captures the identifier. The second alternative, where present, consumes a run that cannot
# start one, so the regex engine does not retry from each character of that run.
_PATTERNS = {
    "email": r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
    "ip": r"([0-9]+(?:\.[0-9]+){3})|[0-9]+",
    "card": r"([0-9](?:[ -]?[0-9])+)",
    "phone": r"(\+[0-9][ ().0-9-]+[0-9])",
}
# A text is only scanned for an identifier kind if it matches that kind's prefilter.
_PREFILTER_PATTERNS = {
    "email": r"@[A-Za-z0-9-]+\.",
    "ip": r"[0-9](\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9]){13}",
    "phone": r"\+[0-9]",
}
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, replacement: string>>"
_TERM_FILTER_WORDS = 1 << 19


def with_sanitised_text(
    docs: DataFrame,
    text: str = "text",
    *,
    broader_terms: DataFrame | None = None,
    strictness: float = STRICTNESS,
    context_words: int = CONTEXT_WORDS,
    min_contexts: int = MIN_CONTEXTS,
) -> DataFrame:
    """Add `personal_data` (the detected spans, sorted) and `sanitised` (the redacted text).

    Identifiers are the leftmost non-overlapping matches of each kind that pass validation: octets
    of at most 255 for IPs, 14 to 19 digits with a valid Luhn checksum for cards, and 10 to 15
    digits for phones. Each is replaced by its kind, e.g. `[email]`. A disclosing term (see
    `find_disclosing_terms`) is replaced by its lexicographically first non-disclosing entry in
    `broader_terms` (term, broader), falling back to `[term]`. Null text has no spans and stays null.
    """
    disclosing_terms = find_disclosing_terms(
        docs, text, strictness, context_words, min_contexts
    )
    replacements = materialize(_with_replacements(disclosing_terms.rows, broader_terms))
    candidates = apply_text_udf(
        partial(_find_candidate_terms, _Sieve.of(disclosing_terms.rows)),
        "terms array<struct<start: int, end: int, term: string>>",
        text,
    )
    disclosing_terms.discard()
    doc_terms = docs.select(
        text_digest(text).alias("digest"), candidates["terms"].alias("terms")
    )
    # With plain `inline`, Catalyst infers a filter on the array, which runs the UDF a second time.
    exploded = doc_terms.select("digest", inline_outer("terms"))
    matched = join_scratch_table(
        exploded.where("term IS NOT NULL"), replacements, "term", "inner"
    )
    span = struct("start", "end", lit(TERM_KIND).alias("kind"), "replacement")
    term_spans = materialize(
        matched.groupBy("digest").agg(collect_set(span).alias("spans"))
    )
    replacements.discard()

    terms_col = make_unique_column_name("_terms", docs)
    identifiers = apply_text_udf(_identifier_spans, f"spans {_SPANS_SCHEMA}", text)[
        "spans"
    ]
    spans = concat(identifiers, coalesce(terms_col, array()))
    sanitised = replace_spans(
        col(text), col("personal_data"), lambda span: span["replacement"]
    )
    return (
        with_lookup_value(docs, text_digest(text), term_spans, terms_col)
        .withColumn("personal_data", sort_spans(spans, (*IDENTIFIER_KINDS, TERM_KIND)))
        .withColumn("sanitised", sanitised)
        .drop(terms_col)
    )


def find_disclosing_terms(
    docs: DataFrame,
    text: str = "text",
    strictness: float = STRICTNESS,
    context_words: int = CONTEXT_WORDS,
    min_contexts: int = MIN_CONTEXTS,
) -> ScratchTable:
    """Return (term, term_hash, bits) for each disclosing term, where `bits` is its maximum PMI.

    Probabilities are fractions of all documents. A term co-occurs with an identifier if it appears
    within `context_words` of it. With `strictness` 1, only terms that never occur elsewhere are
    disclosing; higher values lower the threshold. Duplicate contexts count once, and at least
    `min_contexts` distinct contexts are required, because any rare word can co-occur once by
    chance. The contexts may come from one document or several.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    contexts = texts.mapInArrow(
        partial(_extract_contexts, context_words=context_words),
        "entity string, term string, term_hash bigint, contexts array<bigint>",
    )
    pair_cols = "entity", "term", "term_hash"
    # Count each document only under its smallest context hash, which its duplicates share.
    context_counts = (
        contexts.withColumn("entity", text_digest("entity"))
        .select(
            *pair_cols, posexplode(sort_array("contexts")).alias("place", "context")
        )
        .groupBy(*pair_cols, "context")
        .agg(count_if(col("place") == 0).alias("n_docs"))
    )
    pair_counts = materialize(
        context_counts.groupBy(*pair_cols).agg(
            F.sum("n_docs").alias("n_both"),
            count_if(col("n_docs") > 0).alias("n_originals"),
            count("*").alias("n_contexts"),
        )
    )
    entities = pair_counts.rows.where("term IS NULL").selectExpr(
        "entity", "n_both AS n_entity"
    )
    pairs = pair_counts.rows.where(
        isnotnull("term") & (col("n_contexts") >= min_contexts)
    )
    terms = (
        texts.mapInArrow(
            partial(_document_frequencies, _Sieve.of(pairs)), "term string, n bigint"
        )
        .groupBy("term")
        .agg(F.sum("n").alias("n_term"))
    )

    n_duplicates = col("n_both") - col("n_originals")
    info_content = log2(
        (texts.count() - n_duplicates) / (col("n_entity") - n_duplicates)
    )
    pmi = info_content + log2(col("n_originals") / (col("n_term") - n_duplicates))
    joined = skew_lookup_join(
        skew_lookup_join(pairs, entities, "entity"), terms, "term", like=pairs
    )
    disclosing_terms = materialize(
        joined.where(pmi >= info_content / strictness)
        .groupBy("term", "term_hash")
        .agg(F.max(pmi).alias("bits"))
    )
    pair_counts.discard()
    return disclosing_terms


def _with_replacements(
    disclosing_terms: DataFrame, broader_terms: DataFrame | None
) -> DataFrame:
    placeholder = lit(f"[{TERM_KIND}]")
    if broader_terms is None:
        return disclosing_terms.select("term", placeholder.alias("replacement"))
    safe_replacements = (
        broader_terms.select("term", "broader")
        .join(disclosing_terms.selectExpr("term AS broader"), "broader", "left_anti")
        .groupBy("term")
        .agg(F.min("broader").alias("broader"))
    )
    generalised = disclosing_terms.join(safe_replacements, "term", "left")
    return generalised.select(
        "term", coalesce("broader", placeholder).alias("replacement")
    )


@dataclass(frozen=True)
class _Sieve:
    """A fixed-size, single-hash Bloom filter over a set of terms.

    It only reduces shuffle size. An exact join on the term always follows to drop false positives.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, terms: DataFrame) -> "_Sieve":
        index = shiftrightunsigned("term_hash", 6) % _TERM_FILTER_WORDS
        masks = terms.groupBy(index).agg(
            expr("bit_or(shiftleft(1L, int(term_hash & 63)))")
        )
        indices, values = masks.toArrow().columns
        bits = np.zeros(_TERM_FILTER_WORDS, np.int64)
        bits[indices.to_numpy()] = values
        return cls(bits.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            (self.bits[(hashes >> 6) & (_TERM_FILTER_WORDS - 1)] >> (hashes & 63)) & 1
        )


def _find_identifiers(texts: pa.Array) -> Iterator[tuple[int, int, int, str, str]]:
    """Yield (row, start, end, kind, value) per identifier, with case and spacing normalised."""
    for kind in IDENTIFIER_KINDS:
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERNS[kind])
        ).tolist():
            for match in re.finditer(_PATTERNS[kind], texts[row].as_py()):
                if match[1] and (value := _validate_identifier(kind, match[1])):
                    yield row, match.start(), match.end(), kind, value


def _validate_identifier(kind: str, match: str) -> str | None:
    if kind == "email":
        return match.lower()
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
        is_valid = all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        return ".".join(octets) if is_valid else None
    digits = re.sub("[^0-9]", "", match)
    if kind == "phone":
        return digits if 10 <= len(digits) <= 15 else None
    return digits if 14 <= len(digits) <= 19 and _passes_luhn(digits) else None


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _identifier_spans(texts: pa.Array) -> dict[str, pa.Array]:
    spans = [[] for _ in range(len(texts))]
    for row, start, end, kind, _ in _find_identifiers(texts):
        spans[row].append(
            {"start": start, "end": end, "kind": kind, "replacement": f"[{kind}]"}
        )
    return {"spans": pa.array(spans)}


class _TokenizedTexts:
    """A batch of texts split into identifiers and terms (words that overlap no identifier)."""

    def __init__(self, texts: pa.Array):
        matches = list(_find_identifiers(texts))
        self.entities = pa.array(
            [f"{kind}:{value}" for *_, kind, value in matches], pa.string()
        )
        self.rows, starts, ends = (
            np.array([span[:3] for span in matches], np.intp).reshape(-1, 3).T
        )
        self.words = words = Words.of(texts, NOT_ALPHANUMERIC)
        self._trailing_bytes = np.flatnonzero((words.raw & 0xC0) == 0x80)

        text_starts = self._characters(words.offsets[self.rows])
        first_words = np.searchsorted(
            words.ends, self._bytes(text_starts + starts), "right"
        )
        match_ids, offsets = expand_counts(
            np.searchsorted(words.starts, self._bytes(text_starts + ends)) - first_words
        )
        self.places = np.delete(
            np.arange(len(words.starts)), first_words[match_ids] + offsets
        )
        self.hashes, self.owners = (
            words.hashes()[self.places],
            words.owners[self.places],
        )
        self.mentions = np.searchsorted(self.places, first_words)

    def strings(self, indices: np.ndarray) -> pa.Array:
        return self.words.strings(self.places[indices])

    def spans(self, indices: np.ndarray) -> list[np.ndarray]:
        """Return the start and end character offsets of the given terms within their texts."""
        text_starts = self._characters(self.words.offsets[self.owners[indices]])
        bounds = self.words.starts, self.words.ends
        return [
            self._characters(bound[self.places[indices]]) - text_starts
            for bound in bounds
        ]

    def _characters(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._trailing_bytes, byte_offsets)

    def _bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        lead_byte_counts = self._trailing_bytes - np.arange(len(self._trailing_bytes))
        return char_offsets + np.searchsorted(lead_byte_counts, char_offsets, "right")


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], context_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit each document's distinct (entity, nearby term) pairs, plus a null-term row per entity.

    `contexts` holds the distinct hashes of the document's context windows that contain the pair.
    """
    for batch in split_batches(batches):
        texts = batch["text"]
        terms = _TokenizedTexts(
            texts.filter(
                pc.match_substring_regex(texts, "|".join(_PREFILTER_PATTERNS.values()))
            )
        )
        doc_starts, doc_ends = np.searchsorted(
            terms.owners, [terms.rows, terms.rows + 1]
        )
        window_starts = np.maximum(terms.mentions - context_words, doc_starts)
        window_ends = np.minimum(terms.mentions + context_words, doc_ends)
        mention_indices, offsets = expand_counts(window_ends - window_starts)
        term_indices = window_starts[mention_indices] + offsets
        prefix_sums = np.cumulative_sum(terms.hashes, include_initial=True).view(
            np.int64
        )
        context_hashes = prefix_sums[window_ends] - prefix_sums[window_starts]
        mentions = pa.table(
            {"row": terms.rows, "entity": terms.entities, "context": context_hashes}
        )
        pairs = mentions.take(mention_indices).append_column(
            "term", terms.strings(term_indices)
        )
        pairs = pairs.append_column(
            "term_hash", pa.array(terms.hashes[term_indices].view(np.int64))
        )
        yield from (
            pa.concat_tables([pairs, mentions], promote_options="default")
            .group_by(["row", "entity", "term", "term_hash"], use_threads=False)
            .aggregate([("context", "distinct")])
            .rename_columns({"context_distinct": "contexts"})
            .drop_columns("row")
            .to_batches()
        )


def _document_frequencies(
    sieve: _Sieve, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies for the terms that pass the Bloom filter."""
    for batch in split_batches(batches):
        terms = _TokenizedTexts(batch["text"])
        candidate_indices = sieve.passing(terms.hashes)
        encoded = terms.strings(candidate_indices).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        term_doc_keys = np.sort(codes * len(batch) + terms.owners[candidate_indices])
        counts = np.bincount(term_doc_keys[run_starts(term_doc_keys)] // len(batch))
        yield pa.record_batch({"term": encoded.dictionary, "n": counts})


def _find_candidate_terms(sieve: _Sieve, texts: pa.Array) -> dict[str, pa.Array]:
    terms = _TokenizedTexts(texts)
    candidate_indices = sieve.passing(terms.hashes)
    fields = *terms.spans(candidate_indices), terms.strings(candidate_indices)
    candidates = pa.StructArray.from_arrays(fields, ["start", "end", "term"])
    return {
        "terms": to_list_array(terms.owners[candidate_indices], candidates, len(texts))
    }
