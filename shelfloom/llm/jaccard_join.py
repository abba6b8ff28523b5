"""An exact Jaccard similarity self-join of texts over their word shingles.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins", 2015. Shingles are hash-partitioned into segments. If two sets are unequal in a segment,
they differ there by at least one shingle, and by at least two if no single deletion makes them
equal. A set that may differ from a match by d shingles therefore finds all of its matches with any
d + 1 such probes, and can choose the cheapest.

1. Count every segment of every text. A text with more than d segments unique to it has enough
   zero-cost probes to rule out any match. This prunes most of a corpus.
2. Index the segments and one-deletion neighborhoods of the remaining texts, and probe the shortest
   posting lists, which avoids boilerplate and empty segments.
3. Group the probed lists into neighborhoods and verify them in tiles of bounded size. Each tile
   emits only a spanning forest of its edges, so no group is ever expanded into all pairs.
4. In a multi-tile neighborhood, compare each text outside the largest class with all the others.
   Nothing is capped, and a group of near-duplicates takes linear work at any size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfloom.graph.components import find_component_representatives
from shelfloom.llm.frames import (
    with_lookup_value,
    join_scratch_table,
    text_digest,
    sanitize_text,
    with_struct_fields,
)
from shelfloom.llm.shingle_sets import Partitioning
from shelfloom.llm.text_batches import apply_text_udf, small_batches
from shelfloom.operators.joins import (
    find_hot_keys_from_counts,
    skew_lookup_join,
    make_unique_column_name,
)
from shelfloom.sources.scratch import ScratchTable, materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# A tile holds one or two blocks of about this size. This bounds memory without affecting results.
BLOCK_TEXTS = 500
BLOCK_BYTES = 1 << 20

_PROFILE_SCHEMA = (
    "n_shingles bigint, bands array<struct<band: bigint, allowance: bigint>>"
)
_POSTING_SCHEMA = "signature bigint, whole boolean, node bigint, band bigint, spare bigint, segment bigint"


@dataclass(frozen=True)
class DuplicateClasses:
    """The duplicate classes found by the similarity join.

    `documents` has (id, digest, n_shingles) for every input row. `texts` has (digest, class) for
    texts in multi-row classes, where `class` is the id and digest of the representative document.
    """

    key: str
    text: str
    documents: ScratchTable
    texts: ScratchTable

    def membership(self) -> DataFrame:
        """Return (key, n_shingles, component_id) for each input row.

        `component_id` is the smallest id in the row's class.
        """
        labeled = with_lookup_value(
            self.documents.rows, col("digest"), self.texts, "class"
        )
        component_id = coalesce("class.id", "id").alias("component_id")
        return labeled.select(col("id").alias(self.key), "n_shingles", component_id)

    def representatives(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the join's input `docs`, keeping the smallest id per class (nulls last).

        Scans the texts once. A second scan is needed only if some rows share both id and text,
        since a filter cannot distinguish them.
        """
        class_col = make_unique_column_name("_class", docs)
        digest = text_digest(sanitize_text(self.text))
        canonical = col(class_col)
        labeled = with_lookup_value(
            docs, digest, self.texts, class_col, self.documents.rows.select("digest")
        )
        is_canonical = canonical["id"].eqNullSafe(col(self.key)) & (
            canonical["digest"] == digest
        )
        if (
            self.documents.rows.groupBy("id", "digest")
            .count()
            .where("count > 1")
            .isEmpty()
        ):
            return labeled.where(canonical.isNull() | is_canonical).drop(class_col)
        canonical_docs = labeled.where(is_canonical)
        return (
            labeled.where(canonical.isNull())
            .union(canonical_docs.dropDuplicates([class_col]))
            .drop(class_col)
        )


def find_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_texts: int = BLOCK_TEXTS,
) -> DuplicateClasses:
    """Find the connected components of documents linked by at least `min_percent` similarity.

    Words are split on ASCII whitespace, with A-Z lowercased. A text's shingle set is its distinct
    runs of `shingle_words` words; a shorter text is a single shingle. A null or blank text has an
    empty set and matches nothing, not even its exact duplicates. Rows are compared by text only,
    so ids may be duplicated or null.

    Every match is verified on the actual words. 64-bit hashes are used only for candidate
    generation and set sizes.
    """
    scheme = Partitioning(shingle_words, min_percent)
    texts = docs.select(key, sanitize_text(text)).toDF("id", "text")
    texts = texts.withColumn("digest", text_digest("text"))
    profile = apply_text_udf(scheme.profile, _PROFILE_SCHEMA, "text")
    with small_batches(docs.sparkSession):
        documents = materialize(with_struct_fields(texts, profile).drop("text"))
        candidates = _find_candidates(texts, documents.rows, scheme)
        members = _build_neighborhoods(candidates.rows, scheme, block_texts)
    candidates.discard()
    leader_maps = _verify_candidates(members.rows, scheme)
    classes = _build_duplicate_classes(
        documents.rows, [mapping.rows for mapping in leader_maps]
    )
    for scratch_table in (members, *leader_maps):
        scratch_table.discard()
    return DuplicateClasses(key, text, documents, classes)


def _find_candidates(
    texts: DataFrame, documents: DataFrame, scheme: Partitioning
) -> ScratchTable:
    """Return (node, digest, bands, text) for the distinct texts that may have a match."""
    unshared_counts = (
        texts.select(xxhash64("digest").alias("text_hash"), "text")
        .mapInArrow(scheme.filled_segments, "signature bigint, owner bigint")
        .groupBy("signature")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .where("owner = last_owner")
        .groupBy("owner")
        .agg(count("*").alias("n_unshared"))
    )
    candidate_bands = materialize(
        documents.select("digest", inline("bands"))
        .distinct()
        .withColumn("owner", xxhash64("digest").bitwiseXOR(col("band")))
        .join(unshared_counts, "owner", "left")
        .where("coalesce(n_unshared, 0) <= allowance")
        .groupBy("digest")
        .agg(collect_list("band").alias("bands"))
    )
    candidates = materialize(
        join_scratch_table(
            texts.drop("id"), candidate_bands, "digest", "inner", like=documents
        )
        .dropDuplicates(["digest"])
        .withColumn("node", monotonically_increasing_id())
    )
    candidate_bands.discard()
    return candidates


def _build_neighborhoods(
    candidates: DataFrame, scheme: Partitioning, block_texts: int
) -> ScratchTable:
    """Return (pivot, digest, text, weight) such that any two matching texts share a pivot.

    Either text of a matching pair can find the other, so only the one with the lower probe cost
    does. This separates texts that merely contain boilerplate from those that consist of it.
    `weight` is the fraction of a block that the text occupies.
    """
    postings = candidates.select("node", "bands", "text").mapInArrow(
        scheme.postings, _POSTING_SCHEMA
    )
    index = materialize(
        postings.groupBy("signature")
        .agg(
            count_if("whole").alias("n_whole"),
            count("*").alias("n_postings"),
            F.min("node").alias("pivot"),
        )
        .where("n_whole > 0 AND n_postings > 1")
    )
    hot_keys = find_hot_keys_from_counts(index.rows, "signature", "n_postings")
    hits = materialize(
        _allocate_probes(
            skew_lookup_join(postings, index.rows, "signature", "inner", hot=hot_keys)
        )
    )
    index.discard()

    probed_signatures = (
        hits.rows.where(isnotnull("seeks_whole"))
        .groupBy("signature")
        .agg(
            F.min("pivot").alias("pivot"),
            F.min("outlay").alias("least_outlay"),
            bool_or("seeks_whole").alias("whole_sought"),
            bool_or(~col("seeks_whole")).alias("deletion_sought"),
        )
    )
    weight = greatest(octet_length("text") / BLOCK_BYTES, lit(1 / block_texts))
    members = materialize(
        skew_lookup_join(
            hits.rows.drop("pivot"),
            probed_signatures,
            "signature",
            "inner",
            hot=hot_keys,
        )
        .where("seeks_whole IS NOT NULL OR if(whole, whole_sought, deletion_sought)")
        .where("outlay >= least_outlay")
        .groupBy("node")
        .agg(collect_set("pivot").alias("pivots"))
        .join(candidates, "node")
        .select(explode("pivots").alias("pivot"), "digest", "text")
        .withColumn("weight", least(weight, lit(0.5)))
    )
    hits.discard()
    return members


def _allocate_probes(hits: DataFrame) -> DataFrame:
    """Select each text's probes, returning (signature, whole, node, pivot, outlay, seeks_whole).

    A level 1 probe looks up a segment among whole segments. A level 2 probe, which requires level
    1, looks up the segment among the deletion variants and its deletion variants among whole
    segments. A probe's cost is the length of its posting lists, and each text skips its `spare`
    most expensive probes. `seeks_whole` is null for skipped probes, and `outlay` is the total cost
    of the text's remaining probes.

    The posting lists of a duplicate group overlap heavily, so each text takes the smallest pivot
    of all the lists it probes, which merges them into one neighborhood.
    """
    lookups = expr("""inline(if(whole,
            array(named_struct('level', 1, 'in_whole', true, 'cost', n_whole - 1),
                  named_struct('level', 2, 'in_whole', false, 'cost', n_postings - n_whole)),
            array(named_struct('level', 2, 'in_whole', true, 'cost', n_whole))))""")
    cumulative_window = Window.partitionBy("node", "band", "segment").orderBy("level")
    cost_order = desc("price"), desc("level"), "segment"
    rank_window = Window.partitionBy("node", "band").orderBy(*cost_order)
    is_probed = expr("rank > spare AND cost > 0")
    node_window = Window.partitionBy("node")
    return (
        hits.repartition("node")
        .select(
            "signature", "whole", "pivot", "node", "band", "spare", "segment", lookups
        )
        .withColumn("price", F.sum("cost").over(cumulative_window))
        .withColumn("rank", dense_rank().over(rank_window))
        .select(
            "signature",
            "whole",
            "node",
            F.min(when(is_probed, col("pivot"))).over(node_window).alias("pivot"),
            F.sum(when(is_probed, col("cost"))).over(node_window).alias("outlay"),
            when(is_probed, col("in_whole")).alias("seeks_whole"),
        )
    )


def _verify_candidates(members: DataFrame, scheme: Partitioning) -> list[ScratchTable]:
    """Return (id, leader) tables that, applied in order, map each digest to its class leader."""

    def find_leaders(tiled: DataFrame, id_col: str) -> ScratchTable:
        edges = materialize(
            tiled.select(
                "pivot", explode("tiles").alias("tile"), col(id_col).alias("id"), "text"
            )
            .groupBy("pivot", "tile")
            .applyInArrow(
                lambda tile: scheme.spanning_links(tile), "src binary, dst binary"
            )
            .where("src != dst")
        )
        leaders = find_component_representatives(edges.rows)
        edges.discard()
        return leaders

    block_counts = members.groupBy("pivot").agg(ceil(F.sum("weight")).alias("n_blocks"))
    large_neighborhoods = materialize(block_counts.where("n_blocks > 1"))
    sized_members = join_scratch_table(members, large_neighborhoods, "pivot", "left")
    # Two independent hash partitionings overlap, connecting the blocks of a near-duplicate group.
    block_ids = (_block_id(coalesce("n_blocks", lit(1)), seed) for seed in range(2))
    leader_maps = [
        find_leaders(
            sized_members.withColumn("tiles", array_distinct(array(*block_ids))),
            "digest",
        )
    ]
    if large_neighborhoods.n_rows:
        remaining = _remaining_tiles(
            sized_members.where("n_blocks > 1"), leader_maps[0].rows
        )
        leader_maps.append(find_leaders(remaining, "leader"))
    large_neighborhoods.discard()
    return leader_maps


def _remaining_tiles(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Assign tiles that pair each text outside its neighborhood's largest class with all others."""
    labeled = members.join(leaders.toDF("digest", "leader"), "digest", "left")
    labeled = labeled.withColumn("leader", coalesce("leader", "digest"))
    block_counts = (
        labeled.groupBy("pivot", "leader")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(struct("weight", "leader"))["leader"].alias("main"),
            ceil(F.max("weight")).alias("n_main"),
            ceil(F.sum("weight") - F.max("weight")).alias("n_stray"),
        )
        .where("n_stray > 0")
    )
    n_remaining = col("n_stray")
    n_blocks = col("n_stray") + col("n_main")
    is_main = col("leader") == col("main")
    block = when(is_main, n_remaining + _block_id(col("n_main"))).otherwise(
        _block_id(n_remaining)
    )
    paired_blocks = sequence(lit(0), when(is_main, n_remaining).otherwise(n_blocks) - 1)
    tiles = transform(
        paired_blocks,
        lambda other: least(block, other) * n_blocks + greatest(block, other),
    )
    return skew_lookup_join(
        labeled, block_counts, "pivot", "inner", like=members
    ).withColumn("tiles", tiles)


def _block_id(n_blocks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "digest"), n_blocks)


def _build_duplicate_classes(
    documents: DataFrame, leader_maps: list[DataFrame]
) -> ScratchTable:
    leaders = leader_maps[0].toDF("digest", "leader")
    for mapping in leader_maps[1:]:
        joined = skew_lookup_join(leaders, mapping.toDF("leader", "next"), "leader")
        leaders = joined.select("digest", coalesce("next", "leader")).union(mapping)
        leaders = leaders.toDF("digest", "leader")
    non_empty_docs = documents.where("n_shingles > 0").select("digest", "id")
    texts = materialize(
        non_empty_docs.unionByName(leaders, allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.max("leader").alias("leader"),
            count("*").alias("n"),
        )
        .where("n > 1")
        .withColumn("leader", coalesce("leader", "digest"))
    )
    representative = F.min(
        struct(isnull("id").alias("is_null"), "id", "digest")
    ).dropFields("is_null")
    representatives = texts.rows.groupBy("leader").agg(representative.alias("class"))
    classes = materialize(
        skew_lookup_join(texts.rows, representatives, "leader").select(
            "digest", "class"
        )
    )
    texts.discard()
    return classes
