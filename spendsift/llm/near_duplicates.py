"""Near-duplicate detection using a chosen-path similarity join on word shingles.

1. Deduplicate identical shingle sets, so exact duplicates add no further cost.
2. Build chosen-path trees over MinHash signatures to bucket similar sets into leaves.
3. Compare each set with the pivots of its leaves, and with one block of each pivot's other sets. This connects
   even very large groups of near duplicates in linear time.
4. Compare all pairs within each leaf, skipping those inside its largest component, which are already connected.

Signatures only generate candidate pairs; every link is verified against the full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    first,
    min_by,
    struct,
    to_json,
    when,
)

from spendsift.llm.batches import map_text_rows
from spendsift.llm.chosen_path import SIGNATURE_TYPE, ChosenPathForest
from spendsift.llm.components import connected_components, relabel
from spendsift.llm.ragged import RaggedArray
from spendsift.llm.set_tiles import find_verified_links
from spendsift.llm.words import ngram_hashes, word_hashes
from spendsift.workspace import Store, materialize, scratch_tables


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(threshold=0.8),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Each document is represented by the distinct 64-bit hashes of its shingles of ``shingle_words`` lowercased words;
    a shorter text is one shingle. Documents are linked if their Jaccard similarity is at least the forest's
    threshold. ``component_id`` is the smallest ID in the connected component, and that document is marked ``kept``.

    Null texts and texts without words have an empty set and are never linked. Rows with a null ID are never linked
    and always kept. Rows with the same ID share a component. Other columns are ignored, and empty input returns
    an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        sketches = store(_compute_sketches(texts, shingle_words, forest))
        distinct_sets = store(
            sketches.where(col("digest").isNotNull())
            .groupBy("digest")
            .agg(F.min("doc_id").alias("set_id"), first("signature").alias("signature"))
        )
        leaves = forest.leaves(distinct_sets, store)
        candidates = store(leaves.select(col("set_id").alias("doc_id")).distinct())
        sets = store(
            _build_shingle_table(
                texts.join(candidates, "doc_id", "left_semi"), shingle_words
            )
        )

        def find_components(
            pools: DataFrame, first_block_probes: bool = False
        ) -> DataFrame:
            links = find_verified_links(
                store(pools), sets, forest.threshold, store, first_block_probes
            )
            return connected_components(links, store)

        pivot_components = find_components(
            _build_pivot_pools(leaves), first_block_probes=True
        )
        leaf_components = find_components(
            _build_leaf_pools(leaves, pivot_components, store)
        )

        labels = distinct_sets.select("digest", col("set_id").alias("component_id"))
        labels = relabel(
            relabel(labels, "component_id", pivot_components),
            "component_id",
            leaf_components,
        )
        linkable = sketches.join(labels, "digest").select(
            "doc_id", "n_shingles", "component_id"
        )
        singletons = sketches.where(col("digest").isNull()).select(
            "doc_id", "n_shingles", "doc_id"
        )
        groups = linkable.union(singletons).withColumn(
            "kept", col("doc_id").eqNullSafe(col("component_id"))
        )
        return materialize(groups, "near-duplicate-groups")


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows marked ``kept`` in ``groups``, the output of :func:`find_near_duplicates`.

    Duplicate IDs resolve to the row whose text sorts first. All columns and all rows with a null ID are preserved.
    """
    id_stats = groups.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids = materialize(
        id_stats.where(~col("kept") | (col("rows") > 1)), "near-duplicate-ids"
    )
    unaffected = docs.join(affected_ids, "doc_id", "left_anti").select(docs.columns)
    duplicate_ids = affected_ids.where("kept")
    if duplicate_ids.count() == 0:
        return unaffected
    first_row = min_by(
        struct(*docs.columns), struct("text", to_json(struct(*docs.columns)))
    )
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_row.alias("first_row"))
    )
    return unaffected.union(deduplicated.select("first_row.*"))


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text."""
    words = word_hashes(texts)
    first_shingle_end = np.repeat(
        np.minimum(words.lengths, shingle_words) - 1, words.lengths
    )
    shingles = ngram_hashes(words, shingle_words)[-1].where(
        words.positions >= first_shingle_end
    )
    for row in shingles.rows():
        row.sort()
    return shingles.where(
        (shingles.values != shingles.previous(0)) | (shingles.positions == 0)
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, forest: ChosenPathForest
) -> DataFrame:
    """Compute the size, digest and signature of each shingle set. The digest is null for null IDs and empty sets."""

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], shingle_words)
        digests = pa.array(
            [hashlib.sha256(row).digest()[:16] for row in sets.rows()], pa.binary()
        )
        columns = [batch["doc_id"], sets.lengths, digests, forest.signatures(sets)]
        return pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "signature"])

    sketches = map_text_rows(
        texts,
        sketch_batch,
        f"doc_id long, n_shingles long, digest binary, signature {SIGNATURE_TYPE}",
    )
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    return sketches.withColumn("digest", when(is_linkable, col("digest")))


def _build_shingle_table(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], shingle_words)
        return pa.record_batch(
            {
                "set_id": batch["doc_id"],
                "size": sets.lengths,
                "elements": sets.to_arrow(),
            }
        )

    return map_text_rows(
        texts, shingle_batch, "set_id long, size long, elements array<long>"
    ).where(col("size") > 0)


def _build_pivot_pools(leaves: DataFrame) -> DataFrame:
    """Build one candidate pool per pivot, in which the pivot is compared with the sets in all its leaves."""
    members = leaves.select(col("pivot").alias("pool"), "set_id").distinct()
    return members.withColumns(
        {"component": col("set_id"), "probing": col("set_id") == col("pool")}
    )


def _build_leaf_pools(
    leaves: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Build candidate pools from multi-component leaves, comparing sets outside the largest component with all sets.

    Leaves with the same largest component share a pool, so sets that co-occur in many trees are compared only once.
    """
    members = relabel(
        leaves.select("node", "set_id", col("set_id").alias("component")),
        "component",
        components,
    )
    multi_component_leaves = (
        members.groupBy("node", "component")
        .count()
        .groupBy("node")
        .agg(
            min_by("component", struct(-col("count"), "component")).alias("pool"),
            count("*").alias("parts"),
        )
        .where(col("parts") > 1)
    )
    pools = (
        members.join(store(multi_component_leaves), "node")
        .select("pool", "set_id", "component")
        .distinct()
    )
    return pools.withColumn("probing", col("component") != col("pool"))
