"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Collapse exact duplicates and partition each text's shingle set into segments by size band (see ``shingles``).
2. Prune texts whose required probe units are all covered by subsets unique to them. This removes most of a corpus.
3. Index the remaining texts by their subsets and one-deletion neighbourhoods, and allocate each text's probe units
   to the shortest posting lists.
4. Group the texts on a frequently probed list into a block. Each text probes every block containing one of its
   candidates, where the actual words are compared. A text is shuffled once per block instead of once per pair, and
   pairs are never materialised as rows.
5. If a block is too large for one task, first compare its members and probes with its most central text. Those close
   to it form a clique (see ``crowds``), whose links follow from the triangle inequality.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from martforge.llm.dedup.components import (
    LINK_SUMMARY_SCHEMA,
    assign_duplicate_clusters,
    summarise_links,
)
from martforge.llm.dedup.copies import (
    collapse_exact_duplicates,
    join_canonical_docs,
    text_hash_key,
)
from martforge.llm.dedup.crowds import between_crowds, summarise_clique_links
from martforge.llm.dedup.shingles import (
    ENTRIES_SCHEMA,
    SKETCH_SCHEMA,
    JaccardSimilarity,
    build_shingle_sets,
)
from martforge.llm.support.arrays import to_numpy
from martforge.llm.support.columns import map_slices, text_or_empty
from martforge.llm.support.scratch import scratch_tables, store
from martforge.llm.support.skew import lookup_join, group_by_tile, assign_tiles
from martforge.llm.support.words import WORD_PATTERN
from martforge.operators.skew import salted_join
from martforge.workspace import Stage

TILE_SHINGLES = 1 << 18
# Minimum weight of a text in a tile, which bounds the size of the tile's pairwise matrix.
_MIN_WEIGHT = 256
# Comparing this many pairs in a tile costs about as much as shuffling one text to it.
_COMPARISONS_PER_PROBE = 64
_SLICE_BYTES = 256 << 10


def _prefilter_candidates(
    docs: DataFrame, similarity: JaccardSimilarity, stage: Stage
) -> DataFrame:
    """Return distinct texts with their ``size``, flagging those with too few unique subsets as ``is_suspect``."""
    sketch = map_slices(text_or_empty(), similarity.sketch, SKETCH_SCHEMA, _SLICE_BYTES)
    texts = stage(
        collapse_exact_duplicates(docs, text_hash_key(), "doc_id", sketch=sketch)
        .select("*", "sketch.*")
        .drop("sketch")
    )
    layouts = texts.select(
        "node", posexplode("bands.signatures").alias("layout", "signatures")
    )
    subsets = layouts.select("node", "layout", explode("signatures").alias("signature"))
    signature_stats = subsets.groupBy("signature").agg(
        count("*").alias("count"),
        F.min("node").alias("node"),
        F.min("layout").alias("layout"),
    )
    unique_counts = (
        signature_stats.where(col("count") == 1).groupBy("node", "layout").count()
    )
    counts_by_node = unique_counts.groupBy("node").agg(
        map_from_entries(collect_list(struct("layout", "count"))).alias("free")
    )
    needs_probing = transform(
        "bands.units",
        lambda units, layout: coalesce(col("free")[layout], lit(0)) < units,
    )
    return texts.join(counts_by_node, "node", "left").select(
        "node",
        "key",
        "first_id",
        "count",
        "size",
        array_contains(needs_probing, True).alias("is_suspect"),
    )


def _find_shared_entries(
    texts: DataFrame, similarity: JaccardSimilarity, stage: Stage
) -> DataFrame:
    """Return the entries that can match another, with the indexed subset and deletion counts for their signature."""
    entry_array = map_slices(
        col("text"), similarity.entries, ENTRIES_SCHEMA, _SLICE_BYTES
    )
    entries = texts.select("node", entry_array.alias("entries")).select(
        "node", inline("entries")
    )
    is_indexed = col("is_home")
    is_deletion = col("is_deletion")
    signature_stats = entries.groupBy("signature").agg(
        count("*").alias("count"),
        count_if(is_indexed & ~is_deletion).alias("n_subsets"),
        count_if(is_indexed & is_deletion).alias("n_deletions"),
        bool_and(is_deletion).alias("only_deletions"),
    )
    shared_signatures = stage(
        signature_stats.where((col("count") > 1) & ~col("only_deletions")).drop(
            "only_deletions"
        )
    )
    return salted_join(
        entries,
        shared_signatures.drop("count"),
        "signature",
        shared_signatures,
        ["node"],
    )


def _posting_list_key(is_deletion: Column) -> Column:
    return xxhash64("signature", is_deletion).alias("list")


def _select_posting_lists(entries: DataFrame) -> DataFrame:
    """Return ``node, list`` for the posting lists each text probes after dropping its most expensive probe units.

    A unit's cost is the total length of its lists. Units with no matches have zero cost and produce no rows.
    """
    is_deletion = col("is_deletion")
    n_other_subsets = col("n_subsets") - (col("is_home") & ~is_deletion).cast("int")
    n_supersets = when(~is_deletion, col("n_deletions"))
    probe_options = array(
        struct(
            is_deletion.alias("is_second"),
            _posting_list_key(lit(False)),
            n_other_subsets.alias("cost"),
        ),
        struct(
            lit(True).alias("is_second"),
            _posting_list_key(lit(True)),
            n_supersets.alias("cost"),
        ),
    )
    probes = entries.select(
        "node", "band", "spare_units", "segment", inline(probe_options)
    ).where(col("cost") > 0)
    is_second = col("is_second")

    def build_unit(number: int, cost: Column, condition: Column) -> Column:
        posting_lists = collect_list(when(condition, col("list")))
        return struct(
            lit(number).alias("number"),
            cost.alias("cost"),
            posting_lists.alias("lists"),
        )

    # A segment's second unit requires its first, so it carries their combined cost and is dropped first.
    segment_units = array(
        build_unit(1, F.sum(when(~is_second, col("cost"))), ~is_second),
        build_unit(2, F.sum("cost"), is_second),
    )
    segments = (
        probes.repartition("node")
        .groupBy("node", "band", "spare_units", "segment")
        .agg(segment_units.alias("units"))
    )
    units = segments.select("*", inline("units")).where(col("cost") > 0)
    cost_desc_window = Window.partitionBy("node", "band").orderBy(
        desc("cost"), desc("number"), desc("segment")
    )
    selected_units = units.withColumn(
        "place", row_number().over(cost_desc_window)
    ).where(col("place") > col("spare_units"))
    return selected_units.select("node", explode("lists").alias("list"))


def _assign_blocks_and_probes(entries: DataFrame, stage: Stage) -> DataFrame:
    """Return ``node, group, is_member`` rows for each candidate's own block and for the blocks each text probes."""
    probes = stage(_select_posting_lists(entries))
    postings = entries.where("is_home").select(
        "node", _posting_list_key(col("is_deletion"))
    )
    list_references = postings.withColumn("is_probe", lit(False)).unionByName(
        probes.withColumn("is_probe", lit(True))
    )
    is_probe = col("is_probe")
    list_stats = list_references.groupBy("list").agg(
        F.min(when(~is_probe, col("node"))).alias("head"),
        count("*").alias("count"),
        count_if(is_probe).alias("readers"),
    )
    # Blocking avoids probing each text on a list separately, but adds comparisons between unrelated texts.
    net_cost = col("count") / _COMPARISONS_PER_PROBE - col("readers")
    probed_lists = stage(
        list_stats.where(col("readers") > 0).select(
            "list", "count", struct(net_cost, "head").alias("choice")
        )
    )
    probed_postings = salted_join(
        postings, probed_lists.drop("count"), "list", probed_lists, ["node"]
    )

    # Near duplicates share frequently probed lists, so keying on a list's minimum node puts most of them in one block.
    best_choice = F.min("choice").over(Window.partitionBy("node"))
    block_postings = stage(
        probed_postings.select("node", "list", best_choice["head"].alias("group"))
    )
    blocks_by_list = block_postings.select("list", "group").distinct()
    block_probes = salted_join(probes, blocks_by_list, "list", probed_lists, ["node"])
    members = block_postings.select(
        "node", "group", lit(True).alias("is_member")
    ).distinct()
    return members.unionByName(
        block_probes.select("node", "group", lit(False).alias("is_member")).distinct()
    )


def _score_centrality(entries: DataFrame) -> DataFrame:
    """Return ``node, typicality``: how often a text's subsets are indexed. The least edited duplicate ranks first."""
    is_indexed_subset = col("is_home") & ~col("is_deletion")
    return entries.groupBy("node").agg(
        F.sum(col("n_subsets") * is_indexed_subset.cast("int")).alias("typicality")
    )


def _compare(
    similarity: JaccardSimilarity, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return two probes-by-members masks: whether each pair is similar, and whether the probe has the larger set."""
    nodes, first_rows, node_indices = np.unique(
        to_numpy(tile["node"]), return_index=True, return_inverse=True
    )
    is_member = to_numpy(tile["is_member"])
    probes = node_indices[~is_member]
    members = node_indices[is_member]
    is_same_node = probes[:, None] == members
    if not is_same_node.size:
        return is_same_node, is_same_node
    sets = build_shingle_sets(
        tile["text"].take(first_rows).combine_chunks(), similarity.width
    )
    is_similar = similarity.holds(
        sets.overlaps(probes, members), sets.sizes[probes, None], sets.sizes[members]
    )
    rank = sets.sizes * len(nodes) + np.arange(len(nodes))
    return is_similar | is_same_node, rank[probes, None] > rank[members]


def _find_tile_links(similarity: JaccardSimilarity, tile: pa.Table) -> pa.Table:
    """Summarise a tile's links, counting each pair only when the larger set probes the smaller set's block."""
    is_similar, is_probe_larger = _compare(similarity, tile)
    node_counts = tile.select(["node", "count"])
    is_member = to_numpy(tile["is_member"])
    return summarise_links(
        node_counts.filter(~is_member),
        node_counts.filter(is_member),
        is_similar & is_probe_larger,
    )


def _filter_near_centre(similarity: JaccardSimilarity, tile: pa.Table) -> pa.Table:
    is_similar, _ = _compare(similarity, tile)
    return (
        tile.select(["node", "count", "group"])
        .filter(~to_numpy(tile["is_member"]))
        .filter(is_similar.any(1))
    )


def _apply_per_tile(
    tiled: DataFrame,
    kernel: Callable[[JaccardSimilarity, pa.Table], pa.Table],
    similarity: JaccardSimilarity,
    output_schema: str,
) -> DataFrame:
    def apply_kernel(tile: pa.Table) -> pa.Table:
        return kernel(similarity, tile)

    return group_by_tile(tiled).applyInArrow(apply_kernel, output_schema)


def _find_cliques(
    assignments: DataFrame,
    node_texts: DataFrame,
    centre_similarity: JaccardSimilarity,
    tile_shingles: int,
    stage: Stage,
) -> DataFrame:
    """Return ``node, count, crowd`` for texts near a large block's centre, using the largest block if several match."""
    blocks = (
        assignments.where("is_member")
        .groupBy("group")
        .agg(
            count("*").alias("count"),
            F.sum("weight").alias("weight"),
            max_by("node", "typicality").alias("centre"),
        )
    )
    clique_key = struct("weight", "centre").alias("crowd")
    large_blocks = stage(
        blocks.where(col("weight") > tile_shingles).select("group", "count", clique_key)
    )
    large_block_rows = salted_join(
        assignments, large_blocks.drop("count"), "group", large_blocks, ["node"]
    )
    candidates = large_block_rows.select(
        "node", "count", "weight", col("crowd").alias("group")
    ).distinct()
    member_flags = when(
        col("node") == col("group.centre"), lit([False, True])
    ).otherwise(lit([False]))
    tiled = assign_tiles(
        stage(candidates.withColumn("is_member", explode(member_flags))),
        tile_shingles,
        stage,
    ).join(node_texts, "node")
    near_centre = _apply_per_tile(
        tiled,
        _filter_near_centre,
        centre_similarity,
        "node long, count long, group struct<weight long, centre long>",
    )
    return stage(
        near_centre.groupBy("node", "count").agg(
            F.max("group")["centre"].alias("crowd")
        )
    )


def _find_links(
    texts: DataFrame,
    docs: DataFrame,
    similarity: JaccardSimilarity,
    centre_similarity: JaccardSimilarity,
    tile_shingles: int,
    stage: Stage,
) -> DataFrame:
    doc_texts = docs.select("doc_id", text_or_empty().alias("text"))
    node_texts = stage(join_canonical_docs(doc_texts, texts).select("node", "doc.text"))
    with scratch_tables(docs.sparkSession) as temp_stage:
        entries = temp_stage(_find_shared_entries(node_texts, similarity, temp_stage))
        weights = texts.select(
            "node", "count", greatest("size", lit(_MIN_WEIGHT)).alias("weight")
        )
        assignments = stage(
            _assign_blocks_and_probes(entries, temp_stage).join(
                weights.join(_score_centrality(entries), "node"), "node"
            )
        )
    cliques = _find_cliques(
        assignments, node_texts, centre_similarity, tile_shingles, stage
    )
    tiled = assign_tiles(
        stage(between_crowds(assignments.drop("typicality"), cliques, stage)),
        tile_shingles,
        stage,
    )
    tile_links = _apply_per_tile(
        tiled.join(node_texts, "node"),
        _find_tile_links,
        similarity,
        LINK_SUMMARY_SCHEMA,
    )
    return tile_links.unionByName(summarise_clique_links(cliques, stage))


def _cluster_texts(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    tile_shingles: int,
    count_links: bool,
) -> DataFrame:
    # Texts similar to a centre share its component, but guaranteeing pairwise similarity needs a stricter threshold.
    centre_similarity = similarity.twice_as_close() if count_links else similarity
    with scratch_tables(docs.sparkSession) as stage:
        with scratch_tables(docs.sparkSession) as temp_stage:
            texts = stage(
                _prefilter_candidates(docs, similarity, temp_stage).where(
                    col("size") > 0
                )
            )
        links = _find_links(
            texts.where("is_suspect"),
            docs,
            similarity,
            centre_similarity,
            tile_shingles,
            stage,
        )
        clusters = assign_duplicate_clusters(texts, links, stage)
        return store(clusters if count_links else clusters.drop("n_links"))


def find_similar_documents(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Link all similar documents, with no false negatives and no false positives from hash collisions.

    Adds ``n_shingles`` (the shingle set size), ``n_links`` (the number of other rows linked directly) and
    ``component_id`` (the minimum id in the connected component, or the row's own id if unlinked). A task compares about
    ``tile_shingles`` shingles per side at once. Near duplicates within half the distance threshold of their most
    central text take linear time; any that are further away are compared with their entire group.

    Null texts and texts without words have an empty set and are never linked. Texts are never truncated, and the
    threshold is inclusive. Duplicate rows link with each other. Ids only label components: sharing an id does not link
    rows, and a component's id is null only if all its ids are null. Empty input gives an empty result.
    Other columns pass through, unless an added column has the same name.
    """
    clusters = _cluster_texts(docs, similarity, tile_shingles, count_links=True)
    results = clusters.select(
        "key", "count", col("size").alias("n_shingles"), "n_links", "component_id"
    )
    return lookup_join(docs, text_hash_key(), results).withColumns(
        {
            "n_shingles": coalesce("n_shingles", lit(0)),
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", "doc_id"),
        }
    )


def drop_similar_documents(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each ``find_similar_documents`` component, adding no columns.

    Rows without words belong to no component and are all kept. Ties are broken deterministically by row contents.
    Since links are not counted, all near duplicates that are similar to their most central text take linear time.
    """
    canonical_texts = _cluster_texts(
        docs, similarity, tile_shingles, count_links=False
    ).where("is_first")
    return (
        join_canonical_docs(docs, canonical_texts)
        .select("doc.*")
        .union(docs.where(~text_or_empty().rlike(WORD_PATTERN)))
    )
