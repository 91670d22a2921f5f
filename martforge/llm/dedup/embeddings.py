"""Find near-duplicate embeddings with a product-quantised inverted index (IVF-PQ) and exact cosine verification."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from martforge.llm.dedup.components import (
    LINK_SUMMARY_SCHEMA,
    assign_duplicate_clusters,
    summarise_links,
)
from martforge.llm.dedup.copies import collapse_exact_duplicates
from martforge.llm.dedup.quantizer import Quantizer
from martforge.llm.support.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    to_struct_array,
    to_numpy,
)
from martforge.llm.support.columns import map_slices, expand_struct
from martforge.llm.support.scratch import scratch_tables, store
from martforge.llm.support.skew import lookup_join, group_by_tile, assign_tiles
from martforge.llm.support.training_rows import sample_distinct_rows
from martforge.workspace import Stage

_ENCODED_SCHEMA = "home long, codes binary, error float, probes array<long>"
_ENCODE_SLICE_BYTES = 256 << 10
_SAMPLE_ROWS_PER_LIST = 8


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    ``sample_size`` caps the quantiser's training sample; all vectors are indexed. The number of inverted lists is
    the square root of the largest label's size, capped at an eighth of the sample.

    If two linked vectors are in different lists, one is within half the search radius of the boundary between them.
    A vector probes across every boundary within ``reach`` times that distance, so 1 gives full recall. A value of 0.5
    needs far fewer probes and misses only the rare pairs whose difference is nearly perpendicular to a boundary.

    ``tile_size`` is the approximate limit on both the list members and the queries that a task holds at once.
    """

    sample_size: int = 32_768
    subspaces: int = 8
    reach: float = 1.0
    tile_size: int = 1024


def _vector_key() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the label is null or the vector is invalid."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return when(
        is_valid,
        array(*[xxhash64(lit(seed), "label", "embedding") for seed in range(2)]),
    )


def _normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalise vectors, then truncate or zero-pad them to ``width``. Resizing never increases their distances."""
    lengths = to_numpy(vectors.value_lengths())
    row_indices = lengths_to_row_indices(lengths)
    column_indices = ranges(0, lengths)
    values = to_numpy(vectors.flatten()).astype(np.float64)
    # Scaling by a power of two is exact and avoids overflow and underflow when squaring the components.
    _, exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), lengths_to_offsets(lengths)[:-1])
    )
    values = np.ldexp(values, -exponents[row_indices])
    values /= np.sqrt(np.bincount(row_indices, values * values))[row_indices]
    matrix = np.zeros((len(vectors), width))
    in_bounds = column_indices < width
    matrix[row_indices[in_bounds], column_indices[in_bounds]] = values[in_bounds]
    return matrix


def _fit_quantizer(vectors: DataFrame, settings: IndexSettings) -> Quantizer:
    sample = (
        sample_distinct_rows(vectors.select("embedding"), settings.sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    if not len(sample):
        return Quantizer.fit(
            np.zeros((1, settings.subspaces), np.float32), 1, settings.subspaces
        )
    max_label_count = vectors.groupBy("label").count().agg(F.max("count")).first()[0]
    n_lists = max(
        1, min(math.isqrt(max_label_count), len(sample) // _SAMPLE_ROWS_PER_LIST)
    )
    most_common_length = np.bincount(to_numpy(sample.value_lengths())).argmax()
    width = math.ceil(most_common_length / settings.subspaces) * settings.subspaces
    blocks = [
        _normalize_vectors(sample[start : start + 1024], width)
        for start in range(0, len(sample), 1024)
    ]
    return Quantizer.fit(
        np.concatenate(blocks, dtype=np.float32), n_lists, settings.subspaces
    )


def _encode(
    quantizer: Quantizer, margin: float, vectors: pa.ListArray
) -> pa.StructArray:
    points = _normalize_vectors(vectors, quantizer.width).astype(np.float32)
    list_ids, codes, errors = quantizer.encode(points)
    probe_mask = quantizer.probes(points, list_ids, margin)
    packed_codes = to_binary_array(np.full(len(codes), codes.shape[1]), codes.ravel())
    return to_struct_array(
        home=list_ids,
        codes=packed_codes,
        error=errors,
        probes=lists(probe_mask.sum(1), np.nonzero(probe_mask)[1]),
    )


def _canonical_pair_mask(queries: pa.Table, members: pa.Table) -> np.ndarray:
    """Return a mask that counts each pair once. If both probe each other's list, the higher node id is the query."""
    list_ids, query_list_indices = np.unique(
        to_numpy(queries["home"]), return_inverse=True
    )
    probes = members["probes"].combine_chunks()
    probed_lists = to_numpy(probes.flatten())
    member_indices = lengths_to_row_indices(to_numpy(probes.value_lengths()))
    is_query_list = np.isin(probed_lists, list_ids)
    is_mutual = np.zeros((len(list_ids), len(members)), bool)
    is_mutual[
        np.searchsorted(list_ids, probed_lists[is_query_list]),
        member_indices[is_query_list],
    ] = True
    return ~is_mutual[query_list_indices] | (
        to_numpy(queries["node"])[:, None] > to_numpy(members["node"])
    )


def _search_tile(quantizer: Quantizer, min_cosine: float, tile: pa.Table) -> pa.Table:
    members = tile.filter(tile["is_member"])
    queries = tile.filter(pc.invert(tile["is_member"]))
    link_mask = _canonical_pair_mask(queries, members)
    if link_mask.any():
        query_vectors = queries["embedding"].combine_chunks()
        member_vectors = members["embedding"].combine_chunks()
        codes = get_bytes_and_offsets(members["codes"].combine_chunks())[0].reshape(
            len(members), -1
        )
        query_points = _normalize_vectors(query_vectors, quantizer.width).astype(
            np.float32
        )
        list_id = members["home"][0].as_py()
        link_mask &= quantizer.may_be_within(
            _cosine_to_distance(min_cosine),
            query_points,
            list_id,
            codes,
            to_numpy(members["error"]),
        )
    if link_mask.any():
        rows = np.flatnonzero(link_mask.any(1))
        columns = np.flatnonzero(link_mask.any(0))
        width = len(member_vectors[0])
        cosines = (
            _normalize_vectors(query_vectors.take(rows), width)
            @ _normalize_vectors(member_vectors.take(columns), width).T
        )
        link_mask[np.ix_(rows, columns)] &= cosines >= min_cosine
    return summarise_links(queries, members, link_mask)


def _cosine_to_distance(min_cosine: float) -> float:
    return math.sqrt(2 - 2 * min_cosine)


def _find_links(
    vectors: DataFrame, min_cosine: float, settings: IndexSettings, stage: Stage
) -> DataFrame:
    quantizer = _fit_quantizer(vectors, settings)
    encode = partial(
        _encode, quantizer, settings.reach * _cosine_to_distance(min_cosine) / 2
    )
    codes = map_slices(col("embedding"), encode, _ENCODED_SCHEMA, _ENCODE_SLICE_BYTES)
    indexed = stage(expand_struct(vectors.drop("key", "first_id"), codes))
    members = indexed.withColumns({"list": col("home"), "is_member": lit(True)})
    queries = indexed.withColumn("list", explode("probes")).drop(
        "codes", "error", "probes"
    )
    assignments = members.unionByName(
        queries.withColumn("is_member", lit(False)), allowMissingColumns=True
    )
    group_key = struct("label", size("embedding").alias("length"), "list")
    keyed = assignments.withColumns({"group": group_key, "weight": lit(1)}).drop(
        "label", "list"
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(quantizer, min_cosine, tile)

    return group_by_tile(assign_tiles(keyed, settings.tile_size, stage)).applyInArrow(
        search, LINK_SUMMARY_SCHEMA
    )


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link ``vec_id, embedding, label`` rows with the same label and a cosine similarity of at least ``min_cosine``.

    Each distinct vector is encoded in the inverted list of its nearest centroid and probes the neighbouring lists.
    Distance table lookups prune distant members, and the remaining candidates are verified in double precision.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum id in the connected
    component, or the row's own id if unlinked) and ``kept`` (whether the row has that id).

    A row is never linked if its label is null, or its vector is null, empty or zero or has a null or non-finite
    element. Vectors of different lengths never link. Duplicate rows link with each other. Ids only label components:
    sharing an id does not link rows, and a component's id is null only if all its ids are null. Empty input gives an
    empty result. Other columns pass through, unless an added column has the same name.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    key = _vector_key()
    with scratch_tables(vectors.sparkSession) as stage:
        valid_vectors = vectors.where(key.isNotNull())
        distinct_vectors = stage(
            collapse_exact_duplicates(
                valid_vectors,
                key,
                "vec_id",
                label=col("label"),
                embedding=col("embedding"),
            )
        )
        clusters = assign_duplicate_clusters(
            distinct_vectors,
            _find_links(distinct_vectors, min_cosine, settings, stage),
            stage,
        )
        results = store(clusters.select("key", "count", "n_links", "component_id"))
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(vectors, key, results).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("vec_id")),
        }
    )
