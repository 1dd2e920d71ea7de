"""Cluster near-duplicate documents using MinHash LSH with star-shaped candidate edges.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates add no further
cost. Within each LSH bucket, every node is paired only with the bucket's smallest set, which has the fewest
shingles beyond the shared content: n members produce n - 1 candidate pairs. Pairs are verified with exact
Jaccard similarity and grouped into connected components.

A star can miss two members that are similar to each other but not to its centre. If a bucket still spans
several components, each member outside the largest one therefore also becomes a centre, unless too few of
its shingles occur in other components. This prunes texts that only share a long passage. The remaining
stars are compared block by block within tasks, which emit only the edges that merge two components.
No bucket is capped or skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytide.llm.frames import (
    KEY,
    KEY_SCHEMA,
    join_on_document_key,
    select_keyed_texts,
    salted_join,
    select_original_columns,
    unique_column_name,
    stored,
    stores_result,
)
from daytide.llm.one_permutation import (
    BINS_PER_BAND,
    Sketcher,
    hash_shingles,
    factorize_shingles,
    extract_shingles,
)
from daytide.llm.words import map_texts, sizes_to_offsets, concat_ranges, rebatch_by_key
from daytide.operators.graphs import connected_components

_SKETCH_SCHEMA = (
    f"{KEY_SCHEMA}, doc_id long, shingle_set binary, n_shingles long, bands array<long>"
)
_EDGE_SCHEMA = "node long, centre long"
_BLOCK_SHINGLES = 300_000
_TILE_ROWS_PER_BATCH = 256
_MAX_BUFFERED_EDGE_BATCHES = 100
_SAFETY_MARGIN_STDDEVS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``percent``.

    With 64 bands of eight bins, the false negative rate is about 1 in 100,000 for a pair at exactly
    80 percent, and 1 in a billion at 85 percent. A lower ``percent`` needs more bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64

    def sizes_allow(
        self, a: Column | np.ndarray, b: Column | np.ndarray
    ) -> Column | np.ndarray:
        return (100 * a >= self.percent * b) & (100 * b >= self.percent * a)

    def overlap_suffices(self, overlap: Column, a: Column, b: Column) -> Column:
        return 100 * overlap >= self.percent * (a + b - overlap)

    def fewest_equal_bins(self) -> float:
        """Return the minimum number of equal bins a candidate pair must have.

        A true match is far less likely to fall below this threshold than to miss every band.
        """
        n_bins = self.bands * BINS_PER_BAND
        threshold = self.percent / 100
        return n_bins * threshold - _SAFETY_MARGIN_STDDEVS * math.sqrt(
            n_bins * threshold * (1 - threshold)
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` (whether the row has that id).

    A null or empty text has no shingles and matches nothing. Duplicate rows get the same result.
    A row with a null id is kept only if its cluster has no other id, in which case its ``component_id``
    is null. Input columns with the same names as the output columns are overwritten.
    """
    joined, cluster_col = join_on_document_key(docs, _groups(docs, similarity))
    cluster = F.col(cluster_col)
    output_columns = {
        "n_shingles": cluster["n_shingles"],
        "component_id": cluster["component_id"],
    }
    return joined.withColumns(
        {**output_columns, "kept": F.col("doc_id").eqNullSafe(cluster["component_id"])}
    ).drop(cluster_col)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unmodified row per cluster, the one with the minimum id, even with duplicate rows or tied ids."""
    joined, cluster_col = join_on_document_key(docs, _groups(docs, similarity))
    representatives = joined.filter(F.col(cluster_col)["is_first"])
    duplicate_rows = representatives.filter(
        F.col(cluster_col)["n_rows"] > 1
    ).withColumn(hash_col := unique_column_name(docs, "_text"), F.xxhash64("text"))
    unique_rows = select_original_columns(
        representatives.filter(F.col(cluster_col)["n_rows"] == 1), docs
    )
    return unique_rows.unionAll(
        select_original_columns(
            duplicate_rows.dropDuplicates(["doc_id", hash_col]), docs
        )
    )


@stores_result
def _groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``n_rows``, ``n_shingles``, ``component_id`` and ``is_first`` (in its cluster) per document key."""
    texts = select_keyed_texts(docs, F.col("doc_id").cast("long"))
    sketches = stored(_sketches(texts, similarity), "sketches")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), *KEY)
    shingle_sets = sketches.filter(F.col("n_shingles") > 0).groupBy(
        "shingle_set", "n_shingles"
    )
    shingle_sets = shingle_sets.agg(
        F.min(rank).alias("rank"), F.first("bands").alias("bands")
    )
    # Materialize the generated node ids so that a task retry cannot change an id already in use.
    nodes = stored(
        shingle_sets.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    matched = _components(nodes, texts, similarity).join(
        nodes.select("node", "shingle_set", "rank"), "node"
    )
    leaders = salted_join(
        matched,
        matched.groupBy("component").agg(F.min("rank").alias("leader")),
        ["component"],
        ["node"],
    )
    set_leaders = nodes.join(leaders.select("node", "leader"), "node", "left")
    set_leaders = set_leaders.select(
        "shingle_set", F.coalesce("leader", "rank").alias("leader")
    )
    documents = sketches.groupBy(*KEY, "doc_id", "shingle_set", "n_shingles").agg(
        F.count("*").alias("n_rows")
    )
    with_leaders = salted_join(
        documents, set_leaders, ["shingle_set"], KEY, "left"
    ).withColumn("leader", F.coalesce("leader", rank))
    component_id = F.when(~F.col("leader.no_id"), F.col("leader.id")).alias(
        "component_id"
    )
    return with_leaders.select(
        *KEY,
        "n_rows",
        "n_shingles",
        component_id,
        (F.col("leader") == rank).alias("is_first"),
    )


def _sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketcher = Sketcher(similarity.bands)

    def sketch_batch(batch: pa.RecordBatch) -> dict[str, object]:
        shingle_sets = list(hash_shingles(batch["text"], similarity.shingle_words))
        bands = np.frombuffer(
            b"".join(sketcher.sketch(hashes) for hashes in shingle_sets if len(hashes)),
            np.int64,
        )
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        offsets = np.concatenate([[0], np.cumsum(sizes > 0)]) * similarity.bands
        return {
            **{name: batch[name] for name in (*KEY, "doc_id")},
            "shingle_set": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
            "n_shingles": sizes,
            "bands": pa.ListArray.from_arrays(offsets.astype(np.int32), bands),
        }

    return map_texts(texts, sketch_batch, _SKETCH_SCHEMA)


@stores_result
def _components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, component`` for each node that has at least one near-duplicate."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("size"))
    members = stored(
        salted_join(
            members,
            buckets.filter(F.col("size") > 1).drop("size"),
            ["bucket"],
            ["node"],
        ),
        "members",
    )
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "node", "n_shingles", "bands", "rank.*"
    )
    candidates = (
        candidates.join(texts, list(KEY))
        .dropDuplicates(list(KEY))
        .select("node", "n_shingles", "bands", "text")
    )
    candidates = stored(candidates, "candidates")

    by_bucket = members.join(candidates.select("node", "n_shingles"), "node").groupBy(
        "bucket"
    )
    centres = by_bucket.agg(
        F.min(F.struct("n_shingles", "node"))["node"].alias("centre")
    )
    star_edges = salted_join(members, centres, ["bucket"], ["node"])
    star_edges = (
        star_edges.filter(F.col("node") != F.col("centre"))
        .select("node", "centre")
        .distinct()
    )
    components = stored(
        _find_connected_components(
            _verify_pairs(star_edges, candidates.select("node", "text"), similarity)
        ),
        "components",
    )
    member_components = members.join(components, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    missed_edges = _find_missed_edges(
        stored(member_components, "placed-members"), candidates, similarity
    )
    return (
        components
        if missed_edges.isEmpty()
        else _find_connected_components(components.unionAll(missed_edges))
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the components of materialized edges, contracting each partition first to save shuffle rounds."""
    return connected_components(
        edges.mapInArrow(_contract_local_components, _EDGE_SCHEMA)
    )


def _contract_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum node id reachable within a bounded buffer of batches."""
    batches = iter(batches)
    while buffered := list(islice(batches, _MAX_BUFFERED_EDGE_BATCHES)):
        endpoints = [
            np.stack([column.to_numpy() for column in batch.columns], axis=1)
            for batch in buffered
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = np.arange(len(nodes))
        while (
            (pairs := roots[node_indices.reshape(-1, 2)])[:, 0] != pairs[:, 1]
        ).any():
            np.minimum.at(roots, pairs.max(axis=1), pairs.min(axis=1))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield pa.record_batch([nodes, nodes[roots]], names=["node", "centre"])


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``node, centre`` pairs that meet the Jaccard threshold on their exact, unhashed shingles."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_centre, centre_shingles = None, set()
        for batch in batches:
            is_match = []
            for centre, centre_text, text in zip(
                batch["centre"].to_pylist(), batch["centre_text"], batch["text"]
            ):
                if centre != last_centre:
                    last_centre = centre
                    centre_shingles = extract_shingles(
                        centre_text.as_py(), similarity.shingle_words
                    )
                node_shingles = extract_shingles(text.as_py(), similarity.shingle_words)
                overlap = len(node_shingles & centre_shingles)
                is_match.append(
                    100 * overlap
                    >= similarity.percent
                    * (len(node_shingles) + len(centre_shingles) - overlap)
                )
            yield batch.select(["node", "centre"]).filter(
                pa.array(is_match, pa.bool_())
            )

    with_centres = salted_join(
        pairs, texts.toDF("centre", "centre_text"), ["centre"], ["node"]
    )
    text_pairs = with_centres.join(texts, "node").sortWithinPartitions("centre")
    return stored(text_pairs.mapInArrow(verify_batches, _EDGE_SCHEMA), "links")


def _find_missed_edges(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components that share a bucket.

    Buckets with the same largest component (their ``core``) overlap heavily and are processed together.
    Their nodes are split into member blocks and centre blocks, and each tile compares one block of each.
    """
    component_sizes = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("size", "component")).alias("largest"),
        F.count("*").alias("n_parts"),
    )
    cores = bucket_stats.filter(F.col("n_parts") > 1).select(
        "bucket", F.col("largest.component").alias("core")
    )
    core_members = (
        salted_join(members, cores, ["bucket"], ["node"]).drop("bucket").distinct()
    )
    core_members = stored(
        core_members.join(candidates.select("node", "n_shingles"), "node"),
        "around-cores",
    )
    core_members = stored(
        _able_to_link(core_members, candidates, similarity), "linkable"
    )

    is_outside_core = F.col("component") != F.col("core")
    block_counts = core_members.groupBy("core").agg(
        F.ceil(F.sum("n_shingles") / _BLOCK_SHINGLES).alias("member_blocks"),
        F.ceil(
            F.sum(F.when(is_outside_core, F.col("n_shingles"))) / _BLOCK_SHINGLES
        ).alias("centre_blocks"),
    )

    def assign_tiles(role: str, other_role: str) -> Column:
        def build_tile(other_block: Column) -> Column:
            blocks = {
                role: F.pmod(F.xxhash64("node"), f"{role}_blocks"),
                other_role: other_block,
            }
            return F.struct(
                F.xxhash64("core", blocks["member"], blocks["centre"]).alias("tile"),
                F.lit(role == "centre").alias("is_centre"),
            )

        return F.transform(
            F.sequence(F.lit(0), F.col(f"{other_role}_blocks") - 1), build_tile
        )

    assignments = F.when(
        is_outside_core,
        F.concat(assign_tiles("member", "centre"), assign_tiles("centre", "member")),
    ).otherwise(assign_tiles("member", "centre"))
    tiled = salted_join(core_members, block_counts, ["core"], ["node"]).select(
        "node", "component", F.inline(assignments)
    )
    tiled = (
        tiled.join(candidates, "node").repartition("tile").sortWithinPartitions("tile")
    )
    return stored(
        tiled.mapInArrow(
            lambda batches: _find_cross_component_edges(batches, similarity),
            _EDGE_SCHEMA,
        ),
        "missed-links",
    )


def _able_to_link(
    around: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune nodes that cannot match any other component with the same core.

    The similarity upper bound assumes that a node has every shingle its component shares with other
    components, and shares them all with the smallest set for that core. Hash collisions only raise
    the bound, so no edge is lost.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict[str, object]:
        shingle_sets = list(hash_shingles(batch["text"], similarity.shingle_words))
        component_ids = np.repeat(
            batch["component"].to_numpy(), [len(hashes) for hashes in shingle_sets]
        )
        return {
            "component": component_ids,
            "shingle": np.concatenate(shingle_sets).view(np.int64),
        }

    texts = (
        around.select("node", "component")
        .distinct()
        .join(candidates, "node")
        .select("component", "text")
    )
    component_shingles = map_texts(
        texts, explode_shingles, "component long, shingle long"
    ).distinct()
    shingle_counts = component_shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("component").alias("component")
    )
    count_deltas = component_shingles.selectExpr("component", "1 AS n").unionAll(
        shingle_counts.filter("n = 1").selectExpr("component", "-1")
    )
    shared_counts = count_deltas.groupBy("component").agg(F.sum("n").alias("n_shared"))
    min_sizes = around.groupBy("core").agg(F.min("n_shingles").alias("smallest"))
    with_bounds = salted_join(
        salted_join(around, shared_counts, ["component"], ["node"]),
        min_sizes,
        ["core"],
        ["node"],
    )
    can_match = similarity.overlap_suffices(
        F.least("n_shared", "n_shingles"), F.col("n_shingles"), F.col("smallest")
    )
    return with_bounds.filter(can_match).select(around.columns)


def _find_cross_component_edges(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield edges between components, prefiltering by sketch and verifying on the full shingle sets.

    Components already merged within a tile are not compared again, so a tile emits fewer edges than it has rows.
    """
    for table in rebatch_by_key(batches, "tile", _TILE_ROWS_PER_BATCH):
        tile_ids, component_ids = (
            table["tile"].to_numpy(),
            table["component"].to_numpy().copy(),
        )
        is_centre = table["is_centre"].to_numpy(zero_copy_only=False)
        sketches = (
            table["bands"]
            .flatten()
            .to_numpy()
            .view(np.uint8)
            .reshape(len(tile_ids), -1)
        )
        shingle_ids, offsets = factorize_shingles(
            table["text"], similarity.shingle_words
        )
        sizes = np.diff(offsets)
        in_centre = np.zeros(shingle_ids.max() + 1, bool)
        edges = []
        for centre in np.flatnonzero(is_centre):
            tile_rows = slice(
                np.searchsorted(tile_ids, tile_ids[centre], "left"),
                np.searchsorted(tile_ids, tile_ids[centre], "right"),
            )
            is_eligible = (
                ~is_centre[tile_rows]
                & (component_ids[tile_rows] != component_ids[centre])
                & similarity.sizes_allow(sizes[tile_rows], sizes[centre])
            )
            eligible_rows = tile_rows.start + np.flatnonzero(is_eligible)
            candidates = eligible_rows[
                np.count_nonzero(sketches[eligible_rows] == sketches[centre], axis=1)
                >= similarity.fewest_equal_bins()
            ]
            if not len(candidates):
                continue
            in_centre[
                centre_shingles := shingle_ids[offsets[centre] : offsets[centre + 1]]
            ] = True
            overlap = np.add.reduceat(
                in_centre[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ],
                sizes_to_offsets(sizes[candidates])[:-1],
                dtype=np.int64,
            )
            in_centre[centre_shingles] = False
            matched_components = np.unique(
                component_ids[
                    candidates[
                        100 * overlap
                        >= similarity.percent
                        * (sizes[candidates] + sizes[centre] - overlap)
                    ]
                ]
            )
            edges += [(other, component_ids[centre]) for other in matched_components]
            component_ids[tile_rows][
                np.isin(component_ids[tile_rows], matched_components)
            ] = component_ids[centre]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "centre"]
        )
