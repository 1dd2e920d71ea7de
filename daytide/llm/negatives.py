"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

Anchors are hash-partitioned into blocks and candidates into lanes, both of bounded size. A task holds one block
in memory, streams one lane in tiles, and keeps only small top-k heaps. The per-lane heaps are then merged into
the global top k. The first pass finds each anchor's positives, and the second finds the top negatives within
each positive's score window. The cross join of anchors and candidates is never shuffled or materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytide.llm.frames import stored, stores_result
from daytide.llm.strassen import inner_products
from daytide.session import task_slots

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_MAX_TASKS = 1 << 18
_SEARCH_RESULT_SCHEMA = "anchor long, heap long, found_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Mine ``n_positives`` per anchor, and ``n_negatives`` per positive within a percentage range of its score."""

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            self.n_positives < 1
            or self.n_negatives < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                f"{self} needs a positive, a negative, and a window from 0 to 100 percent."
            )


@dataclass(frozen=True)
class TilingConfig:
    """A task holds about ``block_anchors`` and reads up to about ``lane_rows``. These sizes do not affect results."""

    block_anchors: int = 16_384
    tile_anchors: int = 128
    tile_candidates: int = 1_024
    lane_rows: int = 262_144

    def grid(self, n_anchors: int, n_rows: int, slots: int) -> tuple[int, int]:
        """Return the number of blocks and the number of lanes.

        Each lane produces its own heaps, so use only as many as needed to keep the cluster busy, or to keep
        tasks short enough to retry after an executor is lost.
        """
        n_blocks = max(1, -(-n_anchors // self.block_anchors))
        return n_blocks, max(
            1,
            min(slots // n_blocks, n_rows // self.tile_candidates),
            -(-n_rows // self.lane_rows),
        )


class TopKHeaps:
    """A batch of heaps that each keep their top ``size`` entries by score, breaking ties by lowest id.

    Each heap is a sorted row, so its worst entry, the threshold for new entries, is at a fixed index.
    Pushing the entries of other heaps merges them, and the result does not depend on the merge order.
    """

    def __init__(self, n_heaps: int, size: int) -> None:
        self._scores = np.full((n_heaps, size), _LOWEST)
        self._ids = np.full((n_heaps, size), _HIGHEST)
        self._used = np.zeros((n_heaps, size), bool)
        self._size = size

    def offer(
        self, heaps: np.ndarray, scores: np.ndarray, ids: np.ndarray, mask: np.ndarray
    ) -> None:
        """Update each heap from its row of ``scores`` where ``mask`` is true. The column ``ids`` must be ascending."""
        selected = mask & (scores >= self._scores[heaps, -1:])
        # Prune rows with many entries above the threshold to their top entries first, even if many scores tie.
        dense_rows = np.flatnonzero(np.count_nonzero(selected, axis=1) > 4 * self._size)
        if len(dense_rows):
            masked_scores = np.where(selected[dense_rows], scores[dense_rows], _LOWEST)
            threshold = np.partition(masked_scores, -self._size, axis=1)[
                :, -self._size, None
            ]
            tied = selected[dense_rows] & (masked_scores == threshold)
            selected[dense_rows] = (masked_scores > threshold) | (
                tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= self._size)
            )
        rows, columns = np.divmod(np.flatnonzero(selected), len(ids))
        self.push(heaps[rows], ids[columns], scores[rows, columns])

    def push(self, heaps: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        heaps, ids, scores = map(
            np.concatenate, zip((heaps, ids, scores), self.entries(np.unique(heaps)))
        )
        order = np.lexsort((ids, ~scores, heaps))
        ranks = np.arange(len(order)) - np.searchsorted(heaps[order], heaps[order])
        top_k = order[ranks < self._size]
        ranks = ranks[ranks < self._size]
        index = heaps[top_k], ranks
        self._ids[index], self._scores[index], self._used[index] = (
            ids[top_k],
            scores[top_k],
            True,
        )

    def entries(
        self, heaps: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap, id and score of each entry in ``heaps`` (default: all), best first within a heap."""
        heaps = np.arange(len(self._used)) if heaps is None else heaps
        rows, ranks = np.nonzero(self._used[heaps])
        return (
            heaps[rows],
            self._ids[heaps[rows], ranks],
            self._scores[heaps[rows], ranks],
        )


class _Search:
    """Top-k search for one block of anchors, with ``heaps_per_anchor`` heaps each. Subclasses filter the scores."""

    def __init__(
        self, anchors: pa.RecordBatch, heaps_per_anchor: int, size: int
    ) -> None:
        self._numbers = anchors["anchor"].to_numpy()
        self._ids = anchors["id"].to_numpy()
        self._vectors = _to_padded_matrix(anchors["vector"])
        self._known_labels = pc.unique(anchors["label"])
        self._labels = self._label_codes(anchors)
        self._per_anchor = heaps_per_anchor
        self._heaps = TopKHeaps(len(anchors) * heaps_per_anchor, size)

    def _label_codes(self, rows: pa.RecordBatch) -> np.ndarray:
        return pc.index_in(rows["label"], self._known_labels).fill_null(-1).to_numpy()

    def scan(self, candidates: pa.RecordBatch, tiling: TilingConfig) -> None:
        for start in range(0, len(candidates), tiling.tile_candidates):
            tile = candidates[start : start + tiling.tile_candidates].sort_by("id")
            vectors = _to_padded_matrix(tile["vector"])
            ids = tile["id"].to_numpy()
            labels = self._label_codes(tile)
            eligible_anchors = self._concerned(labels)
            for anchor_start in range(0, len(eligible_anchors), tiling.tile_anchors):
                rows = eligible_anchors[
                    anchor_start : anchor_start + tiling.tile_anchors
                ]
                self._offer(
                    rows,
                    inner_products(self._vectors[rows], vectors),
                    ids,
                    self._labels[rows, None] == labels,
                )

    def _concerned(self, labels: np.ndarray) -> np.ndarray:
        """Return the indices of the anchors that could find a match in a tile with these labels."""
        raise NotImplementedError

    def _offer(
        self,
        rows: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        same_label: np.ndarray,
    ) -> None:
        raise NotImplementedError

    def found(self) -> pa.RecordBatch:
        heaps, ids, scores = self._heaps.entries()
        rows, heap_offsets = np.divmod(heaps, self._per_anchor)
        return pa.record_batch(
            {
                "anchor": self._numbers[rows],
                "heap": heap_offsets,
                "found_id": ids,
                "score": scores,
            }
        )


class _PositiveSearch(_Search):
    def __init__(self, anchors: pa.RecordBatch, mining: MiningConfig) -> None:
        super().__init__(anchors, 1, mining.n_positives)

    def _concerned(self, labels: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.isin(self._labels, labels))

    def _offer(
        self,
        rows: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        same_label: np.ndarray,
    ) -> None:
        self._heaps.offer(
            rows, scores, ids, same_label & (self._ids[rows, None] != ids)
        )


class _WindowSearch(_Search):
    def __init__(self, anchors: pa.RecordBatch, mining: MiningConfig) -> None:
        super().__init__(anchors, mining.n_positives, mining.n_negatives)
        # Apply the percentages to the quotient and remainder separately to avoid integer overflow.
        quotient, remainder = np.divmod(
            _to_padded_matrix(anchors["positive_scores"]), 100
        )
        self._low = (
            quotient * mining.min_percent - remainder * mining.min_percent // -100
        )
        self._high = (
            quotient * mining.max_percent + remainder * mining.max_percent // 100
        )
        self._high[~_non_padding_mask(anchors["positive_scores"])] = -1

    def _concerned(self, labels: np.ndarray) -> np.ndarray:
        has_other_labels = (self._labels != labels.min()) | (
            self._labels != labels.max()
        )
        return np.flatnonzero(has_other_labels & (self._low <= self._high).any(axis=1))

    def _offer(
        self,
        rows: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        same_label: np.ndarray,
    ) -> None:
        for window in range(self._low.shape[1]):
            in_window = (scores >= self._low[rows, window, None]) & (
                scores <= self._high[rows, window, None]
            )
            self._heaps.offer(
                rows * self._per_anchor + window, scores, ids, in_window & ~same_label
            )


def _non_padding_mask(lists: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    return np.arange(lengths.max()) < lengths[:, None]


def _to_padded_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padding the shorter ones."""
    mask = _non_padding_mask(lists)
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = lists.flatten().to_numpy()
    return matrix


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Return null unless all components are finite."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda component: F.abs(component) < float("inf"))
    return F.when(
        is_finite, F.transform(doubles, lambda component: F.floor(component * scale))
    )


@stores_result
def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Mine triplets from a table of ``vec_id, label, embedding`` for the rows where ``is_anchor`` is true.

    Scores are inner products of quantized vectors (see :func:`quantize`), exact as long as they fit in 64 bits.
    Rows are ranked by descending score, then ascending id. An anchor's positives are the top rows with the same
    label and a different id. A positive's negatives are the top rows with other labels within its score window.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score, positive_rank``.

    Rows with a null id, label or vector, or a null or non-finite component, are ignored. Shorter or empty
    vectors are treated as zero-padded. Duplicate rows count separately, both as anchors and as candidates.
    The result is empty if there are no anchors, positives or rows. No other column is read or returned.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("string").alias("label"),
        quantize(F.col("embedding"), mining.scale).alias("vector"),
        F.when(is_anchor, F.monotonically_increasing_id()).alias("anchor"),
    )
    # Materialize the generated anchor ids before using them so that a task retry cannot change them.
    vectors = stored(vectors.dropna(subset=["id", "label", "vector"]), "vectors")
    n_rows, n_anchors = vectors.agg(F.count("*"), F.count("anchor")).first()
    n_blocks, n_lanes = tiling.grid(n_anchors, n_rows, task_slots(vectors.sparkSession))

    def find_top_k(
        anchors: DataFrame, search_cls: type[_Search], size: int
    ) -> DataFrame:
        grid = _partition_into_cells(anchors, vectors.drop("anchor"), n_blocks, n_lanes)
        matches = grid.mapInArrow(
            lambda batches: _search_cells(
                batches, lambda block: search_cls(block, mining), tiling
            ),
            _SEARCH_RESULT_SCHEMA,
        )
        rank_window = Window.partitionBy("anchor", "heap").orderBy(
            F.desc("score"), "found_id"
        )
        return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= size
        )

    anchors = vectors.filter(F.col("anchor").isNotNull())
    sorted_positives = F.sort_array(
        F.collect_list(F.struct("rank", "found_id", "score"))
    ).alias("positives")
    positives = (
        find_top_k(anchors, _PositiveSearch, mining.n_positives)
        .groupBy("anchor")
        .agg(sorted_positives)
    )
    anchors = stored(anchors.join(positives.hint("merge"), "anchor"), "anchors")
    scored_anchors = anchors.withColumn(
        "positive_scores", F.col("positives.score")
    ).drop("positives")
    negatives = find_top_k(scored_anchors, _WindowSearch, mining.n_negatives)
    positive = F.get("positives", F.col("heap").cast("int"))
    return negatives.join(
        anchors.select("anchor", "id", "positives").hint("merge"), "anchor"
    ).select(
        F.col("id").alias("anchor_id"),
        positive["found_id"].alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
        positive["rank"].alias("positive_rank"),
    )


def _partition_into_cells(
    anchors: DataFrame, candidates: DataFrame, n_blocks: int, n_lanes: int
) -> DataFrame:
    """Build one ``cell`` per (block, lane) pair, with the block's anchors sorted before the lane's candidates.

    Each cell gets its own task, up to ``_MAX_TASKS``. Beyond that, a task processes several cells sequentially.
    """

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def hash_to_bucket(n_buckets: int, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")

    anchors = anchors.withColumn(
        "block", hash_to_bucket(n_blocks, "anchor")
    ).withColumn("lane", explode_buckets(n_lanes))
    candidates = candidates.withColumn(
        "lane", hash_to_bucket(n_lanes, "id")
    ).withColumn("block", explode_buckets(n_blocks))
    cells = anchors.unionByName(candidates, allowMissingColumns=True)
    cells = cells.withColumn(
        "cell", F.col("block").cast("long") * n_lanes + F.col("lane")
    ).drop("block", "lane")
    n_tasks = min(n_blocks * n_lanes, _MAX_TASKS)
    cells = cells.repartitionById(n_tasks, (F.col("cell") % n_tasks).cast("int"))
    # Sort by label so that the positive search scores most tiles against only a few anchors.
    return cells.sortWithinPartitions("cell", F.isnull("anchor"), "label")


def _search_cells(
    batches: Iterable[pa.RecordBatch],
    search_factory: Callable[[pa.RecordBatch], _Search],
    tiling: TilingConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield each cell's heap entries, buffering its anchors and streaming its candidates."""
    for _, runs in groupby(_runs(batches), itemgetter(0)):
        anchors, search = [], None
        for _, is_anchor, batch in runs:
            if is_anchor:
                anchors.append(batch)
            elif anchors:
                search = search or search_factory(pa.concat_batches(anchors))
                search.scan(batch, tiling)
        if search:
            yield search.found()


def _runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    for batch in filter(len, batches):
        cells = batch["cell"].to_numpy()
        is_anchor = batch["anchor"].is_valid().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(cells) | np.diff(is_anchor)) + 1, len(batch)]
        ):
            yield cells[start], is_anchor[start], batch[start:stop]
