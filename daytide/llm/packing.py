"""Bin-pack tokenized documents into training sequences with little padding and no unnecessary splits.

Pieces are hash-partitioned into pools of bounded size. Each pool is packed by an island-model
grouping genetic algorithm, with each island running as a separate Spark group. After each epoch, a
shuffle migrates every island's best packing to the next island in its pool.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytide.llm.frames import unique_column_name, stored, text_bytes
from daytide.llm.grouping_search import Island
from daytide.llm.tokenizing import BroadcastTokenizer
from daytide.llm.words import (
    unflatten_bytes,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
)

_SLICE_BYTES = 2 << 20
_ISLAND_SCHEMA = "pool long, island int, lengths binary, packings binary"
_PLACEMENT_SCHEMA = "row long, sequence_id long, offset long"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. Each pool leaves up to one partial sequence, and its lengths must fit in one task."""

    pool_pieces: int = 16_000
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 80
    seed: int = 0


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split only documents longer than ``capacity``.

    Returns ``doc_id, piece, start, length``, the piece's token ``ids`` as little-endian 32-bit integers,
    and their checksum ``ids_crc32``. A null or empty text yields one piece containing only ``eos_id``.
    Null document ids are kept, duplicate rows yield duplicate pieces, and no other column is read or returned.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def split_batch(batch: pa.RecordBatch) -> dict[str, object]:
        ids, offsets = tokenizer.load().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), counts)
        piece_idx = concat_ranges(np.zeros_like(counts), counts)
        lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
        pieces = unflatten_bytes(ids.view(np.uint8), 4 * sizes_to_offsets(lengths))
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids_crc32": [zlib.crc32(piece) for piece in pieces.to_pylist()],
            "ids": pieces,
        }

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return map_texts(
        texts,
        split_batch,
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary",
        _SLICE_BYTES,
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add each row's ``sequence_id`` and its ``offset`` in that sequence, with pieces contiguous from 0.

    Every row is placed exactly once, including duplicates; input columns with those two names are
    overwritten. Each ``length`` must be between 1 and ``capacity``. No pool uses more sequences than
    best-fit decreasing would. Placement of equal-length pieces depends on input order.
    """
    row_id_col = unique_column_name(pieces, "_row")
    # Materialize the row ids before using them so that a task retry cannot change them.
    pieces = stored(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id()), "pieces"
    )
    items = pieces.select(F.col(row_id_col).alias("row"), F.col("length").cast("long"))
    is_valid = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    n_short, n_invalid = items.agg(
        F.count_if(F.col("length") < capacity), F.count_if(~is_valid)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    n_pools = max(1, -(-n_short // config.pool_pieces))
    pooled = items.filter(F.col("length") < capacity).withColumn(
        "pool", F.pmod(F.xxhash64("row"), F.lit(n_pools))
    )
    cogrouped = pooled.groupBy("pool").cogroup(
        _evolve(pooled, capacity, config).groupBy("pool")
    )
    short_placements = cogrouped.applyInArrow(
        lambda pool, islands: _compute_placements(pool, islands, capacity),
        _PLACEMENT_SCHEMA,
    )
    full_placements = items.filter(F.col("length") == capacity).select(
        "row", "row", F.lit(0).cast("long")
    )
    placements = short_placements.unionAll(full_placements).withColumnRenamed(
        "row", row_id_col
    )
    return (
        pieces.drop("sequence_id", "offset")
        .join(placements, row_id_col)
        .drop(row_id_col)
    )


def _evolve(pooled: DataFrame, capacity: int, config: SearchConfig) -> DataFrame:
    """Run the search and return each island's final packings, indexed by its pool's lengths in ascending order."""

    def make_epoch_fn(epoch: int):
        def evolve_island(group: pa.Table) -> pa.Table:
            pool_id = group["pool"][0].as_py()
            island_id = group["island"][0].as_py()
            lengths = np.frombuffer(group["lengths"][0].as_py(), np.int32)
            island = Island(lengths, capacity, [config.seed, pool_id, island_id, epoch])
            population = _deserialize_packings(group, len(lengths)) or island.founders(
                config.population
            )
            population = island.evolve(
                population, config.population, config.generations
            )
            return _serialize_islands(
                pool_id,
                lengths,
                [island_id, (island_id + 1) % config.islands],
                [population, population[:1]],
            )

        return evolve_island

    def init_islands(items: pa.Table) -> pa.Table:
        lengths = np.sort(items["length"].to_numpy()).astype(np.int32)
        return _serialize_islands(
            items["pool"][0].as_py(),
            lengths,
            list(range(config.islands)),
            [[]] * config.islands,
        )

    islands = pooled.groupBy("pool").applyInArrow(init_islands, _ISLAND_SCHEMA)
    for epoch in range(config.epochs):
        # Islands are small but compute-heavy, so Spark must not coalesce their partitions.
        repartitioned = islands.repartition(
            pooled.sparkSession.sparkContext.defaultParallelism * 4, "pool", "island"
        )
        islands = repartitioned.groupBy("pool", "island").applyInArrow(
            make_epoch_fn(epoch), _ISLAND_SCHEMA
        )
    return stored(islands, "islands")


def _serialize_islands(
    pool_id: int,
    lengths: np.ndarray,
    island_ids: list[int],
    populations: list[list[np.ndarray]],
) -> pa.Table:
    return pa.table(
        {
            "pool": [pool_id] * len(island_ids),
            "island": pa.array(island_ids, pa.int32()),
            "lengths": [lengths.tobytes()] * len(island_ids),
            "packings": [
                b"".join(packing.tobytes() for packing in population)
                for population in populations
            ],
        }
    )


def _deserialize_packings(islands: pa.Table, n_items: int) -> list[np.ndarray]:
    """Return the packings in a deterministic order, independent of input row order."""
    return list(
        np.frombuffer(
            b"".join(sorted(islands["packings"].to_pylist())), np.int32
        ).reshape(-1, n_items)
    )


def _compute_placements(items: pa.Table, islands: pa.Table, capacity: int) -> pa.Table:
    """Convert a pool's best packing to placements. A sequence's id is its first row id, which is unique across pools."""
    items = items.sort_by([("length", "ascending"), ("row", "ascending")])
    row_ids = items["row"].to_numpy()
    lengths = items["length"].to_numpy()
    best_packing = min(
        _deserialize_packings(islands, len(row_ids)),
        key=Island(lengths, capacity, [0]).cost,
    )
    order = np.lexsort((row_ids, best_packing))
    first_idx = np.searchsorted(best_packing[order], best_packing[order])
    offsets = sizes_to_offsets(lengths[order])
    return pa.table(
        {
            "row": row_ids[order],
            "sequence_id": row_ids[order][first_idx],
            "offset": offsets[:-1] - offsets[first_idx],
        }
    )
