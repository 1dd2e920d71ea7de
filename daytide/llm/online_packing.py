"""Pack documents into training sequences in one pass, with bounded memory and no shuffle of the corpus.

Each task tokenizes its partition and runs best-fit bin packing over a fixed number of open windows: a piece
goes into the window it fits most tightly. If it fits in none, the fullest window is evicted and emitted.
Only the windows still open when a task ends are shuffled. These leftovers are repacked in a tree merge
with bounded fan-in, level by level, until a single task remains.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daytide.llm.frames import stored, text_bytes
from daytide.llm.tokenizing import BroadcastTokenizer
from daytide.llm.words import iter_slices

_ID_BYTES = 4
_SLICE_BYTES = 2 << 20
_SEQUENCE_BITS = 32
_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "packer",
)
_PLACEMENT_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)
_get_remaining_capacity = attrgetter("room")


@dataclass(frozen=True)
class WindowConfig:
    """Packing limits: ``capacity`` tokens per window, ``n_open`` windows per task and ``fan_in`` tasks per merge.

    A window is emitted with at most ``max_padding`` padding tokens. If it would need more, the piece that does
    not fit is split to fill it. With ``max_padding=capacity``, only texts longer than a window are split.
    """

    capacity: int = 1024
    n_open: int = 128
    max_padding: int = 4
    fan_in: int = 8

    def __post_init__(self) -> None:
        if (
            self.capacity < 1
            or self.n_open < 1
            or self.max_padding < 0
            or self.fan_in < 2
        ):
            raise ValueError(
                f"{self} needs an open window with room, no negative padding and a fan-in above 1."
            )


class Piece(NamedTuple):
    """A contiguous span of one document's token ids, encoded as little-endian 32-bit integers."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, offset: int, length: int | None = None) -> Piece:
        stop = None if length is None else (offset + length) * _ID_BYTES
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + offset,
            self.ids[offset * _ID_BYTES : stop],
        )


@dataclass
class _Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class Packer:
    """Best-fit packer for one task, with open windows sorted fullest first. ``packer_id`` makes sequence ids unique."""

    def __init__(
        self, config: WindowConfig, packer_id: int, with_ids: bool = True
    ) -> None:
        self._windows = config
        self._number = packer_id
        self._with_ids = with_ids
        self._open: list[_Window] = []
        self._rows: list[tuple] = []
        self._next_id = packer_id << _SEQUENCE_BITS

    def add(self, piece: Piece) -> None:
        capacity = self._windows.capacity
        aligned_length = piece.length // capacity * capacity
        for offset in range(0, aligned_length, capacity):
            self._emit([piece.part(offset, capacity)])
        if aligned_length < piece.length:
            self._place(piece.part(aligned_length))

    def _place(self, piece: Piece) -> None:
        best_fit_index = bisect_left(
            self._open, piece.length, key=_get_remaining_capacity
        )
        if best_fit_index < len(self._open):
            window = self._open.pop(best_fit_index)
        else:
            window = _Window(self._windows.capacity)
            if len(self._open) == self._windows.n_open:
                piece = self._emit_fullest(piece)
        window.pieces.append(piece)
        window.room -= piece.length
        if window.room:
            insort(self._open, window, key=_get_remaining_capacity)
        else:
            self._emit(window.pieces)

    def _emit_fullest(self, piece: Piece) -> Piece:
        """Emit the fullest window, filling it from ``piece`` if needed, and return the rest of the piece."""
        fullest = self._open.pop(0)
        if fullest.room > self._windows.max_padding:
            fullest.pieces.append(piece.part(0, fullest.room))
            piece = piece.part(fullest.room)
        self._emit(fullest.pieces)
        return piece

    def finish(self) -> None:
        """Flush all windows, filling the fullest from the emptiest so that only the last can be underfilled."""
        while self._open:
            fullest = self._open.pop(0)
            while self._open and fullest.room > self._windows.max_padding:
                emptiest = self._open[-1]
                piece = emptiest.pieces.pop()
                n_moved = min(piece.length, fullest.room)
                fullest.pieces.append(piece.part(0, n_moved))
                fullest.room, emptiest.room = (
                    fullest.room - n_moved,
                    emptiest.room + n_moved,
                )
                if n_moved < piece.length:
                    emptiest.pieces.append(piece.part(n_moved))
                elif not emptiest.pieces:
                    self._open.pop()
            self._emit(fullest.pieces)

    def hand_on(self) -> None:
        """Drain the open windows into rows with a null sequence id, to be repacked at the next merge level."""
        while self._open:
            self._rows += (
                self._row(piece, None, None) for piece in self._open.pop().pieces
            )

    def _emit(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self._rows.append(self._row(piece, self._next_id, offset))
            offset += piece.length
        self._next_id += 1

    def _row(self, piece: Piece, sequence_id: int | None, offset: int | None) -> tuple:
        ids = piece.ids if self._with_ids or sequence_id is None else None
        metadata = (
            piece.doc_id,
            piece.start,
            piece.length,
            zlib.crc32(piece.ids),
            piece.doc_tokens,
        )
        return *metadata, sequence_id, offset, self._number, ids

    def take(self) -> pa.RecordBatch:
        """Return the buffered rows and clear the buffer."""
        rows, self._rows = self._rows, []
        return pa.record_batch(
            [list(column) for column in zip(*rows)] or [[]] * len(_PLACEMENT_SCHEMA),
            schema=_PLACEMENT_SCHEMA,
        )


def pack_online(
    docs: DataFrame,
    tokenizer_path: str,
    config: WindowConfig = WindowConfig(),
    eos_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` in the document, the checksum
    ``ids_crc32``, the document's ``doc_tokens``, its ``sequence_id`` and ``offset`` (contiguous from 0) and,
    if ``with_ids`` is set, the ``ids`` as little-endian 32-bit integers. All sequences but one need at most
    ``max_padding`` padding tokens. Best-fit ties go to the least recently updated window.

    A null or empty text yields one piece containing only ``eos_id``, and a very long text fills whole windows.
    Null document ids are kept, duplicate rows yield duplicate pieces, and no other column is read or returned.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    schema = from_arrow_schema(_PLACEMENT_SCHEMA)
    eos_bytes = np.array([eos_id], "<u4").tobytes()

    def pack_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(config, TaskContext.get().partitionId(), with_ids)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
        ):
            ids, offsets = tokenizer.load().encode(chunk["text"])
            for doc_id, start, stop in zip(
                chunk["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            ):
                packer.add(
                    Piece(
                        doc_id,
                        stop - start + 1,
                        0,
                        ids[start:stop].tobytes() + eos_bytes,
                    )
                )
            yield packer.take()
        packer.hand_on()
        yield packer.take()

    def merge_leftovers(leftovers: DataFrame, first_id: int, last_id: int) -> DataFrame:
        """Repack the leftovers of packers ``first_id`` to ``last_id`` in new packers numbered from ``last_id + 1``."""
        n_packers = (last_id - first_id) // config.fan_in + 1

        def pack_leftovers(table: pa.Table) -> pa.Table:
            packer = Packer(config, table["packer"][0].as_py(), with_ids)
            table = table.sort_by(
                [
                    ("length", "descending"),
                    *((name, "ascending") for name in Piece._fields),
                ]
            )
            for fields in zip(*(table[name].to_pylist() for name in Piece._fields)):
                packer.add(Piece(*fields))
            (packer.finish if n_packers == 1 else packer.hand_on)()
            return pa.table(packer.take())

        next_packer_id = (
            F.floor((F.col("packer") - first_id) / config.fan_in) + last_id + 1
        )
        # Repartition explicitly: leftovers are small, so Spark would otherwise coalesce all packers into one task.
        repartitioned = leftovers.withColumn("packer", next_packer_id).repartition(
            n_packers, "packer"
        )
        return repartitioned.groupBy("packer").applyInArrow(pack_leftovers, schema)

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    is_leftover = F.col("sequence_id").isNull()
    # Materialize each level so that a retried task cannot emit a piece already passed to another task.
    levels = [stored(texts.mapInArrow(pack_texts, schema), "packed")]
    range_aggs = F.min(F.when(is_leftover, F.col("packer"))).alias("first"), F.max(
        "packer"
    ).alias("last")
    while (packer_range := levels[-1].agg(*range_aggs).first())["first"] is not None:
        levels.append(
            stored(
                merge_leftovers(levels[-1].where(is_leftover), *packer_range), "packed"
            )
        )
    return (
        reduce(DataFrame.unionAll, levels)
        .where(~is_leftover)
        .drop("packer", *([] if with_ids else ["ids"]))
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``.

    ``offsets`` holds the start of each piece, for building an attention mask. The ``ids`` are padded to
    ``capacity`` unless the token count is a power of two, which a trainer can batch without padding.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.call_function(
        "rpad",
        ids,
        F.lit(capacity * _ID_BYTES),
        F.lit(np.array([pad_id], "<u4").tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )
