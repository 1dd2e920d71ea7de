"""Supply a streaming query with exactly the files that an :class:`Admission` selects.

Each batch is published in a :class:`Manifest`, and Spark's built-in file source reads the files in place. The next
batch is published only after the query commits the current one, which enforces rate limits and supports any
downstream stateful query.

For runs with a very large number of files, each batch is published as a single :class:`Pack` instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytide.clock import Clock
from daytide.sources import manifests
from daytide.sources.files import FileSource
from daytide.sources.listing import ListingStats
from daytide.sources.logs import Checkpoint
from daytide.sources.manifests import Manifest, copies_folder, build_manifest_entries
from daytide.sources.options import READ_ODD_NAMES
from daytide.sources.packs import Pack, stream_packs
from daytide.sources.storage import Folder, Scratch
from daytide.streaming.admission import Admission, AdmittedBatch

_DIRECT_LISTING = "own listing"
_MODE = "way"


def should_pack(
    spark: SparkSession, source: FileSource, checkpoint: str, window_at: datetime
) -> bool:
    """Return whether a batch from the window at ``window_at`` could have enough files to need packing."""
    if (
        source.options.needs_own_lookup
        or (source.options.max_files or math.inf) <= manifests.MANY_FILES
    ):
        return False
    with Scratch(spark, checkpoint) as scratch:
        can_pack = manifests.supports_manifests(spark, scratch.uri)
        return (
            can_pack
            and source.listing(spark, window_at, scratch.keep).count()
            > manifests.MANY_FILES
        )


class Relay:
    """Relays batches for the source at index ``place`` in a stream. All state is stored under the checkpoint.

    If the stream previously listed files directly, the relay takes over. Files recorded by Spark's sources are treated
    as seen, and those sources stay in the query so that its state and any unfinished batch can be recovered.

    Batches are packed if ``is_large_window`` is set. A run that resumes an unfinished batch keeps that batch's mode.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: FileSource,
        checkpoint: str,
        place: int,
        clock: Clock,
        is_large_window: bool = False,
    ) -> None:
        self._spark = spark
        self._source = source
        self._recorded = Checkpoint(spark, checkpoint, source)
        self._home = self.home(spark, checkpoint, place)
        self._root = Folder(spark, source.root).uri
        if self._home.exists("tickets"):
            raise ValueError(
                f"{checkpoint} holds staged rows, which this version cannot go on from."
            )
        self.admission = Admission(
            spark, source, self._home.uri, clock, on_listing=self._note
        )
        self.listing_ms = 0
        self._manifests: list[Manifest] = []
        self._copies: Scratch | None = None
        self._pack: Pack | None = None
        if self.admission.is_new and (position := self._recorded.recorded_position()):
            seen_files = self._recorded.files([], position).filter(
                source.scheme.covers(F.col("path"))
            )
            self.admission.adopt(_DIRECT_LISTING, seen_files)
        self.admission.begin()
        self._packed_before = (self._home.latest(_MODE) or {"packs": False})["packs"]
        next_batch_size = min(
            self.admission.n_planned, source.options.max_files or math.inf
        )
        self._packs = is_large_window or next_batch_size > manifests.MANY_FILES
        if self._packs != self._packed_before and self._has_unfinished_batch():
            self._packs = self._packed_before

    def _has_unfinished_batch(self) -> bool:
        offsets = zip_longest(
            self._recorded.committed_position(),
            self._recorded.recorded_position(),
            fillvalue=-1,
        )
        return self.admission.has_open_batch or any(
            committed < recorded for committed, recorded in offsets
        )

    @staticmethod
    def home(spark: SparkSession, checkpoint: str, place: int) -> Folder:
        return Folder(spark, f"{checkpoint}/relays/{place}")

    def _note(self, listing: ListingStats) -> None:
        self.listing_ms = listing.listing_ms

    def open(self) -> DataFrame:
        """Return the source's streaming DataFrame for one query run. The caller must call :meth:`close` afterwards."""
        had_two_sources = self.admission.has_adopted(
            _DIRECT_LISTING
        ) and self._source.options.flag(READ_ODD_NAMES, True)
        self._manifests = [
            Manifest(self._spark, self._home.uri) for _ in range(1 + had_two_sources)
        ]
        manifest_uris = [manifest.uri for manifest in self._manifests]
        if not self._packs:
            return self._source.stream_manifests(self._spark, manifest_uris)
        # A query replays its unfinished batch on startup. A second query on the same checkpoint will fail to start.
        if (
            batch := self.admission.open_batch()
        ) and not self._recorded.has_active_query():
            self.entries(batch)
        return stream_packs(self._spark, self._source, manifest_uris)

    def batches(self, window_at: datetime, single: bool) -> Iterator[AdmittedBatch]:
        """Persist the packing mode, then delegate to :meth:`Admission.batches`. The query must have started."""
        if self._packs != self._packed_before:
            self._home.publish(_MODE, {"packs": self._packs})
            self._packed_before = self._packs
        return self.admission.batches(window_at, single)

    def entries(self, batch: AdmittedBatch) -> list[str]:
        if self._packs:
            return [self._packed(batch).entry]
        # Copies made for this batch by an earlier run are reused but not deleted.
        owns_copies = not self._home.exists(folder_name := copies_folder(batch.id))
        self._copies = (
            Scratch(self._spark, self._home.uri, folder_name) if owns_copies else None
        )
        return build_manifest_entries(batch.files, self._root, batch.id, self._home)

    def _packed(self, batch: AdmittedBatch) -> Pack:
        if not (self._pack and self._pack.batch_id == batch.id):
            self._pack = Pack(self._spark, self._home, batch.id)
            with ExitStack() as rollback:
                rollback.callback(self._drop_pack)
                self._pack.fill(self._source, batch.files)
                rollback.pop_all()
        return self._pack

    def _drop_pack(self) -> None:
        if self._pack:
            self._pack.remove_rows()
        self._pack = None

    def show(self, entries: list[str]) -> None:
        self._manifests[0].show(entries)

    def finish(self, batch: AdmittedBatch) -> None:
        """Finalize a committed batch and clear its manifest entries, so they are not rescanned on every trigger."""
        self.show([])
        self.admission.finish(batch)
        if self._copies:
            self._copies.remove()
        self._drop_pack()

    def close(self) -> None:
        self._drop_pack()
        while self._manifests:
            self._manifests.pop().remove()
