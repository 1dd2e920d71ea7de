"""Build a Merkle manifest of a dataset: a single root hash plus an inclusion proof for each row.

Each group of rows forms a Merkle tree, and the group subroots are the leaves of a top-level tree. A parent is the
SHA-256 of its children's hex digests. On a level with an odd node count, the last node is hashed alone.

Leaves are split into aligned blocks, and tasks append each block to a :class:`MerkleFrontier`. Block roots are
combined the same way, tier by tier, and each tier's proofs then extend those of the tier below. A task processes
only one block at a time regardless of group size, and no rows are collected to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytide.llm.frames import (
    shuffle_partitions,
    unique_column_name,
    stored,
    stores_result,
)
from daytide.session import as_schema, quoted

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEFT, RIGHT, ALONE = "L", "R", "-"
"""Position of a node's sibling at one level of its inclusion proof."""

_DIGEST_BYTES = 32
_NODE_SCHEMA = "tree binary, index long, size long, node string"
_PROOF_SCHEMA = "subroot string, root string, sides string, siblings binary"


@dataclass(frozen=True)
class MerkleLayout:
    """The ``fields`` hashed into each leaf, and the columns used to group and order leaves.

    A block has ``2 ** block_height`` leaves. This bounds task memory and does not affect results.
    """

    fields: Sequence[str] = DOCUMENT_FIELDS
    group_by: str = "lang"
    order_by: str = "doc_id"
    block_height: int = 12

    def __post_init__(self) -> None:
        if self.block_height < 1:
            raise ValueError("A block needs a height of at least 1.")


class MerkleFrontier:
    """The unmerged subtrees of an append-only Merkle tree, with partial inclusion proofs for their leaves.

    When two sibling subtrees merge, the proofs under each are extended with the other's root. A tree that
    is a block of a larger one is finalized at the block's full ``height``, even if it has fewer leaves.
    """

    def __init__(self, height: int) -> None:
        self._height, self._n_leaves = height, 0
        self._open: list[tuple[int, int, str]] = []
        self._sides = np.full((1 << height, height), ord(ALONE), np.uint8)
        self._siblings = np.zeros((1 << height, height), f"V{_DIGEST_BYTES}")

    def append(self, leaf: str) -> None:
        self._n_leaves += 1
        self._push(0, self._n_leaves - 1, leaf)

    def _push(self, level: int, start: int, node: str) -> None:
        while self._open and self._open[-1][0] == level:
            _, left_start, left = self._open.pop()
            self._extend(slice(left_start, start), level, RIGHT, node)
            self._extend(slice(start, self._n_leaves), level, LEFT, left)
            level = level + 1
            start = left_start
            node = _digest(left + node)
        self._open.append((level, start, node))

    def _extend(self, leaves: slice, level: int, side: str, sibling: str) -> None:
        self._sides[leaves, level], self._siblings[leaves, level] = ord(
            side
        ), bytes.fromhex(sibling)

    def close(self) -> str:
        """Finalize the tree, hashing unpaired nodes alone up to the full height, and return the root."""
        while self._open[-1][0] < self._height:
            level, start, node = self._open.pop()
            self._push(level + 1, start, _digest(node))
        return self._open[-1][2]

    def witnesses(
        self, sides_above: str = "", siblings_above: bytes = b""
    ) -> tuple[list[str], list[bytes]]:
        """Return the sides and siblings of each leaf's proof, extended with the proof of this tree's root."""
        sides = [
            path.tobytes().decode() + sides_above
            for path in self._sides[: self._n_leaves]
        ]
        return sides, [
            path.tobytes() + siblings_above for path in self._siblings[: self._n_leaves]
        ]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = (F.col(quoted(name)).cast("string") for name in fields)
    encoded_fields = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*encoded_fields), 256)


def _reduce_proof(
    initial: Column, merge: Callable[[Column, Column, Column], Column], proof: Column
) -> Column:
    """Reduce a proof from leaf to root with ``merge(acc, side, sibling)``. A missing sibling is an empty string."""

    def merge_level(acc: Column, level: Column) -> Column:
        side = F.substr(proof["sides"], level + 1, F.lit(1))
        sibling = F.lower(
            F.hex(
                F.substr(
                    proof["siblings"], level * _DIGEST_BYTES + 1, F.lit(_DIGEST_BYTES)
                )
            )
        )
        return merge(acc, side, F.when(side == ALONE, "").otherwise(sibling))

    height = F.length(proof["sides"])
    return F.aggregate(
        F.slice(F.sequence(F.lit(0), height), 1, height), initial, merge_level
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof, a struct of ``sides`` and ``siblings``."""

    def hash_parent(node: Column, side: Column, sibling: Column) -> Column:
        return F.sha2(
            F.when(side == LEFT, F.concat(sibling, node)).otherwise(
                F.concat(node, sibling)
            ),
            256,
        )

    return _reduce_proof(leaf, hash_parent, proof)


def proof_digest(proof: Column) -> Column:
    """Hash a proof's sibling digests, concatenated from leaf to root."""
    return F.sha2(
        _reduce_proof(F.lit(""), lambda acc, _, sibling: F.concat(acc, sibling), proof),
        256,
    )


@stores_result
def build_manifest(
    rows: DataFrame,
    layout: MerkleLayout = MerkleLayout(),
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build one entry per row, with its ordering and grouping columns and ``leaf, subroot, root, sides, siblings``.

    The last two form the inclusion proof: one letter and 32 bytes per level from leaf to root. The bytes
    are zero where the node is ``ALONE``. ``carry`` specifies extra columns to pass through to the manifest.

    Groups are sorted by their UTF-8 bytes. Null forms its own group and sorts first, as do null ids. Ties on id
    are broken by leaf hash, and each duplicate row gets its own leaf. Texts are hashed in full, and null is
    distinct from the empty string. Empty input yields an empty manifest. Other columns are ignored.
    """
    passthrough_cols = {
        name: F.col(quoted(name)) for name in (layout.order_by, layout.group_by)
    } | dict(carry or {})
    leaves = rows.select(
        F.coalesce(
            F.concat(F.lit("+"), passthrough_cols[layout.group_by].cast("string")),
            F.lit(""),
        )
        .cast("binary")
        .alias("tree"),
        leaf_hash(layout.fields).alias("node"),
        F.struct(
            *(value.alias(name) for name, value in passthrough_cols.items())
        ).alias("own"),
    )

    def build_root_proof(roots: DataFrame) -> DataFrame:
        return roots.select(
            "tree", "index", "node", "node", F.lit(""), F.lit(b"")
        ).toDF(*_proof_column_names())

    def build_subroot_proofs(roots: DataFrame) -> DataFrame:
        subroots = roots.select(
            F.lit(b"").alias("tree"), "node", F.struct("tree", "index").alias("own")
        )
        proofs = _with_proofs(
            *_index_nodes(subroots, F.col("own.tree")),
            layout.block_height,
            build_root_proof,
        )
        return proofs.select(
            "own.*", F.col("node").alias("subroot"), "root", "sides", "siblings"
        )

    proofs = _with_proofs(
        *_index_nodes(leaves, F.col("own")[layout.order_by]),
        layout.block_height,
        build_subroot_proofs,
    )
    return proofs.select(
        "own.*", F.col("node").alias("leaf"), *as_schema(_PROOF_SCHEMA).names
    )


def _proof_column_names() -> list[str]:
    return ["tree", "index", *as_schema(_PROOF_SCHEMA).names]


def _index_nodes(nodes: DataFrame, order_by: Column) -> tuple[DataFrame, int]:
    """Add each node's ``index`` within its tree and the tree's ``size``. Also return the maximum tree size.

    Uses a distributed sort, then derives offsets from a running sum of just one count per partition and tree.
    """
    # Range partitioning samples its input in an extra pass, so materialize first to hash the texts only once.
    nodes = stored(
        nodes.withColumn("arrival", F.monotonically_increasing_id()), "nodes"
    )
    sort_keys = "tree", order_by, "node", "arrival"
    sorted_nodes = nodes.repartitionByRange(
        shuffle_partitions(nodes.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    nodes_with_ids = sorted_nodes.withColumns(
        {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    nodes_with_ids = stored(nodes_with_ids.drop("arrival"), "sorted")

    partition_stats = nodes_with_ids.groupBy("tree", "part").agg(
        F.count("*").alias("n"), F.min("place").alias("first")
    )
    tree_window = Window.partitionBy("tree")
    offset = F.sum("n").over(tree_window.orderBy("part")) - F.col("n") - F.col("first")
    partition_stats = stored(
        partition_stats.select(
            "tree",
            "part",
            offset.alias("shift"),
            F.sum("n").over(tree_window).alias("size"),
        ),
        "runs",
    )
    indexed_nodes = nodes_with_ids.join(partition_stats, ["tree", "part"]).withColumn(
        "index", F.col("place") + F.col("shift")
    )
    return (
        indexed_nodes.select("tree", "index", "size", "node", "own"),
        partition_stats.agg(F.max("size")).first()[0] or 0,
    )


def _with_proofs(
    nodes: DataFrame,
    max_tree_size: int,
    height: int,
    root_proof_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the ``_PROOF_SCHEMA`` columns to indexed nodes. ``root_proof_fn`` supplies them for the tree roots."""

    def build_block_tree(block: pa.Table) -> tuple[pa.Table, MerkleFrontier, str]:
        block = block.sort_by("index")
        frontier = MerkleFrontier(
            min(height, (block["size"][0].as_py() - 1).bit_length())
        )
        for node in block["node"].to_pylist():
            frontier.append(node)
        return block, frontier, frontier.close()

    def compute_block_root(block: pa.Table) -> pa.Table:
        n_blocks = -(-block["size"][0].as_py() >> height)
        key_cols = {"tree": block["tree"][:1], "index": block["block"][:1]}
        return pa.table(
            {**key_cols, "size": [n_blocks], "node": [build_block_tree(block)[2]]}
        )

    def add_block_proofs(block: pa.Table, root_proof_table: pa.Table) -> pa.Table:
        (block, frontier, _), (root_proof,) = (
            build_block_tree(block),
            root_proof_table.to_pylist(),
        )
        sides, siblings = frontier.witnesses(
            root_proof["sides"], root_proof["siblings"]
        )
        root_cols = {
            name: [root_proof[name]] * len(block) for name in ("subroot", "root")
        }
        return pa.table(
            {
                **dict(zip(block.column_names, block.columns)),
                **root_cols,
                "sides": sides,
                "siblings": siblings,
            }
        )

    blocks = nodes.withColumn("block", F.shiftright("index", height))
    # Proofs are much larger than their leaves, so build each block's tree twice to avoid shuffling them.
    roots = stored(
        blocks.drop("own")
        .groupBy("tree", "block")
        .applyInArrow(compute_block_root, _NODE_SCHEMA),
        "roots",
    )
    max_blocks = -(-max_tree_size >> height)
    root_proofs = (
        _with_proofs(roots, max_blocks, height, root_proof_fn)
        if max_blocks > 1
        else root_proof_fn(roots)
    )
    cogrouped = blocks.groupBy("tree", "block").cogroup(
        root_proofs.select(_proof_column_names()).groupBy("tree", "index")
    )
    return cogrouped.applyInArrow(
        add_block_proofs,
        StructType([*blocks.schema, *as_schema(_PROOF_SCHEMA)]).toNullable(),
    )


def verify_rows(
    rows: DataFrame,
    manifest: DataFrame,
    root: str,
    layout: MerkleLayout = MerkleLayout(),
) -> DataFrame:
    """Add ``verified``: whether the row's current content belongs to the dataset with the trusted ``root``.

    The manifest need not be trusted, since it only supplies proofs. Rows missing from it fail verification.
    Each row is returned once with its other columns intact. An existing ``verified`` column is replaced.
    """
    join_key = unique_column_name(rows, "_leaf")
    valid_entries = manifest.filter(
        compute_root_from_proof(F.col("leaf"), F.struct("sides", "siblings")) == root
    )
    verified_leaves = valid_entries.select(
        F.col("leaf").alias(join_key), F.lit(True).alias("verified")
    ).distinct()
    joined = (
        rows.withColumn(join_key, leaf_hash(layout.fields))
        .drop("verified")
        .join(verified_leaves, join_key, "left")
    )
    return joined.withColumn("verified", F.col("verified").isNotNull()).drop(join_key)


def audit_changes(
    rows: DataFrame,
    updated_columns: Mapping[str, str],
    layout: MerkleLayout = MerkleLayout(),
) -> DataFrame:
    """Build the manifest of ``rows`` and verify an updated version of each row against its original proof.

    ``updated_columns`` maps fields to the columns holding their updated values. Returns the ordering column,
    ``leaf, subroot, root``, ``proof_sha256``, ``folded_root`` (the root recomputed from the updated row) and
    ``verified`` (whether it equals ``root``). Edge cases are handled as in :func:`build_manifest`.
    """
    updated_leaf = leaf_hash(
        [updated_columns.get(name, name) for name in layout.fields]
    )
    proof = F.struct("sides", "siblings")
    audit_cols = {
        "proof_sha256": proof_digest(proof),
        "folded_root": compute_root_from_proof(F.col("later_leaf"), proof),
    }
    audited = build_manifest(rows, layout, {"later_leaf": updated_leaf}).withColumns(
        audit_cols
    )
    output_cols = (
        quoted(layout.order_by),
        "leaf",
        "subroot",
        "root",
        "proof_sha256",
        "folded_root",
    )
    return audited.select(
        *output_cols, (F.col("folded_root") == F.col("root")).alias("verified")
    )
