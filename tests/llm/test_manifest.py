import pytest
from pyspark.sql import functions as F

from daytide.llm import manifest
from tests.compare import to_multiset
from tests.llm import merkle
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# The last two keys would sort in the opposite order in UTF-16.
LANG_SIZES = {"en": 37, None: 5, "": 1, "Zz": 16, "+": 2, "～": 17, "😀": 4}
ROWS = [
    *(
        (7 * n - 50, f"s{n % 3}", lang, n, f"é{n}")
        for lang, size in LANG_SIZES.items()
        for n in range(size)
    ),
    *((doc_id, None, "odd", None, text) for doc_id, text in EDGE_CASE_ROWS),
    (None, None, None, None, None),
]


def table(spark, rows):
    extra_columns = [
        *CONFLICTING_COLUMNS,
        "leaf",
        "root",
        "tree",
        "index",
        "own",
        "verified",
        "later_leaf",
    ]
    return spark.createDataFrame(rows[::-1], SCHEMA).withColumns(
        {name: F.lit(name) for name in extra_columns}
    )


@pytest.mark.parametrize("n_leaves", range(1, 20))
def test_incremental_root_and_proofs_match_full_tree(n_leaves):
    tree = merkle.build_tree_levels([merkle.digest(str(n)) for n in range(n_leaves)])
    frontier = manifest.MerkleFrontier(len(tree) - 1)
    for leaf in tree[0]:
        frontier.append(leaf)
    assert frontier.close() == tree[-1][0]
    for index, (sides, siblings) in enumerate(zip(*frontier.witnesses(), strict=True)):
        proof_steps = list(merkle.get_proof_siblings(tree, index))
        assert sides == "".join(
            "L" if left else "R" if right else "-" for left, right in proof_steps
        )
        assert siblings.hex() == "".join(
            left + right or "0" * 64 for left, right in proof_steps
        )


@pytest.mark.parametrize("block_height", [2, 12])
def test_audit_matches_in_memory_trees_for_any_block_height(spark, block_height):
    updated_n_chars = F.when(F.col("n_chars") % 3 == 1, F.col("n_chars") + 1).otherwise(
        F.col("n_chars")
    )
    audit_df = manifest.audit_changes(
        table(spark, ROWS).withColumn("later", updated_n_chars),
        {"n_chars": "later"},
        manifest.MerkleLayout(block_height=block_height),
    )
    expected = merkle.compute_expected_audit(
        ROWS,
        lambda row: (*row[:3], row[3] + 1, row[4]) if (row[3] or 0) % 3 == 1 else row,
    )
    assert to_multiset(audit_df) == to_multiset(expected) and {
        row[-1] for row in expected
    } == {True, False}


@pytest.mark.parametrize("rows", [[], ROWS[:1]])
def test_audit_handles_empty_and_single_row_tables(spark, rows):
    assert to_multiset(manifest.audit_changes(table(spark, rows), {})) == to_multiset(
        merkle.compute_expected_audit(rows)
    )


def test_verifies_only_unchanged_members_despite_forged_manifest(spark):
    members = ROWS[:45] + ROWS[-6:]
    forged_row = (1, "s", "en", 4, "made up for the test")
    manifest_df = manifest.build_manifest(table(spark, members))
    manifest_df = manifest_df.unionAll(
        manifest_df.limit(1).withColumn("leaf", F.lit(merkle.hash_leaf(forged_row)))
    )
    non_members = [forged_row, (*members[0][:4], "edited")]
    actual_df = manifest.verify_rows(
        table(spark, members + non_members),
        manifest_df,
        merkle.compute_expected_audit(members)[0][3],
    )
    expected = [(*row, "a.b", row not in non_members) for row in members + non_members]
    assert to_multiset(
        actual_df.select(*manifest.DOCUMENT_FIELDS, "`a.b`", "verified")
    ) == to_multiset(expected)
