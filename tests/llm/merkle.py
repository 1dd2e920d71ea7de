"""In-memory reference implementation of the Merkle manifest, built level by level."""

import hashlib
from collections import defaultdict


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_tree_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append(
            [digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)]
        )
    return levels


def get_proof_siblings(tree, index):
    """Yield the ``(left, right)`` sibling hashes at each level below the root, with "" for a missing sibling."""
    for level in tree[:-1]:
        yield (
            "".join(level[index - index % 2 : index]),
            "".join(level[index + 1 : index + 2 - index % 2]),
        )
        index //= 2


def compute_expected_audit(rows, get_audited_row=lambda row: row):
    """Compute the expected audit results for ``(doc_id, source, lang, n_chars, text)`` rows.

    ``get_audited_row`` maps each original row to the version to verify.
    """
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_leaf(row))
    ):
        rows_by_lang[row[2]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    trees = [
        build_tree_levels([hash_leaf(row) for row in rows_by_lang[lang]])
        for lang in langs
    ]
    top_tree = build_tree_levels([tree[-1][0] for tree in trees])
    result = []
    for lang_index, (lang, tree) in enumerate(zip(langs, trees)):
        for index, row in enumerate(rows_by_lang[lang]):
            siblings, node = [
                *get_proof_siblings(tree, index),
                *get_proof_siblings(top_tree, lang_index),
            ], hash_leaf(get_audited_row(row))
            for left, right in siblings:
                node = digest(left, node, right)
            proof = digest(*(left + right for left, right in siblings))
            root = top_tree[-1][0]
            result.append(
                (row[0], hash_leaf(row), tree[-1][0], root, proof, node, node == root)
            )
    return result
