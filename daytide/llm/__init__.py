"""Operators that prepare a text corpus for training: filtering, deduplication, packing, mining and manifests.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` and a string
``text``, and handle edge cases consistently:

* A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return. Null and empty texts have no words. Texts are always read in full.
* A null ``doc_id`` is treated as a regular id. Duplicate rows each produce a result, and
  rows with the same id but different texts are distinct documents.
* Empty input produces an empty result with the usual schema.
* Other columns pass through unchanged, unless overwritten by an output column of the same name.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only requires
retrying its running tasks.
"""
