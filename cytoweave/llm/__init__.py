"""Text corpus preparation for language model training: filtering, deduplication, mixing and token file export.

Operators read documents from the ``doc_id`` (integer) and ``text`` columns. Unless documented otherwise, null text is
treated as empty, null ids sort last, every input row produces its own output row even if it is a duplicate, empty
input produces an empty result, and extra columns are ignored.
"""
