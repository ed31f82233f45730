"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Added columns overwrite input columns of the same name.
"""
