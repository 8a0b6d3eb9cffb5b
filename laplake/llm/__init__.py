"""Text corpus preparation for training: filtering, deduplication, mixing and sharding.

The operators take *documents*: a DataFrame with an integer ``doc_id`` column and a ``text``
column. Other columns may have any name. Output columns overwrite input columns of the same name.
"""
