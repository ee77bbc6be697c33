"""Text corpus preparation for language model training: archive, filter, deduplicate, mix and tokenise.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. They select the columns they need before adding
new ones, so extra input columns cannot cause name collisions. Nothing else in the library depends on this package.
"""
