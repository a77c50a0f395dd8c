"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

Operators take DataFrames with the columns ``doc_id`` and ``text``. Those that aggregate over the
whole corpus run Spark jobs eagerly and materialize the results in shared scratch space.
"""
