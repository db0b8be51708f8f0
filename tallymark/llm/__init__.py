"""Text preprocessing for language model training: filtering, deduplication, search, archives, tokenisation and packing.

Document operators take a DataFrame with an integer ``doc_id`` column and a string ``text`` column. Nothing else in
the library depends on this package.
"""
