"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

Operators take a DataFrame with ``doc_id`` (a long) and ``text``, and ignore other columns unless documented
otherwise. Nothing else in the library imports this package.
"""
