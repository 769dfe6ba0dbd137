"""Preprocessing of text corpora and conversations for language-model training.

Filtering    ``toxicity``, ``quality``, ``licenses``, ``language_model``, ``near_duplicates``
Tokenising   ``token_counts``, ``byte_bpe``, ``packing``, ``chat``
Searching    ``top_k``

``queries`` applies each module to a directory of tables. The rest of the library does not depend
on this package.
"""
