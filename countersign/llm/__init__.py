"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source``): deduplication of documents, lines and passages, language
and quality scoring, source mixing and sequence packing.  ``jobs`` applies each
operator to the ``documents`` table of a folder.
"""
