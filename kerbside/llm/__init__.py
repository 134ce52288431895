"""Corpus preprocessing for language model training. The rest of the library does not depend on it.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
``kerbside.llm.jobs`` applies each operator to a directory of tables.
"""
