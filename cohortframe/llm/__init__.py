"""Prepare a text corpus for training language models.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and reads no other
columns unless documented. Null text is treated as having no words. ``queries`` applies the operators to stored tables.
Nothing else in the library depends on this package.
"""
