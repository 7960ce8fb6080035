"""Preparation of text corpora for training language models.

Each module is one operator on documents (``doc_id``, ``text``) or web pages;
``queries`` applies them to a folder of corpus tables.
"""
