"""Operators that prepare text corpora for training language models.

They read tables of documents, web pages and vectors and know nothing of the
genome warehouse; nothing else in the package imports them.
"""
