"""Operators that prepare a text corpus for training language models.

A documents table has ``doc_id`` (an integer) and ``text`` columns. All operators treat null text as
empty, decode invalid UTF-8 as U+FFFD, process texts of any length without truncation, and return
empty output for empty input. A *word* is a run of characters other than ASCII whitespace.
"""
