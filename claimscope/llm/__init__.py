"""Operators that prepare text corpora for training language models.

Each module holds one operator; :mod:`claimscope.llm.queries` applies them to
whole tables. Nothing outside this package imports it.
"""
