"""Operators for preparing text corpora for model training: quality, deduplication, tokens, packing.

Every operator takes and returns DataFrames.  The modules in :mod:`estatelake.llm.queries` apply
them to whole tables.  Nothing outside this subpackage imports it.
"""
