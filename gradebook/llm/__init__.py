"""Preparing training text for language models: filtering, deduplication, encoding, packing.

Every module holds one operator. Operators take DataFrames and column names and
return DataFrames; :mod:`gradebook.llm.jobs` applies them to whole tables.
"""
