"""Preparing training text at scale: counting, filtering, de-duplicating, mixing and packing.

Operators take DataFrames with a ``doc_id`` and a ``text`` column (or the columns their
docstring names), read only those columns, and return DataFrames; other columns of the input
never collide with theirs. ``queries`` applies each of them to whole tables.
"""
