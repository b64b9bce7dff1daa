"""Preparation of training text at scale: sharding, deduplication, scoring, mixing and packing.

Each module holds one operator that takes and returns DataFrames;
:mod:`cinelake.llm.queries` applies them to a folder of tables. Operators that
need more than one pass write intermediate tables to the session's shared
checkpoint folder, so a lost executor costs one stage, not the whole run.
"""
