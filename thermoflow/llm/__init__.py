"""Preparing text corpora for training language models, as Spark jobs.

Filters (language, toxicity), near-duplicate detection (texts and vectors), nearest
neighbours, source mixing, sharding, sequence packing, token counts and n-gram scoring.
Every operator takes DataFrames and returns one; ``queries`` applies each to a folder of
tables.
"""
