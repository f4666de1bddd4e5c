"""Preparation of text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``daybars.llm.queries`` applies
them to whole tables with production parameters.
"""
