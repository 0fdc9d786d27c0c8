"""Preparing text and vectors for language-model training.

Scoring (toxicity, language, n-gram model), deduplication (documents,
paragraphs, vectors), licence notices, vector search, source mixing and
tokenisation. Each module holds one operator on DataFrames; ``jobs`` applies
them to whole tables with production settings.
"""
