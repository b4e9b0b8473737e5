"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames with its own general
interface; ``queries`` applies them to landed tables with production settings.
"""
