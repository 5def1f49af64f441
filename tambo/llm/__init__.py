"""Operators for preparing text corpora to train language models on.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the stored tables. Operators read only the columns they name, so further
columns of the input, whatever they are called, never clash.
"""
