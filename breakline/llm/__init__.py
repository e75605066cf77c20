"""Operators that prepare text corpora for language-model training.

Each module holds one operator: near and exact duplicate search, secret and
personal-data scans, quality and toxicity filters, source mixing, sequence
packing, vector and lexical search, and the prefix tree of conversations.
``jobs`` applies them to the tables of a folder.
"""
