"""Corpus preparation for language-model training.

One module per operator; each takes and returns DataFrames and keeps its own
general interface. ``queries`` applies them to the tables of a data folder.
"""
