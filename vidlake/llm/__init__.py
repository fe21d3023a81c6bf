"""Jobs that turn raw documents into language-model training data.

Each module holds one job as a function of DataFrames; ``queries`` applies them to the tables
of a folder, and ``corpus_pipeline.py`` at the repository top chains five of them.
"""
