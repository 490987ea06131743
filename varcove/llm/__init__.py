"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames and a ``run_*`` job that applies it
to a folder of Parquet tables. See the README for what each one does.
"""
