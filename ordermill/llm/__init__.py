"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator; `jobs` holds an entry point per operator that reads
the corpus tables from a data folder. Nothing else in the library imports this
subpackage.
"""
