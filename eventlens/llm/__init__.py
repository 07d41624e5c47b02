"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames and, at its end, the job that
applies it to a folder of tables.
"""
