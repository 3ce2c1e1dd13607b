"""Operators that prepare text corpora for language-model training.

Each operator takes DataFrames and column names and returns a DataFrame; the job functions beside
them take ``(spark, data_dir)``, read the ``documents``, ``labels`` or ``embeddings`` table and
return one row per document (or query and rank).
"""
