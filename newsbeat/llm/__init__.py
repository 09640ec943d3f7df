"""Preparing text corpora for language-model training: quality, safety, dedup, mixing, packing.

Each module holds one operator with a general interface (a DataFrame and parameters in, a
DataFrame out) and a function of (spark, tables_dir) that applies it to the `documents` or
`embeddings` table and returns a small result per row.
"""
