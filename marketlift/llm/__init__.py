"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator over DataFrames: quality rules, source mixing, a
line-level quality classifier, byte-pair encoding, chat formatting, URL filters,
replacement of personal data, toxicity scoring, near-duplicate grouping,
nearest-neighbour search, secret scans, collocations and periodic runs. `queries` applies them to the corpus tables.
"""
