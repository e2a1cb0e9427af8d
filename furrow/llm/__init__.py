"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to a
whole table: quality rules, toxicity, near-duplicate removal, benchmark
decontamination, byte-level BPE, packed token files, WARC archives, sharding,
chat formatting and token counts.
"""
