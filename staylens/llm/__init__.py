"""Preparing text corpora for language-model training: cleaning, deduplication, scoring, mixing, encoding and packing."""
