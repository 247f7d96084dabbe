"""Preparation of text corpora for training: filtering, deduplication, extraction and packing."""
