"""Preparation of text corpora for training language models: filtering, language
identification, deduplication, tokenizing, packing, extraction, search and scoring."""
