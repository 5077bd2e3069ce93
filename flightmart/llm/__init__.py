"""Preparing text for training language models: cleaning, deduplication, mixing, packing and scoring."""
