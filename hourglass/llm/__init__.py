"""Preparing text corpora for training language models: each module holds one operator."""
