"""Preparing text corpora for training language models."""
