"""Preparing text and vector corpora for training and evaluating language models."""
