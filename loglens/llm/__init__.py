"""Preparing text, vectors and urls for training language models."""
