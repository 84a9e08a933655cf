"""Corpus preparation for language-model training: operators on large document tables."""
