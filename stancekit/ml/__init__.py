"""Vocabulary, classifiers, evaluation and the saved sentiment model."""
