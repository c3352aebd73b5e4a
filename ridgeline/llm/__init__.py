"""Preparation of language-model training corpora: one module per operator, ``queries`` for reports over stored tables."""
