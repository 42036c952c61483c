"""Operators that clean, weigh and encode text corpora for language-model training."""
