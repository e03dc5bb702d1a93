"""Operators that prepare text corpora for language-model training, each on a plain DataFrame of documents or pages."""
