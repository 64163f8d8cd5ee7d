"""Preparing text corpora for language-model training: cleaning, deduplication,
decontamination, tokenisation and sharding of documents and web pages."""
