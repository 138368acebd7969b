"""Preparing text corpora for language-model training: near duplicates, repeated
passages, benchmark leaks, language, toxicity, main text of pages, tokens and packing."""
