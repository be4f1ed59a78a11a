"""Preparation of text corpora for language-model training: tokenizing, packing,
quality and toxicity scoring, page text extraction, near-duplicate removal,
personal-data detection and chat formatting, each a DataFrame operator."""
