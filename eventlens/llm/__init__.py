"""Training-data preparation: scoring, cleaning, deduplication and tokenisation of text corpora."""
