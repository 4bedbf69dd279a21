"""Training-data operators: deduplication, sharding, tokenising, extraction, packing and filtering of text corpora."""
