"""Training-data operators: cleaning, deduplication, filtering and packing of text corpora."""
