"""Training-data operators: filtering, scoring, deduplication, packing and storage of text corpora."""
