"""Training-data operators: quality rules, deduplication, packing, tokenization, scoring, archives and search."""
