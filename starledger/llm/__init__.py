"""LLM training corpus preparation: filtering, deduplication, scoring, mixing and packing."""
