"""Text preprocessing for LLM training: archives, filtering, deduplication and tokenization."""
