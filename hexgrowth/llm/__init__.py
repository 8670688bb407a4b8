"""Web text preprocessing for language model training: extraction, filtering, deduplication and tokenization."""
