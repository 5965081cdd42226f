"""Text operators for building training corpora: extraction, filtering, deduplication, redaction, tokens."""
