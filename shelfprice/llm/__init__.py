"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenisation.

Each module implements one DataFrame operator, and ``queries`` runs them on a data directory. The
pricing library does not depend on this package.
"""
