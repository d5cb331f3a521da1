"""Topic-agnostic DataFrame operators."""
