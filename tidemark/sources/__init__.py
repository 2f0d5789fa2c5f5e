"""Table readers, answer selection, JSON feeds and external connectors."""
