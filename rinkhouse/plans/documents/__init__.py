"""Read, profile and archive the raw documents."""
