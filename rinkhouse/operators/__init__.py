"""Generic DataFrame operators with no hockey-specific logic. All of them tolerate heavily skewed keys."""
