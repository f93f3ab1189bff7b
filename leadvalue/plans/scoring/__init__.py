"""Model scoring jobs for open applications."""
