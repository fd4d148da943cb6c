"""Writers that are safe to retry."""
