"""Jobs: each reads the provider's tables from a folder and returns a result DataFrame."""
