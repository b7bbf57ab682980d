"""Sources: table loaders, broker envelope streams and connector settings."""
