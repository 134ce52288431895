"""Statistical models of road link emission patterns."""
