"""Jobs over raw tables and the end-to-end refresh."""
