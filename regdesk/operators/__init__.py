"""DataFrame steps shared by several jobs."""
