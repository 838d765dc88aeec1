"""Store profiling, clustering and pricing trial analysis."""
