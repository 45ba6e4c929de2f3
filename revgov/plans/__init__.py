"""Whole jobs: the layered table build, incremental refreshes and named queries."""
