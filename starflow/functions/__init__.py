"""Column-level helpers shared by the jobs: time parts, value checks, text."""
