"""End-to-end jobs: each reads the input tables below a data folder and returns its result."""
