"""End-to-end jobs: each reads the tables below a folder and returns its result as a DataFrame."""
