"""End-to-end jobs: read the stored tables from a folder, run the operators, return results."""
