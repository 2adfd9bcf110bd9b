"""End-to-end jobs: each reads a folder of tables and returns (and may write) its result."""
