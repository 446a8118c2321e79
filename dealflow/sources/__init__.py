"""Readers for input tables and writers for snapshots, exports and intermediate results."""
