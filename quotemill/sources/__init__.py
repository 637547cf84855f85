"""Readers and writers for input tables, feed payloads, snapshots, reports and keyed tables."""
