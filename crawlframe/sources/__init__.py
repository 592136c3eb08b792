"""Readers and writers: declared-schema scans, snapshots, log and text sinks."""
