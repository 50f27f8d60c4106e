"""Readers and writers: declared-schema table scans, CSV inputs and graph files."""
