"""Readers, writers and the snapshot store. Paths can be on any Hadoop-compatible file system."""
