"""Readers, writers and stores. Paths may refer to any Hadoop-compatible file system."""
