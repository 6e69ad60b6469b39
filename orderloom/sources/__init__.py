"""Readers and writers. A location is a path or URI on any file system that Spark supports."""
