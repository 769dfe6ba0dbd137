"""File and table I/O for any Hadoop-compatible file system."""
