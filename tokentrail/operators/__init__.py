"""DataFrame-to-DataFrame transformations and reports. None of them modifies a table."""
