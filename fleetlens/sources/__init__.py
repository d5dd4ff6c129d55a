"""Readers and writers: archived tables, envelope streams, the location file and result sinks."""
