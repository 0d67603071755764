"""Data I/O: declared schemas, daily shards, text files, scratch tables and incremental stores."""
