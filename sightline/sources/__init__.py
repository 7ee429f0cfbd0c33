"""Table readers, message decoding, ingestion jobs and sinks."""
