"""Table and topic readers, and message decoders."""
