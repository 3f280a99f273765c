"""The new-ratings topic: decoding, validation, publishing and ingestion into the warehouse."""
