"""The orders landing folder as a Structured Streaming file source."""
