"""Structured Streaming versions of the reports: landed files are read as
they arrive, progress and aggregation state live in a checkpoint, and a
stopped query resumes from it without losing or repeating rows."""
