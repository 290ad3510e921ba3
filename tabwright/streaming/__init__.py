"""Structured Streaming jobs. Each reads a folder of arriving Parquet files, keeps its progress
in a checkpoint folder, and writes sinks that a replayed micro-batch overwrites rather than
appends to, so a stop and restart neither loses nor double counts rows."""
