"""Structured Streaming jobs over landing folders of readings, logger files and
archive fetches.  Each keeps its progress in a checkpoint and writes its sink so
that a stop and restart at any point neither loses nor repeats rows."""
