"""Structured Streaming jobs that keep staging and result tables current as
files land, restartable from their checkpoints without loss or repeats."""
