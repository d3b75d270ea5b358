"""Structured Streaming jobs: running aggregates and cleaning over files that keep arriving.

Every job reads a folder (or glob) of files as a file stream with a declared
schema, keeps its state in the checkpoint folder, and publishes its current
result after every micro-batch. A stopped job restarts from its checkpoint
without losing or double-counting input.
"""
