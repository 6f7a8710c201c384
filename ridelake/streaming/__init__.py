"""Structured Streaming jobs over trip files and the lake listing.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off: the file source records which input files were
processed, aggregation state is kept in the state store, and each sink
write is tied to its micro-batch id so a replayed batch replaces, never
duplicates, its output.
"""
