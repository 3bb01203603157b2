"""Structured Streaming twins of the online jobs.  Each stream reads a table folder as a
file stream, processes micro-batches through a checkpointed sink, and after all input
has been processed gives the same rows as its batch twin."""
