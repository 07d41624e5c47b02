"""Structured Streaming forms of the jobs.

Streams read landed table files as they arrive and process each
micro-batch with the same DataFrame operators as the batch jobs.  State
that must outlive a batch (a running maximum, open windows, per-key tails)
is written as a small table per batch id under the checkpoint folder, and
every output is written to a directory named by its batch id, so a batch
replayed after a failure overwrites its own output instead of repeating it.
"""
