"""Structured Streaming versions of the jobs.

Stateful jobs keep their aggregates in Spark's state store under a checkpoint and
emit changed rows after every micro-batch (update mode). Each batch's changes are
written to ``{output}/changes/epoch=N``; a replayed batch overwrites its own folder,
so the log is exactly-once. Every few batches the current result is folded into
``{output}/snapshots/epoch=N``; ``latest`` reads the newest snapshot plus the changes
after it. Stateless
jobs append through the file sink, whose commit log makes them exactly-once too.
"""
