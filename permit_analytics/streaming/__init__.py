"""Structured Streaming jobs: the batch operators applied to arriving permits, inspections and pages.

Every micro-batch adds its rows or changes to a table of few parts exactly once, also if it is replayed after a restart;
the current answer is read from those parts. Checkpoints live in the shared checkpoint folder, so a restarted query
resumes where it stopped.
"""
