"""Structured Streaming jobs.

Each job has two entry points. ``*_writer`` takes any streaming DataFrame and returns a writer for
the caller to start with a trigger of their choice. ``stream_*`` runs a backfill: it replays a
stored table through that writer in several micro-batches and returns the result.

Only the orphan alerts use a watermark; the other rules accept arbitrarily late data. Unbounded
state is kept in stored tables, where hot keys can be split, and Spark's state store holds only
small aggregates. Every job resumes after an interruption without data loss or double counting.
"""
