"""Streaming jobs. Each is also available as a ``python -m citeplate`` command.

A job starts its queries and returns them; ``runner.await_queries`` blocks until they terminate. Without a
trigger ``interval`` such as ``"1 minute"``, they process all available input and stop. All progress is
checkpointed in the ``restart`` directory, so restarting a job with it neither loses nor duplicates rows.

No job uses a watermark: late rows are always included, and results don't depend on batch boundaries.
"""
