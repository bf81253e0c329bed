"""Structured Streaming versions of the keyed jobs.

Sources are streaming DataFrames (typically ``spark.readStream`` over a
landing folder). Every micro-batch adds what it found as a new attempt under
``batch_id=N``, and readers take one committed attempt of each batch: a batch
replayed after a failure is never counted twice and no file is ever rewritten
or deleted.
"""

from cellpulse.streaming.upsert import fold_parts, partial_writer, read_parts, versioned_writer

__all__ = ["fold_parts", "partial_writer", "read_parts", "versioned_writer"]
