"""Structured Streaming jobs over arriving ratings.

Sources are Parquet folders read as file streams with the declared schema; progress is
kept in a checkpoint folder, so a stopped job resumes where it left off. Sinks are
written from ``foreachBatch`` in ways that make a replayed micro-batch harmless:

* running aggregates append each batch's updated rows tagged with the batch id, and a
  reader keeps the newest row per key;
* the latest-rating table appends each batch's per-key maxima, and a reader keeps the
  maximum per key, which a replay cannot change;
* the de-duplicated copy inserts only rows not yet stored, found by an anti-join on the
  rating-time partitions the batch touches.

Sinks only grow. A compaction (``ledger.compact_latest``, or
``ratings.compact_current_book_ratings`` for the latest-rating table) stores the reduced
rows of all settled batches in a new folder; readers given that snapshot read it plus
only the batches written since, so reading stays proportional to the keys and the recent
batches rather than to the whole history.

No step uses a watermark to drop rows: arrival order is not promised, so a row may come
long after newer ones, and every row must be counted.
"""
