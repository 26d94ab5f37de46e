"""Structured Streaming versions of the ingest and the continuous reports.

Every query records its progress in a checkpoint location, so a stopped
query resumes where it left off.  Two patterns give exactly-once results:

* Keyed aggregations run in Spark's state store (``update`` mode) and each
  micro-batch's updated keys are stored under the batch id; the latest value
  per key is the answer.
* Work that needs batch operators (the catalog prefix join, sessions) runs
  per micro-batch in ``foreachBatch`` and stores its contribution under the
  batch id; a replayed batch overwrites its own contribution.
"""
