"""Structured Streaming versions of the counting, ranking, share and ingest jobs.

Counts live in Spark's checkpointed state store; each micro-batch publishes
its changed rows (or a small ranked snapshot) under its batch id. A batch
that is replayed after a failure appends only the rows its first attempt did
not commit, and the state store only advances when the batch commits, so a
restart neither loses nor double counts rows.
"""
