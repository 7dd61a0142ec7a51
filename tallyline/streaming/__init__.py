"""Structured Streaming counterparts: continuous ingest, snapshots, entity state and
request counts. Each stream keeps a checkpoint and writes through ``foreachBatch``
in a way that a replayed micro-batch cannot double."""
