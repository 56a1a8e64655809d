"""Structured Streaming jobs over the call feed, the access log and the client feed.

Feeds are read as file streams.  Repeated deliveries are dropped by Spark's
stateful de-duplication (state kept in the checkpoint, bounded by a watermark
on the time a call was made).  Each micro-batch is then judged with the same
set-based operators as the batch jobs, in arrival order (received_at, then id),
and its outputs are written under a fresh attempt folder and committed with a
marker; readers see committed batches only, so a restart re-runs an uncommitted
batch without applying anything twice.
"""
