"""Structured Streaming versions of the ingestion jobs.

Each job reads landed files as a stream and applies every micro-batch with
``foreachBatch`` to a stored table through an idempotent merge ("latest version
wins"), so a micro-batch replayed after a restart changes nothing and the
stream's checkpoint guarantees none is skipped. No watermark is set: late rows
of any age must still be applied, and the merged tables -- not streaming state --
hold what has been seen.
"""
