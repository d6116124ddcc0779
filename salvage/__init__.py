"""salvage: recover records that failed to load, as Spark DataFrame jobs.

A dead-letter table holds raw messages that a streaming ingest could not write,
with the error that stopped them. salvage triages each row by error, recovers
broken or encoded JSON, repairs it against the destination schema, validates
it, upserts it by key and records a decision on every row. Records it cannot
fix safely are quarantined, parked as change events or queued for retry.
"""

from salvage.policy import Policy

__all__ = ["Policy"]
