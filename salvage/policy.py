"""Run policy: every knob of a recovery run, plus the error vocabularies."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# Error types whose row is a poison pill and goes straight to manual review.
POISON_TYPES = ("MAX_RETRY_EXCEEDED", "REPROCESSING_LOOP_DETECTED", "DLQ_REQUEUE_LIMIT_HIT")

# Change-data-capture failures: parked in the pending store, never replayed directly.
CDC_TYPES = (
    "DUPLICATE_MERGE_KEY", "BATCH_DUPLICATE", "VERSION_CONFLICT", "OUT_OF_ORDER_EVENT",
    "SEQUENCE_GAP_DETECTED", "CAUSALITY_VIOLATION", "MISSING_OPERATION_TYPE", "INVALID_CDC_EVENT",
    "MISSING_METADATA", "TOMBSTONE_WITHOUT_KEY", "LATE_ARRIVING_EVENT",
)

# Failures of the logging and metrics side channels.
OBSERVABILITY_TYPES = ("LOGGING_SINK_ERROR", "METRICS_EXPORT_ERROR")

# Business-rule violations that a human has to judge.
BUSINESS_RULE_TYPES = (
    "FK_NOT_FOUND", "BUSINESS_RULE_VIOLATION", "CONDITIONAL_FIELD_MISSING", "DATA_CLASSIFICATION_VIOLATION",
)

# Infrastructure failures: the payload is fine, send it through the input topic again.
REQUEUE_TYPES = (
    "SERVICE_ACCOUNT_EXPIRED", "IAM_POLICY_CHANGED", "TOKEN_REFRESH_FAILED", "PERMISSION_DENIED",
    "QUOTA_EXCEEDED", "RATE_LIMITED", "DEADLINE_EXCEEDED", "BACKEND_ERROR", "NETWORK_PARTITION",
    "DNS_RESOLUTION_FAILED", "SCHEMA_REGISTRY_UNAVAILABLE", "MISSING_ROUTING_CONFIG", "UNMAPPED_TABLE",
    "DESTINATION_TABLE_NOT_FOUND", "WRONG_DATASET",
)

# Transport failures: the message bytes themselves are damaged or encoded.
TRANSPORT_TYPES = (
    "BASE64_DECODE_ERROR", "COMPRESSION_ERROR", "MESSAGE_TOO_LARGE", "INVALID_UTF8",
    "NULL_BYTE_IN_STRING", "CONTROL_CHARACTER_REJECTED",
)

# Phrases of an operational (retryable) insert error message.
OPERATIONAL_INSERT_PHRASES = (
    "permission denied", "access denied", "quota exceeded", "rate limit exceeded", "internal error",
    "backend error", "service unavailable", "deadline exceeded", "resources exceeded",
)

# Phrases of an operational destination write error: the insert phrases plus three more.
OPERATIONAL_WRITE_PHRASES = OPERATIONAL_INSERT_PHRASES + ("resource exhausted", "connection error", "http 503")

# Phrases of a write error caused by the payload itself; tested before the operational ones.
PAYLOAD_WRITE_PHRASES = (
    "cannot convert value", "invalid int64 value", "invalid float", "invalid numeric", "invalid bignumeric",
    "invalid bool", "invalid timestamp", "invalid date", "invalid datetime", "missing required",
    "type mismatch", "is not a record", "array specified for non-repeated field", "invalid value",
    "invalid cast from json", "cannot cast", "could not cast", "no matching signature for function parse_json",
    "failed to parse input string", "invalid json", "expected array", "expected struct",
    "failed writing rows to staging table",
)

# Phrases of a failed partition or table decorator.
DECORATOR_PHRASES = (
    "partition decorator", "invalid partition decorator", "table decorator", "invalid decorator",
    "cannot use partition decorator", "partitioning specification", "partitioned table",
)

MANUAL_PREFIX = "manual_intervention_"
BLOCKING_PREFIX = "manual_intervention_required_"


@dataclass(frozen=True)
class Policy:
    """Settings of one recovery run.

    ``as_of`` replaces the wall clock so that a run is reproducible: the grace
    period, reprocessed times and parked-event times are all measured from it.
    """

    as_of: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    grace_minutes: int = 90
    project: str = ""
    dataset: str = ""
    default_table: str = ""
    skip_error_types: tuple[str, ...] = ()
    table_filter: str | None = None
    max_retry_count: int = 5
    loop_threshold: int = 3
    retry_topic: str | None = None
    producer_label: str = "dead_letter_recovery"
    batch_size: int = 500
    max_records: int = 500
    enable_repair: bool = True
    default_merge_key: str = "event_id"
    merge_keys: tuple[tuple[str, str], ...] = ()
    id_field: str = "event_id"
    dlq_table: str = ""
    max_depth: int = 14
    slim_chars: int = 16000

    def merge_key(self, target_table: str) -> str:
        short = target_table.rsplit(".", 1)[-1]
        for name, key in self.merge_keys:
            if name in (target_table, short):
                return key
        return self.default_merge_key

    @property
    def as_of_utc(self) -> datetime:
        return self.as_of.astimezone(timezone.utc).replace(tzinfo=None)

    @property
    def cutoff_utc(self) -> datetime:
        from datetime import timedelta

        return self.as_of_utc - timedelta(minutes=self.grace_minutes)
