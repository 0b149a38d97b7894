"""Run metadata that identifies a load."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

ENVIRONMENT_PLACEHOLDER = "{Environment}"


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """The batch ID and timestamp of a load, as written to audit columns.

    Tables track their committed batch IDs, so resubmitting a run is idempotent.
    ``stream`` is set for micro-batches. Spark replays only the latest micro-batch, so only that one is tracked.
    """

    batch_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    clock: datetime = field(default_factory=_utc_now)
    stream: str | None = None


def substitute_environment(text: str, environment: str) -> str:
    """Replace the ``{Environment}`` placeholder in a table name or SQL fragment."""
    return text.replace(ENVIRONMENT_PLACEHOLDER, environment)
