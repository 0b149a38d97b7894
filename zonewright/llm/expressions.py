"""Column expression helpers shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: object, data_type: str) -> Column:
    """Encode nested lists and dictionaries as one literal, which adds a single node to the query plan."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating and copying ``value`` once even if ``body`` reads it per array element."""
    return F.transform(F.array(value), body)[0]
