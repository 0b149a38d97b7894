"""Split points for range partitioning rows into buckets of roughly equal size."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from zonewright.functions.keys import LOSSLESS_JSON_OPTIONS

MAX_SPLIT_POINTS = 4095
_SAMPLES_PER_SPLIT_POINT = 20


def position(*values: Column | str) -> Column:
    """Build a struct sort key, which Spark compares field by field with nulls first."""
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    return F.struct(*[column.alias(f"p{i}") for i, column in enumerate(columns)])


@dataclass(frozen=True)
class SplitPoints:
    """Up to ``MAX_SPLIT_POINTS`` sorted range boundaries, serialised as JSON.

    They only affect how work is partitioned, never the results. They are embedded in the query plan as a
    literal, so partitioning is deterministic across task retries.
    """

    points: list[str]
    schema: StructType

    @classmethod
    def sample(cls, df: DataFrame, sort_key: Column, rows_between: int) -> SplitPoints:
        """Sample split points roughly every ``rows_between`` rows along ``sort_key``, a :func:`position` struct."""
        sort_keys = df.select(sort_key.alias("at"))
        schema = sort_keys.schema["at"].dataType
        row_count = df.count()
        num_points = min(MAX_SPLIT_POINTS, row_count // rows_between)
        if num_points == 0:
            return cls([], schema)
        sample_size = (num_points + 1) * _SAMPLES_PER_SPLIT_POINT
        sample_df = (
            sort_keys.sample(min(1.0, sample_size / row_count), seed=0)
            .orderBy("at")
            .limit(2 * sample_size)
        )
        samples = [
            row[0]
            for row in sample_df.select(
                F.to_json("at", LOSSLESS_JSON_OPTIONS)
            ).collect()
        ]
        points = [
            samples[len(samples) * i // (num_points + 1)]
            for i in range(1, num_points + 1)
            if samples
        ]
        return cls(list(dict.fromkeys(points)), schema)

    @property
    def heads(self) -> list:
        """The leading sort key value of each split point."""
        return [json.loads(point).get(self.schema.names[0]) for point in self.points]

    def with_repeated_head(self) -> SplitPoints:
        """Return only the split points whose leading value occurs more than once."""
        counts = Counter(self.heads)
        return SplitPoints(
            [point for point, head in zip(self.points, self.heads) if counts[head] > 1],
            self.schema,
        )

    def stretch_of(self, sort_key: Column) -> Column:
        """Find the bucket index of ``sort_key`` by binary search: the number of split points at or before it."""
        if not self.points:
            return F.lit(0)
        points = F.from_json(
            F.lit(f"[{','.join(self.points)}]"),
            ArrayType(self.schema),
            LOSSLESS_JSON_OPTIONS,
        )
        steps = F.lit(
            [1 << power for power in reversed(range(len(self.points).bit_length()))]
        )

        def advance_search(acc: Column, step: Column) -> Column:
            candidate = acc["passed"] + step
            index = F.when(
                F.get(points, candidate - 1) <= acc["at"], candidate
            ).otherwise(acc["passed"])
            return F.struct(index.alias("passed"), acc["at"].alias("at"))

        initial_state = F.struct(F.lit(0).alias("passed"), sort_key.alias("at"))
        return F.aggregate(
            steps, initial_state, advance_search, lambda acc: acc["passed"]
        )
