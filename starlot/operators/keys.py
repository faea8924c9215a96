"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlot.operators.windows import should_slice, row_number, sliced_window
from starlot.scratch import staged


def assign_surrogate_keys(
    members: DataFrame, id_column: str, key_column: str, after: int
) -> DataFrame:
    """Assign keys ``after + 1``, ``after + 2``, ... to already distinct ``members`` in id order.

    The keys are gapless and depend only on the ids, not on partitioning or retries. No task sorts
    more than one slice of the members.
    """
    if should_slice(members):
        members = staged(members)
    numbered = sliced_window(members, [], [id_column], **{key_column: row_number()})
    return numbered.withColumn(key_column, F.col(key_column) + after)


def get_max_key(table: DataFrame, key_column: str, reserved: int | None = None) -> int:
    """Return the maximum of the stored keys and ``reserved``, or 0 if there are none."""
    max_row = table.select(key_column).orderBy(F.desc(key_column)).first() or []
    return max((key for key in (*max_row, reserved) if key is not None), default=0)
