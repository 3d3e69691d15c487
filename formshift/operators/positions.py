"""Lists whose rows mean something by where they stand after an anchor.

All rows of a list are brought together and sorted once, and every column here is
a window over that one arrangement: any number of them needs one scan and one
shuffle.  Frames go by position, not by row, so a gap in the positions gives NULL.
A list is one form's, so it fits a task.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def greatest_near(value: Column, key: str, position: str, first: int, last: int | None = None) -> Column:
    """Greatest ``value`` of the rows that stand ``first`` to ``last`` places after each row."""
    frame = Window.partitionBy(key).orderBy(position).rangeBetween(first, first if last is None else last)
    return F.max(value).over(frame)


def lowest_value(condition: Column, key: str, position: str, value: str) -> Column:
    """``value`` of the list's first row for which ``condition`` holds (the smallest one if several stand there)."""
    return F.min(F.when(condition, F.struct(position, value))).over(Window.partitionBy(key))[value]


def first_position(condition: Column, key: str, position: str) -> Column:
    return F.min(F.when(condition, F.col(position))).over(Window.partitionBy(key))


def all_anchors(anchor: Column, condition: Column, key: str) -> Column:
    """The distinct ``anchor`` values of the list's rows for which ``condition`` holds."""
    return F.array_distinct(F.collect_list(F.when(condition, anchor)).over(Window.partitionBy(key)))
