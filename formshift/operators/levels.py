"""Tables of several levels, linked by generated ids.

A header has field headers, these have figures, and so on down.  In the source
all of them carry only the name of what they belong to.  ``store_levels`` writes
the tables from the top: each row takes the ids of the rows above it, and a level
that others hang from gets ids of its own, in the order of the ids above and the
name.  Rows without a row above them are written apart, with the reason, in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formshift.operators.numbering import global_positions
from formshift.sources.snapshots import Routed, write_routed

KEPT = "kept"


@dataclass(frozen=True)
class Level:
    """``rows`` that hang from the level ``above``, where ``key`` has the same value.

    A level that others hang from must have one row per key.
    """

    name: str
    rows: DataFrame
    key: str
    above: str | None = None


def store_levels(levels: Sequence[Level], run_dir: str, first_id: int = 1) -> dict[str, Routed]:
    """Write each level with ``<name>_id`` of itself and of all levels above it.

    ``levels`` are in order from the top.  The part ``kept`` holds the linked rows, the part ``no <above>`` the others.
    """
    stored: dict[str, Routed] = {}
    above_ids: dict[str, list[str]] = {}
    for level in levels:
        rows, inherited, outcome = level.rows, [], F.lit(KEPT)
        if level.above is not None:
            inherited = above_ids[level.above]
            up = stored[level.above].part(KEPT).select(F.col(level.key).alias("__above"), *inherited)
            rows = rows.join(up, F.col(level.key) == F.col("__above"), "left").drop("__above")
            outcome = F.when(F.col(inherited[-1]).isNull(), F.lit(f"no {level.above}")).otherwise(outcome)
        above_ids[level.name] = inherited
        if any(other.above == level.name for other in levels):
            own = f"{level.name}_id"
            rows = global_positions(rows, [*inherited, level.key], own).withColumn(own, F.col(own) + F.lit(first_id))
            above_ids[level.name] = [*inherited, own]
        stored[level.name] = write_routed(rows.withColumn("outcome", outcome), "outcome",
                                          [KEPT, *([f"no {level.above}"] if level.above else [])], run_dir, level.name)
    return stored
