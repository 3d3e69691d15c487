"""Texts rearranged so that a model learns to fill in a missing middle.

Each text is cut at two drawn places into prefix, middle and suffix, which are
written out in another order behind marks: prefix first (``psm``) or suffix
first (``spm``).  A share of the texts stays ``plain``, as does every text that
is empty or holds a mark itself, so any output can be turned back exactly.

Cuts fall between units: characters, words or lines.  A Fenwick tree over fixed
blocks of a text's bytes counts units and code points.  Descending it by units
finds the block of a cut and the code points before it, and only that block is
then searched.  A text of any length costs a few bytes per byte and one pass.

The draws depend on the seed and doc_id alone, so reruns agree and repeated
rows are cut alike.  A null text is empty, a null doc_id draws as an empty one,
extra columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.llm.tables import read, text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 4096  # bytes


def _characters(text: np.ndarray) -> np.ndarray:
    return (text & 0xC0) != 0x80


def _words(text: np.ndarray) -> np.ndarray:
    inside = (text != 0x20) & ((text < 0x09) | (text > 0x0D))
    return inside & ~np.concatenate(([False], inside[:-1]))


def _lines(text: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], text[:-1] == 0x0A))


#: For each unit, which bytes of a UTF-8 text begin one.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {"character": _characters, "word": _words, "line": _lines}


class TextBlocks:
    """Unit and code-point counts of a text's blocks in a Fenwick tree."""

    def __init__(self, text: bytes, unit: str) -> None:
        data = np.frombuffer(text, np.uint8)
        self.characters = _characters(data)
        self.starts = self.characters if unit == "character" else UNITS[unit](data) if len(data) else self.characters
        edges = np.arange(0, len(data), BLOCK)
        counts = [np.add.reduceat(flags, edges, dtype=np.int64) if len(edges) else np.zeros(0, np.int64)
                  for flags in (self.starts, self.characters)]
        self.units, self.length = int(counts[0].sum()), int(counts[1].sum())
        self.tree = np.stack(counts, 1)
        span = 1
        while span < len(edges):
            wider = self.tree[2 * span - 1::2 * span]
            wider += self.tree[span - 1::2 * span][:len(wider)]
            span *= 2

    def characters_before(self, unit: int) -> int:
        """Code points before the start of ``unit``: none for the first, all behind the last."""
        if unit in (0, self.units):
            return self.length if unit else 0
        block, before, span = 0, 0, 1 << len(self.tree).bit_length()
        while span := span >> 1:
            if block + span <= len(self.tree) and self.tree[block + span - 1, 0] <= unit:
                block += span
                unit -= int(self.tree[block - 1, 0])
                before += int(self.tree[block - 1, 1])
        at = block * BLOCK
        place = np.flatnonzero(self.starts[at:at + BLOCK])[unit]
        return before + int(np.count_nonzero(self.characters[at:at + place]))


def _cutter(unit: str):
    @F.pandas_udf("n long, first long, second long")
    def cut(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        rows = []
        for data, *draws in zip(text, one, other, strict=True):
            blocks = TextBlocks(data, unit)
            rows.append((blocks.length, *(blocks.characters_before(u) for u in sorted(d % (blocks.units + 1) for d in draws))))
        return pd.DataFrame(rows, columns=["n", "first", "second"], dtype="int64")
    return cut


def fill_in_middle(docs: DataFrame, unit: str = "character", plain_percent: int = 10, suffix_first_percent: int = 20,
                   seed: int = 1) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n, form, prefix_chars, middle_chars and output.

    ``n`` counts the text's code points, as the two lengths do, which are null where the form is plain.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(drawn, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    text = F.col("text")
    cut = (docs.select("doc_id", text_or_empty().alias("text"), F.array(*draws).alias("draws"))
           .withColumn("cut", _cutter(unit)(text.cast("binary"), F.col("draws")[0], F.col("draws")[1])))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (F.col("draws")[2] % 100 >= 100 - plain_percent), "plain")
            .when(F.col("draws")[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.col("cut.n").cast("int")))
    cut_up = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", "cut.n", "form",
        F.when(cut_up, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut_up, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(text).alias("output"))


def original(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    def part(mark: str) -> Column:
        rest = F.split_part(output, F.lit(mark), F.lit(2))
        for other in {PREFIX, SUFFIX, MIDDLE} - {mark}:
            rest = F.split_part(rest, F.lit(other), F.lit(1))
        return rest

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut, with digests of its output and of the text rebuilt from that."""
    return fill_in_middle(read(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
