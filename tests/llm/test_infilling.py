from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formshift.llm import infilling
from formshift.llm.infilling import TextBlocks, fill_in_middle, infill_documents, original
from tests.llm.rows import documents, odd_texts, prose


def _starts(text, unit):
    """Where units begin, by plain string handling."""
    if unit == "character":
        return list(range(len(text)))
    if unit == "word":
        return [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    return [0, *(m.end() for m in re.finditer("\n", text) if m.end() < len(text))] if text else []


@pytest.mark.parametrize("block", [1, 3, 8, 4096])
@given(text=st.text(st.sampled_from("aé漢🙂 \n\t"), max_size=40), unit=st.sampled_from(["character", "word", "line"]))
def test_cuts_at_every_unit(block, text, unit):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(infilling, "BLOCK", block)
        blocks, starts = TextBlocks(text.encode(), unit), _starts(text, unit)
        assert (blocks.units, blocks.length) == (len(starts), len(text))
        expected = [0, *starts[1:], len(text)] if starts else [0]
        assert [blocks.characters_before(u) for u in range(len(starts) + 1)] == expected


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


def test_equals_slicing(spark):
    marks = ["a <P> b", "<S>", "x<M>", "<<P", "P><S", "<", "<M"]  # made up: marks and pieces of them
    rows = odd_texts() + [(100 + i, " ".join(prose(i, i))) for i in range(60)] + [
        (200 + i, t * k) for k in range(1, 4) for i, t in enumerate(marks)]
    made = fill_in_middle(documents(spark, rows, "form output cut draws n"))
    assert _sorted(made.collect()) == _sorted(_expected(i, t) for i, t in rows)
    restored = made.select("doc_id", original(F.col("form"), F.col("output"))).collect()
    assert _sorted(restored) == _sorted((i, t or "") for i, t in rows)
    assert fill_in_middle(documents(spark, [])).count() == 0


def test_cuts_between_words(spark):
    rows = [(i, " ".join(prose(i, 30))) for i in range(40)]
    for row in fill_in_middle(documents(spark, rows), unit="word", plain_percent=0).collect():
        text = rows[row.doc_id][1]
        for at in (row.prefix_chars, row.prefix_chars + row.middle_chars):
            assert at in (0, len(text)) or text[at - 1] == " "


def test_documents_table(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").collect()

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert _sorted(infill_documents(spark, tiny_dir).collect()) == _sorted(
        (*_expected(i, t)[:5], digest(_expected(i, t)[5]), digest(t or "")) for i, t in docs)
