from __future__ import annotations

import random

from formshift.llm import near_dedup
from formshift.llm.components import components
from formshift.llm.near_dedup import find_near_duplicates, one_of_each
from formshift.llm.tables import ROW, keep_numbered
from tests.llm.rows import documents, odd_texts, prose


def _set(text):
    words = (text or "").encode().lower().split()
    width = min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def _brute(rows):
    sets, group = [_set(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(i for (i, _), h in zip(rows, group, strict=True) if h == g) for g in set(group)}
    return sorted((i, len(s), least[g], i == least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))


def _copies(count, edits):
    """Copies of one text with some words changed each, and texts of their own between them."""
    pick, base, rows = random.Random(4), prose(1, 120), []
    for i in range(count):
        words = list(base)
        for _ in range(pick.randrange(edits)):
            words[pick.randrange(len(words))] = f"x{pick.randrange(10**6)}"
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(prose(100 + i, 40)))]
    return rows


def _found(spark, rows):
    found = find_near_duplicates(keep_numbered(documents(spark, rows).select("doc_id", "text"), "rows"))
    return sorted(tuple(r)[1:] for r in found.collect())


def test_equals_brute_force(spark):
    rows = _copies(60, 7) + [(i + 1000, t) for i, t in odd_texts() if i not in (None, 4)] + [
        (2001, "a b c"), (2002, "A  B\tc"), (2003, "a b"), (2004, "É a b c d e"), (2005, "é a b c d e")]
    assert _found(spark, rows) == _brute(rows)


def test_regions_larger_than_a_task(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    rows = _copies(120, 9)
    assert _found(spark, rows) == _brute(rows)


def _with_boilerplate(count, pairs):
    """Texts that share 100 of their 160 words, and so are 0.44 alike; ``pairs`` of them are near copies of another."""
    shared, pick, rows = " ".join(prose(7, 100)), random.Random(8), []
    for i in range(count):
        own = [f"o{i}x{j}" for j in range(60)]
        rows.append((i, f"{shared} {' '.join(own)}"))
        if i < pairs:
            for _ in range(4):
                own[pick.randrange(60)] = "changed"
            rows.append((i + 100_000, f"{shared} {' '.join(own)}"))
    return rows


def test_boilerplate_makes_no_large_region(spark, monkeypatch):
    sizes, confirm = [], near_dedup._sized

    def sized(regions, classes):
        out = confirm(regions, classes)
        sizes.append(out.agg({"size": "max"}).first()[0] or 0)
        return out

    monkeypatch.setattr(near_dedup, "_sized", sized)
    rows = _with_boilerplate(1500, 150)
    found = dict((doc_id, component) for doc_id, _, component, _ in _found(spark, rows))
    assert sizes[0] > 1000 and sizes[-1] < 10
    alike = [i for i in range(150) if 100 * len(_set(rows[2 * i][1]) & _set(rows[2 * i + 1][1]))
             >= 75 * len(_set(rows[2 * i][1]) | _set(rows[2 * i + 1][1]))]
    assert len(alike) > 60
    assert sum(found[i + 100_000] == i for i in alike) >= 0.98 * len(alike)
    assert all(found[i] == i for i in range(1500))


def test_very_long_texts_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    rows = _copies(30, 7)
    assert _found(spark, rows) == _brute(rows)


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, odd_texts(), "kept node component_id signature")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:3]) for r in kept.collect()) == [
        (0, ""), (1, ""), (2, ""), (3, " \t\n"), (4, "one"), (5, prose(9, 1)[0][:3]), (6, "Ünï")]
    assert one_of_each(documents(spark, [])).count() == 0


def test_components_of_paths_rings_and_stars(spark):
    path = [(i, i + 1) for i in range(40)]
    links = [*path, (100, 103), (103, 101), (101, 102), (102, 100), *[(300, i) for i in range(200, 240)], (7, 7), (1, 0)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 104)} | {i: 200 for i in [*range(200, 240), 300]}
    assert ROW not in found
