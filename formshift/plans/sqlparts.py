"""Shared fragments of the DuckDB SQL that states each job's result, which tests compare jobs with.

That SQL states each job's result independently of the Spark plan,
in set-based SQL over the same extracts registered as views.
"""

from __future__ import annotations

from collections.abc import Sequence

_DATE_SHAPES = {
    "d/M/yyyy": ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
    "d-MMM-yyyy": ("[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", "%d-%b-%Y"),
    "d-M-yyyy": ("[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%d-%m-%Y"),
    "yyyy-M-d": ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
}
ALL_FORMATS = ("d/M/yyyy", "d-MMM-yyyy", "d-M-yyyy", "yyyy-M-d")
SHORT_FORMATS = ("d/M/yyyy", "d-MMM-yyyy", "yyyy-M-d")


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def one_date(x: str, fmt: str) -> str:
    shape, pattern = _DATE_SHAPES[fmt]
    return f"CASE WHEN regexp_full_match({x}, '{shape}') THEN CAST(try_strptime({x}, '{pattern}') AS DATE) END"


def parse_date(x: str, formats: Sequence[str] = ALL_FORMATS, strip: bool = True) -> str:
    v = strip_ws(x) if strip else x
    return "coalesce(" + ", ".join(one_date(v, f) for f in formats) + ")"


def plain_number(x: str) -> str:
    return f"regexp_full_match({x}, '-?[0-9]+(\\.[0-9]+)?')"


def to_decimal(x: str, p: int = 38, s: int = 10) -> str:
    return f"CASE WHEN {plain_number(f'trim({x})')} THEN CAST(trim({x}) AS DECIMAL({p},{s})) END"


def latest_live(codes: Sequence[str] | None, earliest: bool = False, live: bool = True, extra: str = "") -> str:
    where = ["TRUE"]
    if codes is not None:
        where.append("process_code IN (" + ", ".join(f"'{c}'" for c in codes) + ")")
    if live:
        where.append("trim(status) = '1'")
    if extra:
        where.append(extra)
    direction = "ASC" if earliest else "DESC"
    nulls = "NULLS FIRST" if earliest else "NULLS LAST"
    return (f"(SELECT * FROM (SELECT DISTINCT * FROM forms WHERE {' AND '.join(where)}) "
            f"QUALIFY row_number() OVER (PARTITION BY refid ORDER BY seq {direction}, "
            f"created_on {direction} {nulls}, created_by {direction} {nulls}) = 1)")


CREATORS_MIGRATED = "(SELECT migrated_user_id, min(user_id) AS user_id FROM user_map WHERE is_migrated = 1 GROUP BY 1)"
CREATORS_ANY = "(SELECT migrated_user_id, min(user_id) AS user_id FROM user_map GROUP BY 1)"
FIRST_COMMENT = ("(SELECT DISTINCT ON (comment_id) comment_id, comment_data FROM form_comments "
                 "WHERE is_active = '1' ORDER BY comment_id, id)")
REGISTRY = "(SELECT DISTINCT ref_id FROM work_items)"


def fiscal_year(x: str) -> str:
    return (f"CASE WHEN month({x}) >= 4 THEN CAST(year({x}) AS VARCHAR) || '-' || CAST(year({x}) + 1 AS VARCHAR) "
            f"ELSE CAST(year({x}) - 1 AS VARCHAR) || '-' || CAST(year({x}) AS VARCHAR) END")


def integer_shares(x: str) -> str:
    item = ("CASE WHEN regexp_matches(trim(i), '\\([0-9]+\\)$') "
            "THEN trim(regexp_extract(trim(i), '^(.*)\\(([0-9]+)\\)$', 1)) || '>>' || "
            "regexp_extract(trim(i), '^(.*)\\(([0-9]+)\\)$', 2) || '>>0' ELSE trim(i) END")
    return (f"CASE WHEN {x} IS NULL OR {x} = '' THEN NULL "
            f"WHEN strpos({x}, ',') = 0 AND strpos({x}, '(') = 0 THEN {x} || '>>100>>0' "
            f"ELSE array_to_string(list_transform(string_split({x}, ','), lambda i: {item}), ', ') END")


def lenient_shares(x: str) -> str:
    item = ("trim(split_part(i, '(', 1)) || '>>' || CASE WHEN strpos(i, '(') > 0 "
            "THEN trim(replace(split_part(split_part(i, '(', 2), ')', 1), '%', '')) ELSE '100' END || '>>20>>'")
    return (f"CASE WHEN {x} IS NULL OR {x} = '' THEN NULL "
            f"ELSE array_to_string(list_transform(string_split({x}, ','), lambda i: {item}), ',') END")
