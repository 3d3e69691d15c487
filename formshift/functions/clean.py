"""Column-level cleaning expressions for legacy form values.

Every helper returns a native Spark ``Column`` so that cleaning stays inside
whole-stage code generation; none of them runs Python per row.  Legacy
extracts store everything as text, so the helpers are careful about blank
strings, padding and case before they cast.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date spellings seen in legacy text fields, tried in this order.
DATE_FORMATS = ("d/M/yyyy", "d-MMM-yyyy", "d-M-yyyy", "yyyy-M-d")
# The shorter list some jobs use (no d-M-yyyy).
DATE_FORMATS_SHORT = ("d/M/yyyy", "d-MMM-yyyy", "yyyy-M-d")

# Month number as text to English month name.
MONTH_NAMES = {
    "1": "January", "2": "February", "3": "March", "4": "April",
    "5": "May", "6": "June", "7": "July", "8": "August",
    "9": "September", "10": "October", "11": "November", "12": "December",
}

PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
ALL_DIGITS = r"^[0-9]+\z"
# White space as Python's str.split() sees it: ASCII space and controls,
# the information separators, NEL and every Unicode space separator.
WORD_SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def blank_to_null(c: str | Column, strip: bool = False) -> Column:
    c = col_of(c)
    return F.nullif(strip_ws(c) if strip else c, F.lit(""))


def is_plain_number(c: str | Column) -> Column:
    """True when text is an optional minus, digits and optional fraction."""
    return col_of(c).rlike(PLAIN_NUMBER)


def parse_date(c: str | Column, formats: Iterable[str] = DATE_FORMATS, strip: bool = True) -> Column:
    """First format that reads the whole text as a valid date, else NULL."""
    c = _short_numbers(strip_ws(c) if strip else col_of(c))
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def _short_numbers(c: Column) -> Column:
    """NULL where a day or month has three digits or more, which the date parser would let pass."""
    return F.when(~c.rlike(r"^0[0-9]{2}[/-]|[/-][0-9]{3}[/-]"), c)


def matched_format(c: str | Column, formats: Iterable[str] = DATE_FORMATS, strip: bool = True) -> Column:
    """Name of the first format that fits, else NULL."""
    c = _short_numbers(strip_ws(c) if strip else col_of(c))
    expr = None
    for f in formats:
        hit = F.try_to_date(c, f).isNotNull()
        expr = F.when(hit, F.lit(f)) if expr is None else expr.when(hit, F.lit(f))
    return expr


def strict_date(c: str | Column, fmt: str = "d/M/yyyy") -> Column:
    """Date read with one format and no trimming; NULL when it does not fit."""
    return F.try_to_date(_short_numbers(col_of(c)), fmt)


def to_flag(c: str | Column, true_value: str = "YES", strip: bool = True,
            fold_case: bool = True, whitespace: bool = False) -> Column:
    """1 when the value matches ``true_value`` after optional trim and upper-casing, else 0."""
    c = col_of(c)
    if strip:
        c = strip_ws(c) if whitespace else F.trim(c)
    if fold_case:
        c = F.upper(c)
        true_value = true_value.upper()
    return F.when(c == F.lit(true_value), F.lit(1)).otherwise(F.lit(0))


# Three-way answers and their codes.
YES_NO_NA = {"YES": 1, "NO": 0, "NA": 2}


def to_tristate(c: str | Column, codes: Mapping[str, int] = YES_NO_NA) -> Column:
    """Trimmed, upper-cased answer to its code; anything else NULL."""
    v = F.upper(F.trim(col_of(c)))
    expr = None
    for k, code in codes.items():
        expr = F.when(v == F.lit(k), F.lit(code)) if expr is None else expr.when(v == F.lit(k), F.lit(code))
    return expr


def decode(c: str | Column, mapping: Mapping, default=None, keep_original: bool = False) -> Column:
    """Code to label or id through a literal map; a miss gives ``default`` or the input."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    c = col_of(c)
    hit = F.try_element_at(m, c)
    if keep_original:
        return F.coalesce(hit, c)
    if default is not None:
        return F.coalesce(hit, F.lit(default))
    return hit


def canonicalize(c: str | Column, values: Mapping[str, str] | None = None, null_values: Iterable[str] = (),
                 keep_other: bool = False) -> Column:
    """Recase answers to their canonical spelling after trim and upper-casing.

    ``values`` maps upper-cased answers to their spelling (YES/NO/NA by
    default); ``null_values`` become NULL; other text passes through trimmed
    when ``keep_other`` is set, else becomes NULL.
    """
    values = values or {"YES": "Yes", "NO": "No", "NA": "NA"}
    v = F.trim(col_of(c))
    up = F.upper(v)
    expr = None
    for raw in null_values:
        cond = v == F.lit(raw)
        expr = F.when(cond, F.lit(None).cast("string")) if expr is None else expr.when(cond, F.lit(None))
    for raw, spelled in values.items():
        cond = up == F.lit(raw.upper())
        expr = F.when(cond, F.lit(spelled)) if expr is None else expr.when(cond, F.lit(spelled))
    return expr.otherwise(v) if keep_other else expr


def filled_flag(c: str | Column, filled: int = 0, empty: int = 1) -> Column:
    """``filled`` when the text is non-NULL and non-empty, else ``empty`` (a 'not applicable' tick)."""
    v = col_of(c)
    return F.when(v.isNotNull() & (v != F.lit("")), F.lit(filled)).otherwise(F.lit(empty))


def canonicalize_yes_no(c: str | Column) -> Column:
    """Recase YES/NO/NA answers to Yes/No/NA after trim; other text NULL."""
    v = F.upper(F.trim(col_of(c)))
    return (F.when(v == "YES", F.lit("Yes")).when(v == "NO", F.lit("No"))
            .when(v == "NA", F.lit("NA")))


def to_decimal(c: str | Column, precision: int = 38, scale: int = 10) -> Column:
    """Plain number text to decimal (rounding half up); blanks, non-numbers and numbers too long give NULL."""
    v = F.trim(col_of(c))
    return F.when(is_plain_number(v), v.try_cast(f"decimal({precision},{scale})"))


def bad_number(c: str | Column, precision: int = 38, scale: int = 10) -> Column:
    """True when text is non-blank and not a plain number that fits the type (the quarantine rule)."""
    v = F.trim(col_of(c))
    return F.coalesce((v != F.lit("")) & to_decimal(v, precision, scale).isNull(), F.lit(False))


def to_int_if_digits(c: str | Column, strip: bool = False) -> Column:
    v = F.trim(col_of(c)) if strip else col_of(c)
    return F.when(v.rlike(ALL_DIGITS), v.try_cast("int"))


def extract_number(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """First ``digits[.digits]`` in free text as a decimal, else NULL."""
    hit = F.regexp_substr(col_of(c), F.lit(r"[0-9]+(\.[0-9]+)?"))
    return hit.try_cast(f"decimal({precision},{scale})")


def fiscal_year(c: str | Column, start_month: int = 4, fallback: str | None = None) -> Column:
    """'Y-(Y+1)' from the start month onwards, else '(Y-1)-Y'.

    Takes a timestamp or its text (``yyyy-MM-dd HH:mm:ss[.SSSSSS]``); text
    that does not read as one gives ``fallback`` (NULL by default, 'NA' in
    some jobs).
    """
    d = col_of(c).try_cast("timestamp_ntz")
    y = F.year(d)
    start = F.when(F.month(d) >= start_month, y).otherwise(y - 1)
    fy = F.concat(start.cast("string"), F.lit("-"), (start + 1).cast("string"))
    return fy if fallback is None else F.coalesce(fy, F.lit(fallback))


def month_name(c: str | Column) -> Column:
    return decode(c, MONTH_NAMES)


def split_names(c: str | Column) -> tuple[Column, Column, Column]:
    """First, middle and last name from white-space separated words; missing parts ''."""
    words = F.filter(F.split(F.coalesce(col_of(c), F.lit("")), WORD_SPACE + "+"), lambda w: w != F.lit(""))
    n = F.size(words)
    first = F.coalesce(F.try_element_at(words, F.lit(1)), F.lit(""))
    last = F.when(n >= 2, F.element_at(words, -1)).otherwise(F.lit(""))
    middle = F.when(n >= 3, F.array_join(F.slice(words, 2, n - 2), " ")).otherwise(F.lit(""))
    return first, middle, last


def recode_shares_lenient(c: str | Column) -> Column:
    """'A (60%), B' to 'A>>60>>20>>,B>>100>>20>>'; NULL or '' gives NULL."""
    c = col_of(c)
    items = F.split(c, ",", -1)

    def one(item: Column) -> Column:
        has_paren = F.instr(item, "(") > 0
        name = F.trim(F.split_part(item, F.lit("("), F.lit(1)))
        inside = F.split_part(F.split_part(item, F.lit("("), F.lit(2)), F.lit(")"), F.lit(1))
        pct = F.when(has_paren, F.trim(F.replace(inside, F.lit("%"), F.lit("")))).otherwise(F.lit("100"))
        return F.concat(name, F.lit(">>"), pct, F.lit(">>20>>"))

    return F.when(F.nullif(c, F.lit("")).isNotNull(), F.array_join(F.transform(items, one), ","))


_SHARE_ITEM = r"^(.*)\(([0-9]+)\)\z"


def recode_shares_integer(c: str | Column) -> Column:
    """'A(60),B(40)' to 'A>>60>>0, B>>40>>0'; a single name gets '>>100>>0'."""
    c = col_of(c)
    single = (F.instr(c, ",") == 0) & (F.instr(c, "(") == 0)
    items = F.transform(F.split(c, ",", -1), lambda i: F.trim(i))
    recoded = F.transform(
        items,
        lambda i: F.when(i.rlike(_SHARE_ITEM),
                         F.concat(F.trim(F.regexp_extract(i, _SHARE_ITEM, 1)), F.lit(">>"),
                                  F.regexp_extract(i, _SHARE_ITEM, 2), F.lit(">>0")))
        .otherwise(i))
    return (F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("string"))
            .when(single, F.concat(c, F.lit(">>100>>0")))
            .otherwise(F.array_join(recoded, ", ")))


def clean_text(c: str | Column) -> Column:
    """Underscores to spaces, then leading and trailing spaces removed."""
    return F.trim(F.replace(col_of(c), F.lit("_"), F.lit(" ")))
