"""Text column functions: whitespace, tokens, numbers written as text, LIKE."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.split() and str.strip() treat as whitespace:
# Unicode White_Space plus the separators U+001C to U+001F.  Written as a
# regex character class body that Java (Spark) and RE2 (DuckDB) both accept.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
TOKEN_PATTERN = f"[^{WHITESPACE_CLASS}]+"
EDGE_WHITESPACE_PATTERN = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
ASCII_WHITESPACE_PATTERN = r"[ \t\n\x{0C}\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip Unicode whitespace from both ends (Spark's ``trim`` strips only spaces)."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE_PATTERN, "")


def tokenize(c: Column | str) -> Column:
    """Split text into maximal runs of non-whitespace characters.

    Case, punctuation and accents are kept; empty or all-space text gives an
    empty array and null text a null array.
    """
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def clean_number(c: Column | str, missing: tuple[str, ...] = ("—",)) -> Column:
    """Integer written with thousands commas -> bigint.

    Markers such as the dash, any text that is not an integer after the
    commas are removed, and a true 0 all become null.
    """
    raw = F.regexp_replace(_col(c), ",", "")
    if missing:
        raw = F.when(raw.isin(*missing), F.lit(None)).otherwise(raw)
    value = raw.try_cast("bigint")
    return F.when(value != 0, value)


def scale_round(c: Column | str, factor: float = 0.001, digits: int = 2) -> Column:
    """Multiply by ``factor`` and round to ``digits`` places, ties to even on the double.

    Matches NumPy's ``round(x * factor, digits)``: the product is scaled by
    10**digits, rounded half-to-even with ``rint`` and scaled back.
    """
    scale = 10.0**digits
    return F.rint(_col(c).cast("double") * F.lit(factor) * F.lit(scale)) / F.lit(scale)


def format_amount(c: Column | str, unit: str = "$") -> Column:
    """Display a metric with two decimals and a unit, e.g. ``$12.50``; decimals of any size stay exact."""
    return F.concat(F.lit(unit), _col(c).cast("decimal(38,2)").cast("string"))


def concat_text(*parts: Column | str) -> Column:
    """SQL ``||``: concatenation that is null when any part is null."""
    return F.concat(*[_col(p) for p in parts])


def _fold_ascii_upper(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def like_ascii_ci(c: Column | str, pattern: str) -> Column:
    """SQL LIKE that ignores the case of A-Z only; other letters must match exactly.

    ``%`` and ``_`` are wildcards, every other character (brackets included)
    is literal, and the whole value must match.
    """
    escaped = pattern.replace("\\", "\\\\")
    folded = "".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in escaped)
    return _fold_ascii_upper(_col(c)).like(folded)


def split_ascii_ws(c: Column | str) -> Column:
    """Split on ASCII whitespace, dropping empty pieces (HTML class lists)."""
    parts = F.split(_col(c), ASCII_WHITESPACE_PATTERN)
    return F.filter(parts, lambda x: x != "")
