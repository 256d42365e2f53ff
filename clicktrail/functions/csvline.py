"""Splitting one CSV text line into typed raw columns, with Spark expressions.

Landed files are comma-separated, double-quote quoted (a quote inside a quoted
field is doubled) and never break a field across lines, so each line can be
parsed on its own, in parallel, without knowing the rest of its file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.schema import RAW_COLUMNS

# One field: a run of characters other than comma and quote, or quoted
# sections (which may hold commas), starting at the line start or after a
# comma. The lookbehind lets empty fields match, so ",," yields three fields.
# No part gives back what it matched, so a field may be of any length.
_FIELD = r'(?<=^|,)(?:[^,"]++|"[^"]*+(?:"|\z))*+'

# A 32-bit integer literal: optional sign and ASCII digits only.
_INTEGER = r"^[+-]?[0-9]+\z"

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent. No spaces, thousands separators, currency or words.
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Byte-order mark that may open a UTF-8 file.
BOM = "﻿"


def split_csv_line(line: Column | str) -> Column:
    """Field texts of a line as array<string>: quotes resolved, an empty field NULL."""
    c = F.col(line) if isinstance(line, str) else line
    quoted = F.transform(F.regexp_extract_all(c, F.lit(_FIELD), 0), _field_text)
    # Most lines hold no quote, and then every comma ends a field.
    plain = F.transform(F.split(c, ","), lambda text: F.nullif(text, F.lit("")))
    return F.when(c.contains('"'), quoted).otherwise(plain)


def _field_text(raw: Column) -> Column:
    """A field as it stands in the line, with its quotes resolved; '' is NULL."""
    enclosed = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(enclosed, F.nullif(inner, F.lit(""))).when(raw != "", raw)


def parse_csv_fields(fields: Column | str) -> dict[str, Column]:
    """Typed raw columns from split fields, plus a '_malformed' flag.

    Fields bind by position; missing fields are NULL and surplus fields are
    dropped. An empty field is NULL. duration_sec must be a 32-bit integer
    literal and price a decimal number; anything else becomes NULL. A line is
    malformed when it has other than nine fields or a non-empty number field
    that does not parse.
    """
    arr = F.col(fields) if isinstance(fields, str) else fields
    out = {name: F.get(arr, F.lit(i)) for i, name in enumerate(RAW_COLUMNS)}
    dur_txt, price_txt = out["duration_sec"], out["price"]
    out["duration_sec"] = F.when(dur_txt.rlike(_INTEGER), dur_txt.try_cast("int"))
    out["price"] = F.when(price_txt.rlike(_DECIMAL), price_txt.try_cast("double"))
    bad_duration = dur_txt.isNotNull() & out["duration_sec"].isNull()
    bad_price = price_txt.isNotNull() & out["price"].isNull()
    out["_malformed"] = (F.size(arr) != len(RAW_COLUMNS)) | bad_duration | bad_price
    return out
