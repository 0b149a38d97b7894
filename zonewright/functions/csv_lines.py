"""Parsing for CSV lines whose field count is not known in advance.

``from_csv`` requires a fixed schema, pads short lines and repairs malformed quoting, so it cannot identify
the lines to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonewright.functions.text import null_if_empty

# A field and its trailing comma. Possessive quantifiers keep matching linear and avoid stack overflow on long lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+),'


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return null_if_empty(F.when(field.startswith('"'), unquoted).otherwise(field))


def csv_fields(line: Column | str) -> Column:
    """Split a CSV line into an array, with empty fields as null. Return null if the quoting is malformed.

    Quotes are optional, embedded quotes are escaped by doubling, backslashes are literal and nothing is trimmed.
    """
    terminated_line = F.concat(line, F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN), 1), _unquote
    )
    return F.when(terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"), fields)
