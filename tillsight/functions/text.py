"""Text helpers: label matching keys and CSV field splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field starts at the line start or after a comma. It is either a quoted
# field (doubled quotes inside; a quote left open runs to the line end) or a
# run of characters up to the next comma.
# Possessive repeats keep the matcher from recursing, however long a field is.
_CSV_FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+(?:"|\z)|[^,]*)'
# What a quoted field holds, whatever the characters: carriage returns and line separators too.
_CSV_QUOTED = r'^"([^"]*+(?:""[^"]*+)*+)'


def strip_space(text) -> Column:
    """Text with white space (Unicode rules) removed at both ends."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def match_key(text) -> Column:
    """Text with white space removed at both ends, lower-cased (Unicode rules)."""
    return F.lower(strip_space(text))


def csv_fields(line) -> Column:
    """Split one CSV line into its raw fields (quotes still on).

    An empty line gives an empty array; ``a,,b`` gives three fields.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line == "", F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(line, F.lit(_CSV_FIELD), 1)
    )


def csv_unquote(field) -> Column:
    """Value of one raw CSV field: quotes removed, doubled quotes undone.

    A field that opens with a quote loses it and its closing quote (if any);
    an empty field and a quoted empty field (``""``) give null.
    """
    field = F.col(field) if isinstance(field, str) else field
    inner = F.regexp_replace(F.regexp_extract(field, _CSV_QUOTED, 1), '""', '"')
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))
