"""Text clean-up for categorical columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_label(c: Column | str) -> Column:
    """Trim surrounding white space and upper-case (Unicode-aware); empty text becomes NULL.

    'Café', ' CAFÉ ' and 'café' all become 'CAFÉ'.
    """
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(F.length(trimmed) > 0, F.upper(trimmed))


def is_json(text: Column) -> Column:
    """Whether a text is one JSON value, with white space around it at most; NULL is not.

    Spark's parser stops after the first value, so the text is read once as the element of an
    array and once as the value of an object: nothing can follow it in both. Repeated keys are
    allowed; single quotes and NaN are not.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "bad"}

    def fits(before: str, after: str) -> Column:
        read = F.from_json(F.concat(F.lit(before), text, F.lit(after)), "b STRING, bad STRING", options)
        return read.isNotNull() & read["bad"].isNull()

    return F.coalesce(fits('{"b":[', ']}') & fits('{"b":{"b":', '}}'), F.lit(False))
