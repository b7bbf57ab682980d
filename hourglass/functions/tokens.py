"""Word tokens of text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
# A no-break space (U+00A0) is deliberately not a separator.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def tokens(line: Column) -> Column:
    """Lower-cased (Unicode default mapping) white-space-separated tokens; empty tokens dropped.

    Punctuation stays part of its token.  A null line gives null (no tokens).
    """
    return F.filter(F.split(F.lower(line), WHITESPACE_RUN), lambda t: t != F.lit(""))
