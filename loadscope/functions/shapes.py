"""Query shapes: query text with its literals masked.

Two executions of the same statement with different constants share a shape,
so shapes group the workload by statement rather than by exact text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single-quoted literal: a quote through the next quote.
QUOTED_LITERAL = r"'[^']*'"
# A maximal run of digits not directly after a letter, digit or underscore.
FREE_NUMBER = r"(?<![\p{L}0-9_])[0-9]+"
WHITE_SPACE_RUN = r"\s+"


def query_shape(text) -> Column:
    """Shape of a query text.

    In order: each quoted literal becomes ``?`` (an unmatched quote stays),
    each free number becomes ``?``, runs of white space become one space, the
    ends are trimmed and letters are lower-cased.
    """
    t = F.col(text) if isinstance(text, str) else text
    t = F.regexp_replace(t, QUOTED_LITERAL, "?")
    t = F.regexp_replace(t, FREE_NUMBER, "?")
    t = F.regexp_replace(t, WHITE_SPACE_RUN, " ")
    t = F.regexp_replace(t, r"^ | $", "")
    return F.lower(t)
