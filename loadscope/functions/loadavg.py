"""Parsing of the kernel's load-average line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One load figure: an optional minus sign, digits, and optionally a point and digits.
LOAD_FIGURE = r"^-?[0-9]+(\.[0-9]+)?$"


def parse_loadavg(line) -> Column:
    """Struct of ``load_avg_1m``, ``load_avg_5m``, ``load_avg_15m`` and ``is_valid``.

    The line (``"4.32 4.13 4.06 24/990 1617338"``) is trimmed of white space
    at both ends, including newlines, and split on runs of white space.  It is
    valid when it has at least three fields and each of the first three is a
    plain decimal number; fields after the third are ignored.  Invalid lines
    get null loads.
    """
    text = F.col(line) if isinstance(line, str) else line
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    parts = F.split(trimmed, r"\s+")
    figures = [F.get(parts, i) for i in range(3)]
    valid = F.coalesce(
        (F.size(parts) >= 3) & figures[0].rlike(LOAD_FIGURE) & figures[1].rlike(LOAD_FIGURE) & figures[2].rlike(LOAD_FIGURE),
        F.lit(False),
    )
    loads = [F.when(valid, f.cast("double")) for f in figures]
    return F.struct(
        loads[0].alias("load_avg_1m"),
        loads[1].alias("load_avg_5m"),
        loads[2].alias("load_avg_15m"),
        valid.alias("is_valid"),
    )
