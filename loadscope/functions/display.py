"""Dashboard display rules: severity colours and rounded tile values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal digits that a double holds; rounding to more places changes nothing.
MAX_DIGITS = 17


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def severity(value, warning, critical) -> Column:
    """'critical' above ``critical``, 'warning' above ``warning``, else 'ok'.

    Comparisons are strict, so a value equal to a threshold stays below it.
    A null value gives a null severity.  Thresholds may be columns (read from
    a rules table) or numbers.
    """
    v = _col(value)
    return (
        F.when(v > _lit(critical), "critical")
        .when(v > _lit(warning), "warning")
        .when(v.isNotNull(), "ok")
    )


def display_value(value, decimals) -> Column:
    """``value`` rounded half away from zero to ``decimals`` places.

    ``decimals`` may be a column, as display precision comes from a rules
    table; Spark's ``round`` needs a constant scale, so each precision gets its
    own branch.  Negative places round to tens, hundreds and so on.  Without a
    rule (null) there is no display value.
    """
    v = _col(value)
    if not isinstance(decimals, Column):
        return F.round(v, int(decimals))
    step = F.pow(F.lit(10.0), -decimals)
    result = F.when(decimals < 0, F.round(v / step) * step)
    for places in range(MAX_DIGITS):
        result = result.when(decimals == places, F.round(v, places))
    return result.when(decimals.isNotNull(), v)
