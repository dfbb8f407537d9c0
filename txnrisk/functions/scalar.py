"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(x, d) -> Column:
    """Floating-point division with IEEE rules on a zero denominator.

    ``x / 0`` is +inf or -inf by the sign of ``x``, ``0 / 0`` is NULL, and a
    NULL operand gives NULL.  Safe under ANSI mode, where plain ``/`` raises.
    """
    x, d = _col(x), _col(d)
    return (F.when(d == 0, F.when(x > 0, F.lit(_INF)).when(x < 0, F.lit(-_INF)))
            .otherwise(x.cast("double") / d.cast("double")))


def domain_first(c) -> Column:
    """Text before the first dot (the whole text when it has none); NULL stays NULL."""
    return F.substring_index(_col(c), ".", 1)


def domain_rest(c) -> Column:
    """Text after the first dot, or '' when there is no dot; NULL stays NULL.

    No trimming or case folding: 'Ab.x ' gives 'x '.
    """
    c = _col(c)
    dot = F.instr(c, ".")
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(dot > 0, c.substr(dot + 1, F.length(c)))
            .otherwise(F.lit("")))
