"""Pairwise sums over a field of competitors, in time linear in the field size.

For each member with strength ``s``, ratings need the sum of ``1 / (s + t)`` over all strengths
``t`` in the field. Strengths are grouped into narrow buckets. With ``t = c * (1 + u)`` around a
bucket's centre ``c``, the term expands to a geometric series::

    1 / (s + t) = 1 / (s + c) * sum over k of (-c / (s + c)) ** k * u ** k

Each bucket can therefore be summarised by the power sums of its ``u`` values, which are ordinary
aggregates. Since ``|u| < 0.065``, thirteen terms are accurate to double precision.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from laplake.operators.joins import join_lookup

_BANDS_PER_LOG_UNIT = 8
_TERMS = 13


def with_field_terms(
    members: DataFrame, keys: Sequence[str], strength_col: str
) -> DataFrame:
    """Return one row per member and bucket in its field, with the partial sum in ``term``.

    Summing ``term`` per member gives its pairwise sum, including the self-pair. Strengths must be
    positive.
    """
    centre = (
        f"exp(rint(ln({strength_col}) * {_BANDS_PER_LOG_UNIT}) / {_BANDS_PER_LOG_UNIT})"
    )
    moment_cols = [f"_moment{power}" for power in range(_TERMS)]
    buckets = (
        members.withColumn("_centre", expr(centre))
        .groupBy(*keys, "_centre")
        .agg(
            *[
                expr(f"sum(pow({strength_col} / _centre - 1, {power})) AS {name}")
                for power, name in enumerate(moment_cols)
            ]
        )
    )
    series = moment_cols[-1]
    for name in reversed(moment_cols[:-1]):
        series = f"({name} - _centre / ({strength_col} + _centre) * {series})"
    term = f"{series} / ({strength_col} + _centre) AS term"
    return join_lookup(members, buckets, keys).selectExpr(*members.columns, term)
