"""Text forms of numbers for delimited exports.

Doubles print as the shortest decimal that reads back to the same value, laid
out the way the answer files have always been written: plain with at least one
decimal digit for magnitudes in [1e-3, 1e7) (``0.1``, ``20.0``), otherwise one
digit, a fraction and an exponent (``1.0E-4``, ``1.2345678E7``).  Spark's own
double-to-text cast can print a longer form on older Java runtimes, so Arrow
casts each batch as a whole and only the rare values outside that range are
laid out one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def double_text(c: Column) -> Column:
    """Column of doubles as text; nulls stay null."""

    # Defined here so that workers receive the function itself and do not need this package.
    @F.arrow_udf("string")
    def text(values: pa.Array) -> pa.Array:
        digits = values.cast(pa.string())
        plain = pc.if_else(pc.match_substring(digits, "."), digits, pc.binary_join_element_wise(digits, ".0", ""))
        size = pc.abs(values)
        usual = pc.or_(pc.equal(size, 0.0), pc.and_(pc.greater_equal(size, 1e-3), pc.less(size, 1e7)))
        other = pc.invert(pc.fill_null(usual, True))
        names = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
        rest = [np.format_float_scientific(v, trim="0", exp_digits=1) for v in values.filter(other).to_pylist()]
        rest = [names.get(t) or t.replace("e+", "E").replace("e", "E") for t in rest]
        return pc.replace_with_mask(plain, other, pa.array(rest, pa.string()))

    return text(c)


def delimited_text(df, columns, sep: str = ",") -> Column:
    """The listed columns of ``df`` joined by ``sep``; doubles in shortest form, null as 'null'."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parts = []
    for c in columns:
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            parts.append(double_text(F.col(c).cast("double")))
        else:
            parts.append(F.col(c).cast("string"))
    return F.array_join(F.array(*parts), sep, "null")
