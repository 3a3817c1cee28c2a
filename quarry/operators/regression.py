"""Ordinary least squares from matrix sums that tasks compute side by side."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.profiling import present

COEFFICIENTS = "term string, coefficient double, std_error double, t_value double, n_rows bigint"
SUMS = "i int, j int, total double"


def least_squares(df: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """Effect of each column on ``target``, all others held equal, with its standard error.

    Rows with a missing value are left out.  Each task multiplies its rows into
    one small matrix; the sum of these decides everything, whatever the row
    order.  Columns are first centred and scaled, which keeps the digits.  Where
    the rows don't determine all coefficients, the three values are NULL; with
    as many rows as coefficients the errors alone are.
    """
    names = [*columns, target]
    values = df.select(*[present(df, c).cast("double").alias(f"c{i}") for i, c in enumerate(names)]).dropna()
    stats = values.agg(F.count("*"), *[f(c) for f in (F.avg, F.stddev_pop) for c in values.columns]).first()
    n, width = stats[0], len(names)
    centre = np.array([v or 0.0 for v in stats[1:width + 1]])
    scale = np.array([v or 0.0 for v in stats[width + 1:]])
    terms = ["intercept", *columns]
    varies = scale > 1e-12 * np.abs(centre)
    coefficient = error = [None] * len(terms)
    if n >= len(terms) and varies[:-1].all():
        scale = np.where(varies, scale, 1.0)

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width, width))
            for batch in batches:
                x = (np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1) - centre) / scale
                total += x.T @ x
            i, j = np.indices(total.shape, "int32")
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (i, j, total)], ["i", "j", "total"])

        both = np.zeros((width, width))
        for row in values.mapInArrow(products, SUMS).groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
            both[row.i, row.j] = row.total
        own, cross = both[:-1, :-1], both[:-1, -1]
        if np.linalg.matrix_rank(own / n, tol=1e-10, hermitian=True) == len(columns):
            inverse = np.linalg.inv(own)
            slopes = inverse @ cross
            coefficient = slopes * scale[-1] / scale[:-1]
            coefficient = [float(centre[-1] - coefficient @ centre[:-1]), *map(float, coefficient)]
            if n > len(terms):
                residual = max(both[-1, -1] - slopes @ cross, 0.0) * scale[-1] ** 2 / (n - len(terms))
                spread = inverse / np.outer(scale[:-1], scale[:-1])
                variances = [1 / n + centre[:-1] @ spread @ centre[:-1], *np.diag(spread)]
                error = [float(np.sqrt(residual * v)) for v in variances]
    rows = [(t, c, e, c / e if c is not None and e else None, n) for t, c, e in zip(terms, coefficient, error)]
    return df.sparkSession.createDataFrame(rows, COEFFICIENTS)
