"""Scoring with a linear or logistic model trained elsewhere and given as weight rows.

A model is a small table ``(field, level, weight)``: the row with field
``(intercept)``, one row per numeric field (level null) and one row per level
of a categorical field. Scoring compiles the rows into a single column
expression, so it runs inside whole-stage code generation with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "(intercept)"


def linear_term(terms: list[tuple[str, str | None, float]], columns: list[str],
                normalize_level=None) -> tuple[Column, list[str], list[str]]:
    """The linear predictor of a model, with its numeric and categorical input fields.

    ``normalize_level`` maps a category column (and each level) before they
    are compared, e.g. trimming and lower-casing. A category value with no
    matching level adds nothing.
    """
    norm = normalize_level or (lambda c: c)
    z = None
    numeric, categorical = [], []
    # Sum in a fixed natural order (intercept, numeric fields in column order,
    # then category levels) so that equal scores round the same way everywhere.
    position = {c: i for i, c in enumerate(columns)}
    terms = sorted(terms, key=lambda t: (t[0] != INTERCEPT, t[1] is not None,
                                         position.get(t[0], -1), t[1] or ""))
    for field, level, weight in terms:
        if field == INTERCEPT:
            z = F.lit(float(weight)) if z is None else z + F.lit(float(weight))
        elif level is None:
            if field not in columns:
                raise ValueError(f"model field {field!r} is not a column of the input")
            numeric.append(field)
            part = F.col(field).cast("double") * F.lit(float(weight))
            z = part if z is None else z + part
        else:
            if field not in columns:
                raise ValueError(f"model field {field!r} is not a column of the input")
            if field not in categorical:
                categorical.append(field)
            hit = norm(F.col(field)) == norm(F.lit(level))
            part = F.when(hit, F.lit(float(weight))).otherwise(F.lit(0.0))
            z = part if z is None else z + part
    return (F.lit(0.0) if z is None else z), numeric, categorical


def score_logistic(df: DataFrame, terms: list[tuple[str, str | None, float]],
                   normalize_level=None, cutoff: float = 0.5) -> DataFrame:
    """Adds ``probability = 1 / (1 + exp(-z))`` and ``predicted`` (1 above ``cutoff``).

    A row with a null in any model field gets null for both.
    """
    z, numeric, categorical = linear_term(terms, df.columns, normalize_level)
    complete = F.lit(True)
    for c in numeric + categorical:
        complete = complete & F.col(c).isNotNull()
    prob = F.when(complete, 1.0 / (1.0 + F.exp(-z)))
    return (df.withColumn("probability", prob)
              .withColumn("predicted", F.when(F.col("probability").isNotNull(),
                                              (F.col("probability") > cutoff).cast("int"))))


def model_rows(model: DataFrame) -> list[tuple[str, str | None, float]]:
    """The (field, level, weight) rows of a model table, distinct; a model is small."""
    return [(r.field, r.level, r.weight)
            for r in model.select("field", "level", "weight").distinct().collect()]
