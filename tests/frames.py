"""Order-insensitive comparison of query results from Spark and DuckDB."""

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else x)
                 for x in row)


def rows_of(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def assert_same_rows(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel: float = 1e-6):
    cols = list(spark_pdf.columns)
    assert sorted(cols) == sorted(ref_pdf.columns), (cols, list(ref_pdf.columns))
    a, b = rows_of(spark_pdf, cols), rows_of(ref_pdf, cols)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            numeric = all(isinstance(z, (int, float)) and not isinstance(z, bool) for z in (x, y))
            if numeric and (isinstance(x, float) or isinstance(y, float)):
                assert x is not None and y is not None, (ra, rb)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
