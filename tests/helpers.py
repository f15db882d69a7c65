"""Shared comparisons for the tests."""

import datetime as dt
import json
import math
from collections import Counter

from orderlake.operators.models import MODEL_COLUMNS


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def dict_rows(df):
    return [r.asDict() for r in df.collect()]


def records_by_model(df):
    """(model, record) rows -> {model: Counter of value tuples}, total_sales as float."""
    out = {}
    for r in df.collect():
        rec = json.loads(r.record)
        assert list(rec) == list(MODEL_COLUMNS[r.model])
        vals = tuple(rec[c] for c in MODEL_COLUMNS[r.model])
        if r.model == "sales_per_product":
            vals = (vals[0], None if vals[1] is None else float(vals[1]))
        out.setdefault(r.model, Counter())[vals] += 1
    return out


def same_sales(got, exp):
    """Compare (product, total) multisets with a relative 1e-9 tolerance on totals."""
    g = {k: v for (k, v) in got}
    e = {k: v for (k, v) in exp}
    assert set(g) == set(e)
    for k in e:
        if e[k] is None:
            assert g[k] is None, k
        else:
            assert g[k] is not None and math.isclose(float(g[k]), e[k], rel_tol=1e-9, abs_tol=1e-9), k


def assert_models(got: dict, exp: dict):
    for name in MODEL_COLUMNS:
        if name == "sales_per_product":
            same_sales(list(got.get(name, Counter()).elements()), exp[name])
        else:
            assert got.get(name, Counter()) == Counter(exp[name]), name


def norm(v):
    """A value in a form that compares across engines: numbers, also as text, and UTC instants."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, str):
        try:
            f = float(v)
            if not math.isnan(f) and any(ch.isdigit() for ch in v):
                return ("num", f)
        except ValueError:
            pass
    return v


def rounded(row):
    """Numbers to a relative 1e-9."""
    return tuple(("num", float(f"{x[1]:.9e}")) if isinstance(x, tuple) and len(x) == 2 and x[0] == "num" else x
                 for x in row)
