"""Plain-Python versions of the feed rules, used as brute-force oracles in tests.

They work on small inputs collected from the test tables, one file at a time.
"""

from __future__ import annotations

import re

REQUIRED = ["client_id", "client_name", "order_id", "product_id", "product_description",
            "product_price", "product_ccf", "product_volume", "point_of_sale_channel", "status"]
MANDATORY = ["client_id", "order_id", "product_id", "product_price", "status"]
STAGING = REQUIRED + ["note"]
CANDIDATES = [",", ";", "|", "\t", ":"]
ALLOWED = [",", ";", "|"]
NULL_TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def csv_records(body: str, delimiter: str) -> list[list[tuple[str, bool]]]:
    """Character-by-character CSV reader: records of (text, was_quoted) fields."""
    if body.startswith("\ufeff"):
        body = body[1:]
    out, rec, field = [], [], []
    quoted = in_q = False
    started = False
    i, n = 0, len(body)
    while i < n:
        ch = body[i]
        if in_q:
            if ch == '"':
                if i + 1 < n and body[i + 1] == '"':
                    field.append('"')
                    i += 2
                    continue
                in_q = False
                i += 1
                continue
            field.append(ch)
            i += 1
            continue
        if ch == '"' and not field and not quoted:
            in_q = quoted = started = True
            i += 1
            continue
        if ch == delimiter:
            rec.append(("".join(field), quoted))
            field, quoted = [], False
            started = True
            i += 1
            continue
        if ch == "\n" or (ch == "\r" and i + 1 < n and body[i + 1] == "\n"):
            if started or field or rec:
                rec.append(("".join(field), quoted))
                out.append(rec)
            rec, field, quoted, started = [], [], False, False
            i += 1 if ch == "\n" else 2
            continue
        field.append(ch)
        started = True
        i += 1
    if started or field or rec:
        rec.append(("".join(field), quoted))
        out.append(rec)
    return out


def sample(body: str, unit: str = "chars", size: int = 2048) -> tuple[str, bool]:
    if unit == "chars":
        return body[:size], len(body) > size
    raw = body.encode("utf-8")
    head = raw[:size]
    while head:
        try:
            return head.decode("utf-8"), len(raw) > size
        except UnicodeDecodeError:
            head = head[:-1]
    return "", len(raw) > size


def detect(body: str, unit: str = "chars", size: int = 2048):
    text, cut = sample(body, unit, size)
    if text.startswith("\ufeff"):
        text = text[1:]
    stripped = re.sub(r'"(?:[^"]|"")*"', "", text)
    lines = re.split(r"\r?\n", stripped)
    if cut:
        lines = lines[:-1]
    lines = [x for x in lines if x != ""]
    best = None
    for i, d in enumerate(CANDIDATES):
        if not lines or d not in lines[0]:
            continue
        k = lines[0].count(d)
        score = sum(1 for x in lines[1:] if x.count(d) == k)
        key = (score, k, -i)
        if best is None or key > best[0]:
            best = (key, d)
    if best is None:
        return None, None
    d = best[1]
    recs = csv_records(text, d)
    header = [f for f, _ in recs[0]] if recs else []
    return d, header


def parse(body: str, delimiter: str, header: list[str]) -> list[dict]:
    recs = csv_records(body, delimiter)[1:]
    rows = []
    for rec in recs:
        vals = [None if f == "" else f for f, _ in rec]
        row = {}
        for c in STAGING:
            if c in header:
                j = header.index(c)
                row[c] = vals[j] if j < len(vals) else None
            else:
                row[c] = None
        rows.append(row)
    return rows


def verdict(delimiter, header):
    if delimiter is None:
        return "delimiter_undetected", None
    if delimiter not in ALLOWED:
        return "delimiter_not_allowed", delimiter
    missing = sorted(set(REQUIRED) - set(header or []))
    if missing:
        return "missing_columns", ",".join(missing)
    return "accepted", None


def latest(versions: list[dict]) -> list[dict]:
    best = {}
    for v in versions:
        p = v["file_path"]
        if p not in best or v["modified_at"] > best[p]["modified_at"]:
            best[p] = v
    return list(best.values())


def clean(rows: list[dict], tokens: bool) -> list[dict]:
    out = []
    for r in rows:
        r = dict(r)
        if tokens:
            for c in STAGING:
                if r.get(c) in NULL_TOKENS:
                    r[c] = None
        if all(r.get(c) is not None for c in MANDATORY):
            out.append(r)
    return out


def ingest(versions: list[dict], mode: str, threshold: int = 524_288_000):
    """Staging rows after an ingest run starting from empty staging, and the rejected files."""
    current = latest([v for v in versions if v["file_path"].endswith(".csv")])
    staging, errors = [], []
    for v in sorted(current, key=lambda v: (v["modified_at"], v["file_path"])):
        large = mode == "overwrite" or (mode == "by_size" and v["size_bytes"] >= threshold)
        d, h = detect(v["body"], "bytes", 1024) if large else detect(v["body"], "chars", 2048)
        reason, detail = verdict(d, h)
        if reason != "accepted":
            errors.append((v["file_path"], reason, detail))
            continue
        rows = clean(parse(v["body"], d, h), tokens=not large)
        if large and mode == "by_size":
            staging = rows
        else:
            staging = staging + rows
    return staging, errors


def models(staging: list[dict]) -> dict[str, list[tuple]]:
    def distinct(cols):
        return sorted({tuple(r[c] for c in cols) for r in staging}, key=str)
    per_client, sales, status = {}, {}, {}
    for r in staging:
        per_client.setdefault(r["client_id"], set()).add(r["order_id"])
        p = (r["product_price"] or "").strip()
        value = float(p) if NUMBER.match(p) else None
        if r["product_id"] not in sales:
            sales[r["product_id"]] = None
        if value is not None:
            sales[r["product_id"]] = (sales[r["product_id"]] or 0.0) + value
        status[r["status"]] = status.get(r["status"], 0) + 1
    return {
        "clients": distinct(["client_id", "client_name", "point_of_sale_channel"]),
        "products": distinct(["product_id", "product_description", "product_price", "product_ccf",
                              "product_volume"]),
        "orders": distinct(["order_id", "client_id", "product_id", "status"]),
        "orders_per_client": sorted((k, str(len(v))) for k, v in per_client.items()),
        "sales_per_product": sorted(((k, v) for k, v in sales.items()), key=str),
        "orders_status_summary": sorted((k, str(v)) for k, v in status.items()),
    }
