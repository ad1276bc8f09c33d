"""A plain-Python replay of account history, one dump at a time, for comparison with Spark.

Written straight from the rules, row by row, with no shared code.
"""

from __future__ import annotations

import hashlib

import pandas as pd

COLS = ["account_id", "full_name", "email", "tier", "country_code", "balance", "signup_at", "updated_at",
        "referral_code", "notes"]


def _txt(v) -> str:
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return ""
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "strftime"):
        s = v.strftime("%Y-%m-%d %H:%M:%S")
        if v.microsecond:
            s += ("." + f"{v.microsecond:06d}").rstrip("0")
        return s
    return str(v)


def vid(k, u) -> str:
    return hashlib.md5(f"{_txt(k)}|{_txt(u)}".encode()).hexdigest()


def _clean(v):
    if v is None or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and pd.isna(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def dumps(path: str):
    df = pd.read_parquet(path, dtype_backend="numpy_nullable")
    out = []
    for t, g in sorted(df.groupby("extracted_at"), key=lambda x: x[0]):
        rows = {tuple(_clean(v) for v in r) for r in g[COLS].itertuples(index=False, name=None)}
        by_key = {}
        for r in rows:
            by_key.setdefault(r[0], []).append(r)
        valid = {k: v[0] for k, v in by_key.items() if k is not None and len(v) == 1}
        held = {k for k, v in by_key.items() if k is not None and len(v) > 1}
        out.append((t.to_pydatetime(), valid, held))
    return out


def replay_timestamp(path: str, hard_deletes: bool = False, upto: int | None = None):
    """History rows as dicts after replaying the dumps."""
    history = []
    for t, valid, held in dumps(path)[:upto]:
        ids = {h["scd_id"] for h in history}
        open_by_key = {h["account_id"]: h for h in history if h["scd_valid_to"] is None}
        new = []
        for k, row in valid.items():
            u = row[7]
            o = open_by_key.get(k)
            changed = o is not None and o["scd_valid_from"] is not None and u is not None and o["scd_valid_from"] < u
            if o is None or changed:
                if changed:
                    o["scd_valid_to"] = u
                i = vid(k, u)
                if i not in ids:
                    new.append(dict(zip(COLS, row), scd_updated_at=u, scd_valid_from=u, scd_valid_to=None, scd_id=i))
        if hard_deletes:
            for k, o in open_by_key.items():
                if k not in valid and k not in held and o["scd_valid_to"] is None:
                    o["scd_valid_to"] = t
        history.extend(new)
    return history
