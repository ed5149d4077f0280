"""A plain pandas model of the cleaning, matching and metric rules.

Written straight from the rules, row by row and pair by pair, with no
Spark and none of the library's code, to check the distributed jobs on
small tables.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

NULL_WORDS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#N/A", "#NA"}
RAW_COLS = [
    "store", "city", "product_id", "name", "brand", "category", "subcategory", "price", "sale_price", "currency",
    "quantity", "unit", "price_per_unit", "in_stock", "image_url", "product_url", "barcode", "description",
    "scraped_at", "extra",
]
NUM_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?")
UNITS = {
    "l": "L", "ltr": "L", "litre": "L", "liter": "L", "litres": "L", "liters": "L",
    "ml": "ml", "millilitre": "ml", "milliliter": "ml", "kg": "kg", "kilogram": "kg", "kilograms": "kg",
    "g": "g", "gm": "g", "gram": "g", "grams": "g", "mg": "mg", "pc": "pcs", "pcs": "pcs", "piece": "pcs",
    "pieces": "pcs", "pack": "pack", "pkt": "pack", "packet": "pack", "doz": "doz", "dozen": "doz",
}
SIZE_RE = re.compile(r"([0-9]+(?:\.[0-9]+)?)\s*(" + "|".join(sorted(UNITS, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def is_missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def num(v):
    if is_missing(v) or not NUM_RE.fullmatch(v):
        return None
    x = float(v)
    return None if math.isinf(x) else x


def ts(v):
    if is_missing(v) or not TS_RE.fullmatch(v):
        return None
    t = pd.Timestamp(v)
    t = t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")
    return t.tz_localize(None)


def stock(v):
    if is_missing(v):
        return None
    low = v.lower()
    return True if low in ("true", "1", "yes") else False if low in ("false", "0", "no") else None


def load_raw(listings: pd.DataFrame) -> pd.DataFrame:
    df = listings[~listings["_source_file"].str.contains("ckpt")].copy()
    df = df[["row_ord"] + RAW_COLS]
    for c in RAW_COLS:
        df[c] = [None if is_missing(v) or v in NULL_WORDS else v for v in df[c]]
    return df.reset_index(drop=True)


def coerce(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in ("price", "sale_price", "quantity", "price_per_unit"):
        out[c] = [num(v) for v in df[c]]
    out["in_stock"] = [stock(v) for v in df["in_stock"]]
    out["scraped_at"] = [ts(v) for v in df["scraped_at"]]
    return out


def _key(v):
    return ("<null>",) if is_missing(v) else ("v", v)


def dedup(typed: pd.DataFrame) -> pd.DataFrame:
    seen: dict = {}
    keep = []
    for row in typed.sort_values("row_ord").itertuples(index=False):
        k = tuple(_key(getattr(row, c)) for c in RAW_COLS)
        if k not in seen:
            seen[k] = True
            keep.append(row.row_ord)
    df = typed[typed["row_ord"].isin(keep)].sort_values("row_ord")
    first: set = set()
    rows = []
    for row in df.itertuples(index=False):
        pid = row.product_id
        if is_missing(pid) or pid == "":
            rows.append(row.row_ord)
            continue
        k = (row.store, pid)
        if k not in first:
            first.add(k)
            rows.append(row.row_ord)
    return df[df["row_ord"].isin(rows)].reset_index(drop=True)


def clean_name(v):
    return re.sub(r"\s+", " ", "" if is_missing(v) else v).strip().lower()


def clean_brand(v):
    s = ("" if is_missing(v) else v).lower()
    return re.sub(r"\b(pvt|ltd|limited|co|corp)\b\.?", "", s).strip()


def size(name):
    m = SIZE_RE.search("" if is_missing(name) else name)
    if not m:
        return None, None
    q, u = float(m.group(1)), UNITS[m.group(2).lower()]
    if u == "ml" and q >= 1000:
        return q / 1000, "L"
    return q, u


def clean(listings: pd.DataFrame) -> pd.DataFrame:
    df = dedup(coerce(load_raw(listings)))
    df["name_clean"] = [clean_name(v) for v in df["name"]]
    df["brand_clean"] = [clean_brand(v) for v in df["brand"]]
    df["category"] = ["" if is_missing(v) else v.strip() for v in df["category"]]
    qs, us = [], []
    for q, u, n in zip(df["quantity"], df["unit"], df["name"]):
        if not is_missing(q) and not is_missing(u):
            qs.append(q)
            us.append(u)
        else:
            a, b = size(n)
            qs.append(a)
            us.append(b)
    df["quantity"], df["unit"] = qs, us
    ppu = []
    for p, q, u, old in zip(df["price"], df["quantity"], df["unit"], df["price_per_unit"]):
        if not is_missing(old):
            ppu.append(old)
        elif is_missing(p) or is_missing(q) or u is None or q == 0:
            ppu.append(None)
        else:
            ppu.append(round(p / q * (100 if u in ("g", "ml") else 1), 4))
    df["price_per_unit"] = ppu
    df["price"] = [p if not is_missing(p) and 1 <= p <= 500000 else None for p in df["price"]]
    df["_missing_price"] = [is_missing(p) for p in df["price"]]
    df["_missing_qty"] = [is_missing(q) for q in df["quantity"]]
    flags = dict.fromkeys(df["row_ord"], False)
    priced = df[df["price"].notna() & df["store"].notna()]
    for _, g in priced.groupby(["store", "category"]):
        p = g["price"].astype(float)
        if len(p) < 5:
            continue
        mean, sd = p.mean(), p.std(ddof=0)
        q1, q3 = p.quantile(0.25), p.quantile(0.75)
        iqr = q3 - q1
        for r, v in zip(g["row_ord"], p):
            z = sd > 0 and abs(v - mean) / sd > 3
            flags[r] = bool(z or v < q1 - 1.5 * iqr or v > q3 + 1.5 * iqr)
    df["_is_outlier_price"] = [flags[r] for r in df["row_ord"]]
    return df


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ch == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def sim(x: str, y: str) -> float:
    return 0.0 if not x and not y else 200.0 * lcs(x, y) / (len(x) + len(y))


def token_set(a: str, b: str) -> float:
    ta, tb = set(a.split()), set(b.split())
    if not ta or not tb:
        return 0.0
    i = " ".join(sorted(ta & tb))
    ra, rb = " ".join(sorted(ta - tb)), " ".join(sorted(tb - ta))
    fa = (i + " " + ra).strip() if i else ra
    fb = (i + " " + rb).strip() if i else rb
    return max(sim(i, fa), sim(i, fb), sim(fa, fb))


def match(processed: pd.DataFrame) -> pd.DataFrame:
    """Matched rows: row_ord, match_group_id, match_method, match_confidence."""
    df = processed.copy()
    df["_unkeyed"] = [is_missing(p) or p == "" for p in df["product_id"]]
    cand = df[df["brand_clean"].ne("") & df["quantity"].notna() & df["unit"].notna()]
    keys = []
    for k, g in cand.groupby(["brand_clean", "quantity", "unit"]):
        if g["store"].dropna().nunique() >= 2:
            keys.append(k)
    keys.sort(key=lambda k: (k[0].encode("utf-8"), k[1], k[2].encode("utf-8")))
    keyset = set(keys)
    gid = {k: i + 1 for i, k in enumerate(keys)}
    out = []
    in_exact = set()
    for r in cand.itertuples(index=False):
        k = (r.brand_clean, r.quantity, r.unit)
        if k in keyset:
            out.append((r.row_ord, gid[k], "exact", 100.0))
            in_exact.add(r.row_ord)
    rest = df[~df["row_ord"].isin(in_exact)].copy()
    rest["_bc"] = [c.strip().lower() for c in rest["category"]]
    blocks = []
    for (bc, bu), g in rest.groupby(["_bc", rest["unit"].fillna("\x00null")], dropna=False):
        if 2 <= len(g) <= 400:
            blocks.append((bc, None if bu == "\x00null" else bu, g))
    blocks.sort(key=lambda b: (b[0].encode("utf-8"), b[1] is None, (b[1] or "").encode("utf-8")))
    fuzzy_groups = []
    for bc, bu, g in blocks:
        g = g.sort_values(["_unkeyed", "row_ord"])
        rows = list(g.itertuples(index=False))
        assigned = [False] * len(rows)
        for i, a in enumerate(rows):
            if assigned[i]:
                continue
            members = []
            for j in range(i + 1, len(rows)):
                b = rows[j]
                if assigned[j] or a.store is None or b.store is None or a.store == b.store:
                    continue
                if not a.name_clean or not b.name_clean:
                    continue
                s = token_set(a.name_clean, b.name_clean)
                if a.brand_clean and a.brand_clean == b.brand_clean:
                    s += 10
                s = min(s, 100.0)
                if s >= 85:
                    members.append((j, s))
            if members:
                assigned[i] = True
                grp = [(a.row_ord, members[0][1])]
                for j, s in members:
                    assigned[j] = True
                    grp.append((rows[j].row_ord, s))
                fuzzy_groups.append(grp)
    n = len(keys)
    for k, grp in enumerate(fuzzy_groups):
        for r, s in grp:
            out.append((r, n + k + 1, "fuzzy", s))
    res = pd.DataFrame(out, columns=["row_ord", "gnum", "match_method", "match_confidence"])
    res["match_group_id"] = ["G%08d" % g for g in res["gnum"]]
    return res.drop(columns="gnum")


def group_stats(rows: pd.DataFrame) -> pd.DataFrame:
    """rows: row_ord, match_group_id, store, price."""
    out = []
    for gid, g in rows.groupby("match_group_id"):
        p = g["price"].dropna().astype(float)
        mean = p.mean() if len(p) else None
        std = p.std(ddof=1) if len(p) > 1 else None
        mn, mx = (p.min(), p.max()) if len(p) else (None, None)
        out.append({
            "match_group_id": gid, "group_mean_price": mean, "group_median_price": p.median() if len(p) else None,
            "group_std_price": std, "group_min_price": mn, "group_max_price": mx, "group_n_stores": len(p),
            "n_distinct_stores": g["store"].dropna().nunique(),
            "group_cv": std / mean if std is not None and mean else None,
            "group_price_range": mx - mn if len(p) else None,
            "group_spread_ratio": mx / mn if len(p) and mn else None,
            "iqr_price": (p.quantile(0.75) - p.quantile(0.25)) if len(p) else None,
        })
    return pd.DataFrame(out)


def scorecard(matched: pd.DataFrame) -> pd.DataFrame:
    """matched: store, city, match_group_id, price, group stats; per (store, city) measures."""
    m = matched.copy()
    m["rel"] = [p / g if not is_missing(p) and not is_missing(g) and g != 0 else None
                for p, g in zip(m["price"], m["group_mean_price"])]
    m["dev"] = [(p - g) / g if not is_missing(p) and not is_missing(g) and g != 0 else None
                for p, g in zip(m["price"], m["group_mean_price"])]
    gmin = m.groupby("match_group_id")["price"].min()
    out = []
    for (s, c), g in m[m["store"].notna() & m["city"].notna()].groupby(["store", "city"]):
        lead = []
        for gid, gg in g.groupby("match_group_id"):
            pm = gg["price"].min()
            lead.append(1.0 if not is_missing(pm) and pm == gmin[gid] else 0.0)
        out.append({
            "store": s, "city": c,
            "avg_category_price_index": pd.Series(g["rel"], dtype=float).mean(),
            "median_price_deviation": pd.Series(g["dev"], dtype=float).median(),
            "price_volatility_score": pd.Series(g["group_cv"], dtype=float).mean(),
            "price_leadership_freq": float(np.mean(lead)),
        })
    return pd.DataFrame(out)


def similar_pairs(processed: pd.DataFrame) -> set[tuple[int, int, float]]:
    """All (row_a, row_b, score) pairs of kept blocks, a before b, scoring at least 85."""
    df = processed.copy()
    df["_unkeyed"] = [is_missing(p) or p == "" for p in df["product_id"]]
    cand = df[df["brand_clean"].ne("") & df["quantity"].notna() & df["unit"].notna()]
    exact = set()
    for _, g in cand.groupby(["brand_clean", "quantity", "unit"]):
        if g["store"].dropna().nunique() >= 2:
            exact.update(g["row_ord"])
    rest = df[~df["row_ord"].isin(exact)].copy()
    rest["_bc"] = [c.strip().lower() for c in rest["category"]]
    out = set()
    for _, g in rest.groupby(["_bc", rest["unit"].fillna("\x00null")], dropna=False):
        if not 2 <= len(g) <= 400:
            continue
        rows = list(g.sort_values(["_unkeyed", "row_ord"]).itertuples(index=False))
        for i, a in enumerate(rows):
            for b in rows[i + 1:]:
                if a.store is None or b.store is None or a.store == b.store or not a.name_clean or not b.name_clean:
                    continue
                s = token_set(a.name_clean, b.name_clean) + (10 if a.brand_clean and a.brand_clean == b.brand_clean else 0)
                s = min(s, 100.0)
                if s >= 85:
                    out.add((a.row_ord, b.row_ord, round(s, 9)))
    return out
