"""Jobs without a SQL statement, checked against direct pandas / NumPy versions at sf0.01."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from spark_outliers.plans import access_log, page_views
from spark_outliers.sources.tables import read_table


def _tokens(line: str) -> list[str]:
    """Reference field splitter: cut at white space outside quoted and bracketed spans."""
    fields, cur, state, i = [], [], None, 0
    while i < len(line):
        ch = line[i]
        if state is None:
            if ch in " \t\n\x0b\f\r":
                fields.append("".join(cur))
                cur = []
            else:
                cur.append(ch)
                if ch == '"':
                    state = "quote"
                elif ch == "[":
                    state = "bracket"
        elif state == "quote":
            cur.append(ch)
            if ch == '"' and line[i - 1] != "\\":
                state = None
        else:
            cur.append(ch)
            if ch == "]":
                state = None
        i += 1
    fields.append("".join(cur))
    return fields


def _int(text):
    if text is None or not text.lstrip("+-").isdigit() or text.count("+") + text.count("-") > 1 or (text[0] not in "+-0123456789"):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def _reference_scan(lines):
    out = []
    for line in lines:
        if line is None or line == "":
            continue
        f = _tokens(line)
        get = lambda k: f[k] if k < len(f) else None
        text = lambda k: None if get(k) in (None, '"-"') else get(k)
        status = _int(get(5))
        status = status if status is not None and -(2**31) <= status < 2**31 else None
        out.append((text(0), text(3), text(4), status, _int(get(6)), text(7), text(8)))
    return out


def test_access_log_scan_matches_reference_parser(spark, sf_mid):
    lines = [r.line for r in read_table(spark, sf_mid, "access_log").collect()]
    got = sorted(map(tuple, access_log.parse_access_log(spark, sf_mid).collect()), key=repr)
    assert got == sorted(_reference_scan(lines), key=repr)


_MONTHS = {m: i + 1 for i, m in enumerate(["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"])}


def _reference_instant(text):
    if text is None:
        return None
    s = text.replace("[", "").replace("]", "")
    try:
        day, mon, rest = s[:2], s[3:6], s[7:]
        if s[2] != "/" or s[6] != "/" or mon not in _MONTHS:
            return None
        year, hh, mm, ss = rest[:4], rest[5:7], rest[8:10], rest[11:13]
        if rest[4] != ":" or rest[7] != ":" or rest[10] != ":":
            return None
        off = rest[13:]
        off = off[1:] if off.startswith(" ") else off
        if len(off) != 5 or off[0] not in "+-" or not off[1:].isdigit():
            return None
        base = dt.datetime(int(year), _MONTHS[mon], int(day), int(hh), int(mm), int(ss))
        delta = dt.timedelta(hours=int(off[1:3]), minutes=int(off[3:5]))
        return base - delta if off[0] == "+" else base + delta
    except (ValueError, IndexError):
        return None


def test_clean_requests_match_reference(spark, sf_mid):
    parsed = access_log.parse_access_log(spark, sf_mid)
    raw = parsed.toPandas()
    cleaned = access_log.clean_requests(parsed).toPandas()
    assert len(raw) == len(cleaned)
    ref_ts = raw["timestamp"].map(_reference_instant)
    got_ts = cleaned["timestamp"].map(lambda t: None if pd.isna(t) else t.to_pydatetime().replace(tzinfo=None))
    assert sorted(map(repr, ref_ts)) == sorted(map(repr, got_ts))
    strip = lambda s: None if s is None else s.replace('"', "")
    import re

    ref_req = sorted(repr(None if v is None else re.sub(r"\?page=[0-9]+", "", strip(v))) for v in raw["request_method"])
    assert ref_req == sorted(repr(v) for v in cleaned["request_method"].where(cleaned["request_method"].notna(), None))


def test_size_density_matches_numpy(spark, sf_mid):
    cleaned = access_log.clean_requests(access_log.parse_access_log(spark, sf_mid))
    got = access_log.size_density_by_ip(cleaned).toPandas()
    sizes = cleaned.where("ip IS NOT NULL AND size IS NOT NULL").select("ip", "size").toPandas()
    checked = 0
    for ip, g in sizes.groupby("ip"):
        x = g["size"].to_numpy(float)
        if len(x) < 2 or x.std(ddof=1) <= 0:
            assert (got["ip"] == ip).sum() == 0
            continue
        bw = x.std(ddof=1) * len(x) ** (-0.2)
        grid = np.linspace(x.min() - 2 * bw, x.max() + 2 * bw, 100)
        dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / bw) ** 2).sum(1) / (len(x) * bw * math.sqrt(2 * math.pi))
        mine = got[got["ip"] == ip].sort_values("grid_index")
        np.testing.assert_allclose(mine["size"], grid, rtol=1e-9)
        np.testing.assert_allclose(mine["density"], dens, rtol=1e-7, atol=1e-300)
        assert abs(np.trapezoid(dens, grid) - 1) < 0.05
        checked += 1
    assert checked > 0


def test_categorical_summary_and_profile(spark, sf_mid):
    clean = page_views.clean_page_views_frame(spark, sf_mid)
    pdf = clean.toPandas()
    got = {r.column_name: r for r in page_views.describe_page_views_job(spark, sf_mid).collect()}
    assert set(got) == set(pdf.columns) - {"datetime"}
    for col in ["path", "ip", "weekday", "cohort_id", "is_data_science"]:
        s = pdf[col].dropna()
        s = s.map(lambda v: str(v).lower() if isinstance(v, (bool, np.bool_)) else str(int(v)) if isinstance(v, float) else str(v))
        counts = s.value_counts()
        top_n = counts.max()
        top = min(v for v, c in counts.items() if c == top_n)
        assert (got[col]["count"], got[col]["unique"], got[col]["freq"]) == (len(s), counts.size, top_n)
        assert got[col]["top"] == top
    prof = {r.column_name: r for r in page_views.page_view_table_profile_job(spark, sf_mid).collect()}
    assert all(prof[c].non_null == pdf[c].notna().sum() and prof[c].total_rows == len(pdf) for c in pdf.columns)
