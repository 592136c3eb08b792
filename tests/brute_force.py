"""A plain-Python, row-at-a-time version of request routing, used as a test oracle.

It follows the routing rules one request at a time with ``hashlib`` and
``re`` and shares no code with the Spark jobs.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq

TRUE = {"1", "t", "T", "true", "TRUE", "True"}
KNOWN = ["ua-type", "session-id", "sticky-ua", "sticky-cookies", "cache-freshness", "cache-serve-failures"]


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _headers(h):
    if h is None:
        return []
    return list(h)  # list of (name, values)


def first_value(h, name):
    names = sorted((k for k, _ in h if k.lower() == name.lower()), key=lambda s: s.encode())
    if not names:
        return None
    vals = dict(h)[names[0]]
    v = vals[0] if vals else None
    return None if v in (None, "") else v


def fresh_known(v):
    return v is not None and (v in ("now", "any") or re.fullmatch(r"[0-9]+", v) is not None)


def fresh_value(v):
    return 0 if v == "now" else None if v == "any" else int(v)


def resolve(req, setting, use_proxy):
    h = _headers(req["headers"])
    s = setting or {}
    ua = first_value(h, "X-Ctl-UA-Type") or s.get("ua_type") or "desktop"
    sid = first_value(h, "X-Ctl-Session-ID")
    su = first_value(h, "X-Ctl-Sticky-UA")
    sc = first_value(h, "X-Ctl-Sticky-Cookies")
    fr = first_value(h, "X-Ctl-Cache-Freshness")
    sf = first_value(h, "X-Ctl-Cache-Serve-Failures")
    if fresh_known(fr):
        max_age = fresh_value(fr)
    elif fresh_known(s.get("cache_freshness")):
        max_age = fresh_value(s["cache_freshness"])
    else:
        max_age = 604800
    return {
        "force_ua": bool(s.get("force_ua")),
        "ua_type": ua,
        "use_proxy": use_proxy,
        "session_id": sid,
        "sticky_cookies": True if sc is None else sc in TRUE,
        "sticky_ua": True if su is None else su in TRUE,
        "max_age_s": max_age,
        "serve_failures": (sf in TRUE) if sf is not None else bool(s.get("cache_serve_failures")),
    }


def url_of(req):
    scheme = "https" if req["via_connect"] else req["scheme"]
    if scheme is None:
        return None
    return f"{scheme}://{req['host']}{req['target']}"


def header_lines(req, force_ua):
    merged = defaultdict(list)
    order = []
    for k, vals in sorted(_headers(req["headers"]), key=lambda kv: kv[0].encode()):
        lk = k.lower()
        first = vals[0] if vals else None
        if lk == "proxy-connection" or (force_ua and lk == "user-agent"):
            continue
        if lk.startswith("x-ctl-") and lk[6:] in KNOWN and first not in (None, ""):
            continue
        if lk not in merged:
            order.append(lk)
        merged[lk].extend(v for v in (vals or []) if v is not None)
    return sorted((f"{k}:{','.join(merged[k])}" for k in order), key=lambda s: s.encode())


def sha(b):
    return hashlib.sha256(b).hexdigest()


def gid(req, cfg):
    url = url_of(req)
    nofrag = url.split("#", 1)[0] if url is not None else ""
    lines = header_lines(req, cfg["force_ua"])
    text = "\n".join([
        req["method"], nofrag, cfg["ua_type"], sha("\n".join(lines).encode()), sha(req["body"] or b""),
    ])
    host = re.match(r"^(\[[^\]]*\]|[^:]*)", req["host"]).group(1).lower()
    return f"{host}-{sha(text.encode())}"


def success(code):
    return code is not None and (200 <= code <= 399 or code == 404)


def kept_rows(rows, delay_s=600):
    """Rows in stream order that are not late, first delivery of each rid only."""
    top, seen, out = None, set(), []
    for r in rows:
        late = top is not None and (top - r["ts"]).total_seconds() > delay_s
        top = r["ts"] if top is None else max(top, r["ts"])
        if late or r["rid"] in seen:
            continue
        seen.add(r["rid"])
        out.append(r)
    return out


def late_rids(rows, delay_s=600):
    """Rids of rows (with repeats) that arrive more than ``delay_s`` behind the newest earlier row."""
    top, out = None, []
    for r in rows:
        if top is not None and (top - r["ts"]).total_seconds() > delay_s:
            out.append(r["rid"])
        top = r["ts"] if top is None else max(top, r["ts"])
    return sorted(out)


def route(data_dir, requests=None):
    """Routed rows keyed by rid: outcome, served_by_rid, rule_priority, status_code, gid."""
    settings = {s["instance"]: s for s in load(data_dir, "instance_settings")}
    rules = sorted(load(data_dir, "intercept_rules"), key=lambda r: r["priority"])
    use_proxy = any(l["line"].strip() for l in load(data_dir, "proxy_lines"))
    reqs = {}
    for r in (load(data_dir, "crawl_requests") if requests is None else requests):
        reqs[r["rid"]] = r
    resps = {}
    for r in load(data_dir, "crawl_responses"):
        resps[r["rid"]] = r
    out = {}
    pending = []
    for rid, req in reqs.items():
        s = settings.get(req["instance"], {})
        cfg = resolve(req, s, use_proxy)
        g = gid(req, cfg)
        url = url_of(req)
        winner = None
        if s.get("interceptions_enabled"):
            for rule in rules:
                methods = rule["methods"]
                if methods is not None and req["method"].upper() not in {m.upper() for m in methods}:
                    continue
                found = url is not None and re.search(rule["url_regex"], url) is not None
                if url is None:
                    continue
                if found != bool(rule["negate"]):
                    winner = rule
                    break
        row = {"rid": rid, "instance": req["instance"], "ts": req["ts"], "gid": g, "cfg": cfg}
        if winner is not None:
            row.update(outcome="intercepted", served_by_rid=None, rule_priority=winner["priority"],
                       status_code=winner["status_code"])
            out[rid] = row
        elif not s.get("cache_enabled"):
            resp = resps.get(rid)
            row.update(outcome="fetched" if resp else "no_response", served_by_rid=rid if resp else None,
                       rule_priority=None, status_code=resp["status_code"] if resp else None)
            out[rid] = row
        else:
            pending.append(row)
    pending.sort(key=lambda r: (r["instance"], r["gid"], r["ts"], r["rid"]))
    anchor = {}
    for row in pending:
        key = (row["instance"], row["gid"])
        a = anchor.get(key)
        cfg = row["cfg"]
        m = cfg["max_age_s"]
        hit = (
            a is not None and m != 0
            and (m is None or (row["ts"] - a["ts"]).total_seconds() <= m)
            and (success(a["status"]) or cfg["serve_failures"])
        )
        resp = resps.get(row["rid"])
        if hit:
            row.update(outcome="hit", served_by_rid=a["rid"], rule_priority=None, status_code=a["status"])
        elif resp is not None:
            row.update(outcome="fetched", served_by_rid=row["rid"], rule_priority=None,
                       status_code=resp["status_code"])
            anchor[key] = {"rid": row["rid"], "ts": row["ts"], "status": resp["status_code"]}
        else:
            row.update(outcome="no_response", served_by_rid=None, rule_priority=None, status_code=None)
        out[row["rid"]] = row
    return out
