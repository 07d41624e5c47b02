"""Brute-force models of the jobs, written row by row in plain Python.

They read the same Parquet tables with pyarrow and follow the stated rules
literally (sequential loops, full sorts), so they are slow but easy to
check by eye.  Tests compare every Spark job with its model.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

INT_RE = re.compile(r"[+-]?[0-9]+")
MAX_SECONDS = 253402300799
US = 1_000_000
KINDS = {"pv": "PV", "buy": "BUY", "cart": "CART", "fav": "FAV"}


def rows(tables_dir, name, columns=None):
    return pq.read_table(f"{tables_dir}/{name}.parquet", columns=columns).to_pylist()


def strict_int(text, bits):
    if text is None or not INT_RE.fullmatch(text):
        return None
    v = int(text)
    return v if -(1 << (bits - 1)) <= v < (1 << (bits - 1)) else None


# ---------------------------------------------------------------- behaviour

def behavior(tables_dir):
    """(log_offset, user_id, item_id, category_id, behavior, ts_us) of good lines."""
    out = []
    for r in rows(tables_dir, "behavior_log"):
        f = r["line"].split(",")
        if len(f) < 5:
            continue
        u, i, c, s = strict_int(f[0], 64), strict_int(f[1], 64), strict_int(f[2], 32), strict_int(f[4], 64)
        if None in (u, i, c, s) or not (0 <= s <= MAX_SECONDS):
            continue
        out.append((r["log_offset"], u, i, c, KINDS.get(f[3].lower()), s * US))
    return out


def page_views(tables_dir):
    return [r for r in behavior(tables_dir) if r[4] == "PV"]


def sliding(events, size_us, slide_us):
    counts = Counter()
    for key, ts in events:
        first = ts - ts % slide_us + slide_us
        for end in range(first, ts + size_us + 1, slide_us):
            if end - size_us <= ts < end:
                counts[(end, key)] += 1
    return counts


def sliding_item_views(tables_dir):
    c = sliding([(r[2], r[5]) for r in page_views(tables_dir)], 3600 * US, 300 * US)
    return [(e, k, n) for (e, k), n in c.items()]


def top_n(counts, n, key_desc):
    by_window = defaultdict(list)
    for end, key, views in counts:
        by_window[end].append((key, views))
    out = []
    for end, items in by_window.items():
        if key_desc:
            items.sort(key=lambda kv: (-kv[1], _neg(kv[0])))
        else:
            items.sort(key=lambda kv: (-kv[1], kv[0]))
        for rank, (k, v) in enumerate(items[:n], 1):
            out.append((end, rank, k, v))
    return out


def _neg(k):
    return -k


def hot_items(tables_dir):
    return top_n(sliding_item_views(tables_dir), 3, True)


def unique_visitors(tables_dir):
    users = defaultdict(set)
    for r in page_views(tables_dir):
        end = r[5] - r[5] % (3600 * US) + 3600 * US
        users[end].add(r[1])
    return [(e, len(u)) for e, u in users.items()]


def unique_visitors_early(tables_dir, every_us=300 * US):
    views = defaultdict(list)
    for r in page_views(tables_dir):
        end = r[5] - r[5] % (3600 * US) + 3600 * US
        views[end].append((r[5], r[1]))
    out = []
    for end, vs in views.items():
        first = min(t for t, _ in vs)
        tick = first - first % every_us + every_us
        while tick <= end:
            out.append((end, tick, len({u for t, u in vs if t < tick})))
            tick += every_us
    return out


# ---------------------------------------------------------------- access log

CLOCK = re.compile(r"(\d{2})/(\d{2})/(\d{4}):(\d{2}):(\d{2}):(\d{2})")


def access(tables_dir):
    out = []
    for r in rows(tables_dir, "access_log"):
        line = r["line"].rstrip(" ")
        f = line.split(" ") if line else []
        if len(f) < 7:
            continue
        m = CLOCK.fullmatch(f[3])
        if not m:
            continue
        d, mo, y, h, mi, s = map(int, m.groups())
        if not (1 <= mo <= 12 and 1 <= d <= 31 and y >= 1 and h < 24 and mi < 60 and s < 60):
            continue
        d = min(d, calendar.monthrange(y, mo)[1])
        ts = dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone.utc)
        out.append((r["log_offset"], f[6], int(ts.timestamp()) * US))
    return out


def sliding_url_views(tables_dir):
    c = sliding([(r[1], r[2]) for r in access(tables_dir)], 600 * US, 5 * US)
    return [(e, k, n) for (e, k), n in c.items()]


def hot_urls(tables_dir):
    return top_n(sliding_url_views(tables_dir), 5, False)


# ---------------------------------------------------------------- text

def tokens(line):
    stripped = line.rstrip(" ")
    if line and not stripped:
        return []
    return stripped.split(" ")


def word_frequencies(tables_dir):
    c = Counter()
    for r in rows(tables_dir, "text_lines"):
        c.update(tokens(r["line"]))
    return list(c.items())


# ---------------------------------------------------------------- logins and pages

def _json_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and INT_RE.fullmatch(v):
        return int(v)
    return None


def logins(tables_dir):
    """{login_id: (login_id, user_name, status, ts_us, log_offset)} from the lowest offset."""
    best = {}
    for r in sorted(rows(tables_dir, "login_events"), key=lambda r: r["log_offset"]):
        try:
            o = json.loads(r["payload"])
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        lid, t, st, name = (_json_int(o.get("loginId")), _json_int(o.get("loginTime")),
                            _json_int(o.get("loginStatus")), o.get("userName"))
        if None in (lid, t, st) or not isinstance(name, str):
            continue
        if lid not in best:
            best[lid] = (lid, name, st, t * 1000, r["log_offset"])
    return best


def runs(events, n, within_us, skip_others):
    """events: per-user sorted lists of (id, ts_us, hit)."""
    out = []
    for user, evs in events.items():
        seq = [e for e in evs if e[2]] if skip_others else evs
        for i in range(len(seq) - n + 1):
            win = seq[i:i + n]
            if all(e[2] for e in win) and win[-1][1] - win[0][1] < within_us:
                for step, e in enumerate(win, 1):
                    out.append((user, win[0][0], step, e[0], e[1]))
    return out


def login_runs(attempts, n=3, within_us=10 * US, skip_others=False):
    per_user = defaultdict(list)
    for lid, name, st, ts, _ in attempts:
        per_user[name].append((lid, ts, st == 1))
    for evs in per_user.values():
        evs.sort(key=lambda e: (e[1], e[0]))
    return runs(per_user, n, within_us, skip_others)


def pages(tables_dir):
    """Flat page views (mid, page_id, last_page_id, ts_us, seq), repeats removed."""
    seen = {}
    for r in sorted(rows(tables_dir, "page_events"), key=lambda r: r["log_offset"]):
        try:
            o = json.loads(r["payload"])
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        common = o.get("common") if isinstance(o.get("common"), dict) else {}
        page = o.get("page") if isinstance(o.get("page"), dict) else {}
        mid, ts = common.get("mid"), _json_int(o.get("ts"))
        if not isinstance(mid, str) or ts is None:
            continue
        text = lambda v: None if v is None else (v if isinstance(v, str) else json.dumps(v))
        key = (mid, text(page.get("page_id")), text(page.get("last_page_id")), ts * 1000)
        seen.setdefault(key, r["log_offset"])
    return [(*k, off) for k, off in seen.items()]


def entry_outcomes(views, within_us=10 * US):
    per_mid = defaultdict(list)
    for v in views:
        per_mid[v[0]].append(v)
    out = []
    for vs in per_mid.values():
        vs.sort(key=lambda v: (v[3], v[4]))
        for i, v in enumerate(vs):
            if v[2] not in (None, ""):
                continue
            nxt = vs[i + 1] if i + 1 < len(vs) else None
            if nxt is not None and nxt[3] - v[3] < within_us:
                outcome = "continued" if nxt[1] not in (None, "") else "discarded"
            else:
                outcome = "timeout"
            out.append((*v, nxt[3] if nxt else None, outcome))
    return out


def prior_max_kept(items, order_key, ts_key):
    """Items whose ts is not below the largest ts of items earlier in order."""
    kept, m = [], None
    for it in sorted(items, key=order_key):
        t = ts_key(it)
        if m is None or t >= m:
            kept.append(it)
        m = t if m is None else max(m, t)
    return kept


# ---------------------------------------------------------------- change feeds

OPS = {"r": "INSERT", "c": "INSERT", "u": "UPDATE", "d": "DELETE"}


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def changes(tables_dir, names=("order_changes", "product_changes")):
    """Decoded changes as dicts, one per (topic, seq), malformed left out."""
    out, seen = [], set()
    for name in names:
        for r in rows(tables_dir, name):
            if r["value"] is None or (r["topic"], r["seq"]) in seen:
                continue
            seen.add((r["topic"], r["seq"]))
            try:
                o = json.loads(r["value"])
            except ValueError:
                continue
            if not isinstance(o, dict) or o.get("op") not in OPS or not isinstance(o.get("ts_ms"), int):
                continue
            parts = r["topic"].split(".")
            keys = list(json.loads(r["key"]).keys())
            img = lambda x: None if x is None else {k: _text(v) for k, v in x.items()}
            out.append(dict(op=OPS[o["op"]], before=img(o.get("before")), after=img(o.get("after")),
                            after_raw=o.get("after"), ts_ms=o["ts_ms"],
                            db=parts[1] if len(parts) > 1 else None,
                            tbl=parts[2] if len(parts) > 2 else None, keys=keys, seq=r["seq"]))
    return out


def java_hash(s):
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def doc_action(c):
    img = c["before"] if c["op"] == "DELETE" else c["after"]
    vals = [(img or {}).get(k) for k in c["keys"]]
    doc_id = "_" + "_".join("null" if v is None else v for v in vals)
    body = None
    if c["op"] != "DELETE" and c["after_raw"] is not None:
        body = {k: v for k, v in c["after_raw"].items() if v is not None}
    return (f"{c['db']}_{c['tbl']}", doc_id, body, c["op"], c["ts_ms"], c["seq"])


def hash_mutation(c):
    img = c["after"] if not c["before"] else c["before"]
    order = sorted(range(len(c["keys"])), key=lambda i: (java_hash(c["keys"][i]), i))
    key = f"{c['db']}_{c['tbl']}_" + "".join(
        ("null" if (img or {}).get(c["keys"][i]) is None else img[c["keys"][i]]) + "_" for i in order)
    fields = None if c["op"] == "DELETE" else {k: "null" if v is None else v for k, v in (c["after"] or {}).items()}
    return (c["tbl"], c["seq"], key, "HASH", fields, c["op"], c["ts_ms"])


RANK = {"DELETE": 1, "INSERT": 2, "UPDATE": 3}


def pos(op, ts_ms):
    return ts_ms * 10 + RANK[op]


def sync_documents(all_changes, by="pos"):
    docs = {}
    acts = [doc_action(c) for c in all_changes]
    acts.sort(key=(lambda a: (pos(a[3], a[4]), a[5])) if by == "pos" else (lambda a: a[5]))
    for index, doc_id, body, op, _, _ in acts:
        if op == "DELETE":
            docs.pop((index, doc_id), None)
        else:
            docs[(index, doc_id)] = body
    return [(i, d, b) for (i, d), b in docs.items()]


def sync_hashes(all_changes):
    store = {}
    muts = [hash_mutation(c) for c in all_changes]
    muts.sort(key=lambda m: (pos(m[5], m[6]), m[1]))
    for _, _, key, _, fields, op, _ in muts:
        if op == "DELETE":
            store.pop(key, None)
        else:
            store.setdefault(key, {}).update(fields)
    return [(k, f, v) for k, fs in store.items() for f, v in fs.items()]


# ---------------------------------------------------------------- order counters

def day_of(ts_ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts_ms)).date()


def facts(tables_dir):
    out = []
    for c in changes(tables_dir, ("order_changes",)):
        if c["db"] != "shop" or c["tbl"] != "order_items":
            continue
        img = c["after"] if c["after"] is not None else c["before"]
        out.append(dict(seq=c["seq"], op=c["op"], ts_ms=c["ts_ms"],
                        product_id=(img or {}).get("product_id"), day=day_of(c["ts_ms"])))
    out.sort(key=lambda f: f["seq"])
    return out


def kv_names(tables_dir):
    return {r["key"]: r["value"] for r in rows(tables_dir, "kv_export") if r["field"] == "product_name"}


def lookup(tables_dir):
    names = kv_names(tables_dir)
    out = []
    for f in facts(tables_dir):
        name = None if f["product_id"] is None else names.get(f"shop_product_{f['product_id']}_")
        out.append({**f, "product_name": name})
    return out


def apply_counter(count, op, reset=True):
    if op == "INSERT":
        return count + 1
    if op == "DELETE":
        return count - 1
    return 0 if reset else count


def running(fs, key, reset=True):
    counts, out = {}, []
    for f in fs:
        k = key(f)
        counts[k] = apply_counter(counts.get(k, 0), f["op"], reset)
        out.append((f, counts[k]))
    return counts, out


def history(tables_dir):
    hist = defaultdict(list)
    for c in changes(tables_dir, ("product_changes",)):
        img = c["after"] if c["after"] is not None else c["before"]
        hist[(img or {}).get("product_id")].append((c["ts_ms"], c["seq"], (img or {}).get("product_name")))
    for h in hist.values():
        h.sort()
    return hist


def name_at(hist, pid, at_ms):
    best = None
    for ts, seq, name in hist.get(pid, []):
        if ts <= at_ms:
            best = (name,)
    return best


def changelog(tables_dir):
    hist = history(tables_dir)
    out = []
    for f in facts(tables_dir):
        found = name_at(hist, f["product_id"], f["ts_ms"])
        out.append({**f, "product_name": "null" if found is None or found[0] is None else found[0]})
    return out


def relabel(tables_dir):
    hist = history(tables_dir)
    labelled = []
    for f in facts(tables_dir):
        if name_at(hist, f["product_id"], f["ts_ms"]) is None:
            label = "null"
        else:
            eod = (dt.datetime.combine(f["day"], dt.time()) - dt.datetime(1970, 1, 1)).days * 86400000 + 86400000
            found = name_at(hist, f["product_id"], eod - 1)
            label = "null" if found[0] is None else found[0]
        labelled.append({**f, "product_name": label})
    counts, _ = running(labelled, lambda f: (f["day"], f["product_name"]))
    return [(d, n, c) for (d, n), c in counts.items()]


# ---------------------------------------------------------------- streams with a disorder bound

def watermarked(items, size_us, slide_us, delay_us, counted, key, distinct=None):
    """Window aggregates where a row is dropped from windows ending at or before M - delay.

    items: parsed rows in arrival order; M is the largest ts of earlier rows.
    """
    counts, users, m = Counter(), defaultdict(set), None
    for it in items:
        ts = it["ts"]
        if counted(it):
            first = ts - ts % slide_us + slide_us
            for end in range(first, ts - ts % slide_us + size_us + 1, slide_us):
                if m is not None and end <= m - delay_us:
                    continue
                if distinct:
                    users[end].add(it[distinct])
                else:
                    counts[(end, it[key])] += 1
        m = ts if m is None else max(m, ts)
    if distinct:
        return [(e, len(u)) for e, u in users.items()]
    return [(e, k, n) for (e, k), n in counts.items()]


def behavior_items(tables_dir):
    return [dict(offset=r[0], user=r[1], item=r[2], kind=r[4], ts=r[5]) for r in sorted(behavior(tables_dir))]


def access_items(tables_dir):
    return [dict(offset=r[0], url=r[1], ts=r[2]) for r in sorted(access(tables_dir))]


def kept_logins(tables_dir):
    """Deduplicated attempts not behind the largest earlier time, in log_offset order."""
    firsts = sorted(logins(tables_dir).values(), key=lambda r: r[4])
    return prior_max_kept(firsts, lambda r: r[4], lambda r: r[3])


def kept_pages(tables_dir):
    return prior_max_kept(pages(tables_dir), lambda v: v[4], lambda v: v[3])
