"""Plain-Python reference implementations used by the tests.

They work row by row on collected rows of small tables, independent of the
Spark code under test, so agreement between the two is meaningful.
"""

from __future__ import annotations

import datetime as dt
import re

_WS = " \t\r\n"
_IDENT = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*")
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


class _Bad(Exception):
    pass


class _Parser:
    """Lenient JSON: single-quoted strings and unquoted field names; text after the top object ignored."""

    def __init__(self, s: str):
        self.s, self.i = s, 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in _WS:
            self.i += 1

    def peek(self):
        self.ws()
        if self.i >= len(self.s):
            raise _Bad()
        return self.s[self.i]

    def string(self):
        q = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise _Bad()
            ch = self.s[self.i]
            if ch == q:
                self.i += 1
                return "".join(out)
            if ch == "\\":
                self.i += 1
                e = self.s[self.i]
                if e == "u":
                    out.append(chr(int(self.s[self.i + 1 : self.i + 5], 16)))
                    self.i += 5
                    continue
                out.append({"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}.get(e, e))
                self.i += 1
                continue
            out.append(ch)
            self.i += 1

    def value(self):
        ch = self.peek()
        if ch in "\"'":
            return ("s", self.string())
        if ch == "{":
            return ("o", self.obj())
        if ch == "[":
            self.i += 1
            if self.peek() == "]":
                self.i += 1
                return ("a", [])
            items = []
            while True:
                items.append(self.value())
                c = self.peek()
                self.i += 1
                if c == "]":
                    return ("a", items)
                if c != ",":
                    raise _Bad()
        for lit in ("true", "false", "null"):
            if self.s.startswith(lit, self.i):
                self.i += len(lit)
                return ("l", lit)
        m = _NUMBER.match(self.s, self.i)
        if m:
            self.i = m.end()
            return ("n", m.group(0))
        raise _Bad()

    def obj(self):
        self.i += 1
        out = {}
        if self.peek() == "}":
            self.i += 1
            return out
        while True:
            ch = self.peek()
            if ch in "\"'":
                k = self.string()
            else:
                m = _IDENT.match(self.s, self.i)
                if not m:
                    raise _Bad()
                k = m.group(0)
                self.i = m.end()
            if self.peek() != ":":
                raise _Bad()
            self.i += 1
            out[k] = self.value()
            c = self.peek()
            self.i += 1
            if c == "}":
                return out
            if c != ",":
                raise _Bad()


def parse(value):
    """Top-level fields as text (None for JSON null); None when the value is not an object."""
    if value is None:
        return None
    p = _Parser(value)
    try:
        if p.peek() != "{":
            return None
        o = p.obj()
    except (_Bad, IndexError, ValueError):
        return None
    out = {}
    for k, (kind, v) in o.items():
        if kind == "s":
            out[k] = v
        elif kind == "n":
            out[k] = v
        elif kind == "l":
            out[k] = None if v == "null" else v
        else:
            out[k] = "<nested>"
    return out


def java_hash(s: str) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i : i + 2], "big")) & 0xFFFFFFFF
    return h


def masked_hash(s: str) -> int:
    return java_hash(s) & 0x7FFFFFFF


def strict_int(text, bits=32):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    lim = 2 ** (bits - 1)
    return v if -lim <= v < lim else None


def event_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def route(obj, routes=("request", "log", "reg", "opcharge")):
    if obj is None or "oper" not in obj:
        return "error"
    o = obj["oper"]
    return o if o in routes else ""


def distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def charge_records(rows, marker="Logtbl"):
    out = []
    for r in distinct(rows):
        v = r["value"]
        if not v or marker not in v:
            continue
        o = parse(v)
        if o is None or o.get("oper") != "opcharge":
            continue
        if any(o.get(k) is None for k in ("gid", "sid", "usid")):
            continue
        if event_time(o.get("optime")) is None:
            continue
        c = strict_int(o.get("charge"))
        if c is None:
            continue
        out.append(dict(r, gid=o["gid"], sid=o["sid"], usid=o["usid"], optime=o["optime"], charge=c, deviceId=o.get("deviceId")))
    return out


def dead_letter(rows, marker="Logtbl"):
    out = {}
    for r in distinct(rows):
        v = r["value"]
        if not v or marker not in v:
            continue
        o = parse(v)
        reason = None
        if o is None:
            reason = "not_json"
        elif "oper" not in o:
            reason = "no_oper"
        elif o["oper"] == "opcharge":
            if any(o.get(k) is None for k in ("gid", "sid", "usid")):
                reason = "bad_key"
            elif event_time(o.get("optime")) is None:
                reason = "bad_time"
            elif strict_int(o.get("charge")) is None:
                reason = "bad_charge"
        if reason:
            out[(r["partition"], r["offset"])] = reason
    return out


def _latest_key(r):
    return (r["optime"], r["kafka_ts"], r["partition"], r["offset"])


def charge_daily(rows):
    groups = {}
    for r in charge_records(rows):
        groups.setdefault((r["gid"], r["sid"], r["usid"], r["optime"][:10]), []).append(r)
    out = {}
    for (g, s, u, d), rs in groups.items():
        user = f"{g}_{s}_{u}"
        row1 = f"{masked_hash(user)}|{user}.{d}"
        latest = max(rs, key=_latest_key)
        out[row1] = dict(
            sumcharge=sum(x["charge"] for x in rs),
            maxchargetime=max(x["optime"] for x in rs),
            n_charges=len(rs),
            deviceId=latest["deviceId"],
        )
    return out


def running_totals(rows):
    groups = {}
    for r in charge_records(rows):
        key = f"{r['gid']}_{r['sid']}_{r['usid']}.{r['optime'][:10]}"
        groups.setdefault(key, []).append(r)
    out = {}
    for key, rs in groups.items():
        total = 0
        for i, r in enumerate(sorted(rs, key=_latest_key), 1):
            total += r["charge"]
            out[(r["partition"], r["offset"])] = (key, i, total)
    return out


def user_part(row1: str) -> str:
    return row1.rsplit(".", 1)[0] if "." in row1 else row1


def typed_events(rows, marker="Logtbl", opers=None, require_time=True):
    out = []
    for r in distinct(rows):
        v = r["value"]
        if v is None or (marker is not None and marker not in v):
            continue
        o = parse(v)
        if o is None or any(o.get(k) is None for k in ("gid", "sid", "usid")):
            continue
        if require_time and event_time(o.get("optime")) is None:
            continue
        if opers is not None and o.get("oper") not in opers:
            continue
        rec = dict(r)
        rec.update({k: o.get(k) for k in ("oper", "gid", "sid", "usid", "optime", "level", "channelid", "account", "ip", "act", "deviceId")})
        rec["charge"] = strict_int(o.get("charge"))
        rec["user"] = f"{o['gid']}_{o['sid']}_{o['usid']}"
        out.append(rec)
    return out


def reg_summary(rows):
    groups = {}
    for r in typed_events(rows, opers=("reg",)):
        groups.setdefault(r["user"], []).append(r)
    out = {}
    for user, rs in groups.items():
        latest = max(rs, key=_latest_key)
        out[f"{masked_hash(user)}|{user}"] = dict(
            maxregtime=max(x["optime"] for x in rs), optime=min(x["optime"] for x in rs),
            channelid=latest["channelid"], deviceId=latest["deviceId"], account=latest["account"], ip=latest["ip"])
    return out


def activity_daily(rows):
    groups = {}
    for r in typed_events(rows, opers=("log",)):
        groups.setdefault((r["user"], r["optime"][:10]), []).append(r)
    out = {}
    for (user, day), rs in groups.items():
        latest = max(rs, key=_latest_key)
        out[f"{masked_hash(user)}|{user}.{day}"] = dict(
            level=latest["level"], channelid=latest["channelid"], deviceId=latest["deviceId"],
            account=latest["account"], optime=latest["optime"], n_events=len(rs))
    return out
