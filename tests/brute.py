"""Plain-Python readings of the message log, written straight from the rules, for the tests."""

from __future__ import annotations

import datetime as dt
import re

import duckdb


def split(value: str) -> list[str]:
    """Pieces between the commas that an even number of double quotes follows, read from the end."""
    pieces, piece, quotes = [], [], 0
    for c in reversed(value):
        quotes += c == '"'
        if c == "," and quotes % 2 == 0:
            pieces.append("".join(reversed(piece)))
            piece = []
        else:
            piece.append(c)
    return [*reversed([*pieces, "".join(reversed(piece))])]


def messages(folder: str) -> list[tuple]:
    """Distinct messages (seq, topic, msg_key, msg_value, ingest_ts)."""
    return duckdb.sql(f"SELECT DISTINCT ON (seq) seq, topic, msg_key, msg_value, ingest_ts "
                      f"FROM '{folder}/quote_messages.parquet'").fetchall()


def decode(key: str, value: str):
    names = key.split(",")
    values = [p[1:-1] if len(p) >= 2 and p[0] == '"' and p[-1] == '"' else p for p in split(value)]
    fields = {}
    for n, v in zip(names, values):
        fields[n] = v
    symbol = None
    if "symbol" in names and names.index("symbol") < len(values):
        symbol = values[names.index("symbol")]
    return names, values, fields, symbol


def reason(key, value):
    if key is None:
        return "null_key"
    if value is None:
        return "null_value"
    names, values, _, symbol = decode(key, value)
    if "symbol" not in names:
        return "no_symbol_field"
    if len(values) < len(names):
        return "too_few_values"
    if symbol == "":
        return "empty_symbol"
    return None


def accepted(folder: str, topic: str | None = "live-quotes") -> list[dict]:
    out = []
    for seq, t, k, v, ts in messages(folder):
        if topic is not None and t != topic:
            continue
        if reason(k, v) is None:
            names, values, fields, symbol = decode(k, v)
            out.append(dict(seq=seq, topic=t, key=k, value=v, ts=ts, names=names, values=values,
                            fields=fields, symbol=symbol))
    return out


def latest(records: list[dict]) -> dict:
    best = {}
    for r in sorted(records, key=lambda r: r["seq"]):
        for f, v in r["fields"].items():
            if f != "symbol":
                best[(r["symbol"], f)] = (v, r["seq"])
    return best


def epoch_or_none(text):
    if text is not None and re.fullmatch(r"\s*[+-]?\d+\s*", text):
        return int(text)
    return None


def epoch_seconds(ts: dt.datetime) -> float:
    return (ts - dt.datetime(1970, 1, 1)).total_seconds()
