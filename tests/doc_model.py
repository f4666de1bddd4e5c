"""A plain-Python statement of the document rules, used as a brute-force check."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Context, Decimal

PLAIN_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
PLAIN_INTEGER = re.compile(r"[+-]?[0-9]+")
ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


# Wide enough for any digit string a document may hold.
WIDE = Context(prec=400)


class Bad(Exception):
    pass


class TooBig(Exception):
    pass


def _reject_constant(name):
    raise ValueError(name)


def decode(content):
    if content is None:
        return None, "invalid_json"
    try:
        text = bytes(content).decode("utf-8")
        return json.loads(text, parse_constant=_reject_constant, parse_float=Decimal), None
    except (UnicodeDecodeError, ValueError):
        return None, "invalid_json"


def _date(text):
    if not isinstance(text, str) or not ISO_DATE.fullmatch(text):
        raise Bad()
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        raise Bad()


def _price(v):
    if isinstance(v, bool) or v is None:
        raise Bad()
    if isinstance(v, str):
        if not PLAIN_DECIMAL.fullmatch(v):
            raise Bad()
        d = Decimal(v)
    elif isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, float):
        d = Decimal(repr(v))
    else:
        raise Bad()
    q = d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP, context=WIDE)
    if abs(q) >= Decimal(10) ** 12:
        raise TooBig()
    return q


def _volume_text(v):
    if not isinstance(v, str):
        raise Bad()
    return _volume(v)


def _volume(v):
    if isinstance(v, bool) or v is None:
        raise Bad()
    if isinstance(v, str):
        if not PLAIN_INTEGER.fullmatch(v):
            raise Bad()
        n = int(v)
    elif isinstance(v, (int, Decimal, float)):
        n = int(v)
    else:
        raise Bad()
    if not -(2**63) <= n < 2**63:
        raise TooBig()
    return n


def inspect(blob_path, content):
    """(ticker, reason, source, bars) with bars as (pos, date, o, h, l, c, v)."""
    ticker = re.sub(r"\.json$", "", blob_path.rsplit("/", 1)[-1])
    doc, reason = decode(content)
    if reason:
        return ticker, reason, None, []
    if isinstance(doc, dict) and "Time Series (Daily)" in doc:
        source, names = "alpha_vantage", ["1. open", "2. high", "3. low", "4. close", "5. volume"]
    elif isinstance(doc, dict) and doc.get("source") == "yahoo_finance":
        source, names = "yahoo_finance", ["open", "high", "low", "close", "volume"]
    else:
        return ticker, "unknown_shape", None, []
    too_big = False
    bars = []
    try:
        if source == "alpha_vantage":
            meta = doc.get("Meta Data")
            if not isinstance(meta, dict) or not isinstance(meta.get("2. Symbol"), str):
                raise Bad()
            _date(meta.get("3. Last Refreshed"))
            series = doc["Time Series (Daily)"]
            if not isinstance(series, dict):
                raise Bad()
            items = [(k, v) for k, v in sorted(series.items())]
        else:
            _date(doc.get("last_refreshed"))
            series = doc.get("bars")
            if not isinstance(series, list):
                raise Bad()
            items = [(b.get("date") if isinstance(b, dict) else None, b) for b in series]
        for pos, (day, fields) in enumerate(items):
            if not isinstance(fields, dict):
                raise Bad()
            values = []
            for name in names:
                if name not in fields:
                    raise Bad()
            bar_date = _date(day)
            for name, fn in zip(names, [_price] * 4 + [_volume_text if source == "alpha_vantage" else _volume]):
                try:
                    values.append(fn(fields[name]))
                except TooBig:
                    too_big = True
                    values.append(None)
            bars.append((pos, bar_date, *values))
    except Bad:
        return ticker, "malformed", None, []
    if len(ticker) > 10 or too_big:
        return ticker, "storage", None, []
    return ticker, None, source, bars
