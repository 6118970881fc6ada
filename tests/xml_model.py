"""Plain-Python shredding of exported event logs, used as a brute-force check."""

from __future__ import annotations

import datetime
import xml.etree.ElementTree as ET


def parse_ts(text):
    if text is None:
        return None
    try:
        t = datetime.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ")
    except ValueError:
        try:
            t = datetime.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            return None
    return t


def shred(logs):
    """logs: iterable of (log_id, session_name, xml). Returns (event rows, malformed ids)."""
    rows, bad = [], set()
    seen = set()
    for log_id, session, xml in logs:
        if log_id in seen:
            continue
        seen.add(log_id)
        try:
            root = ET.fromstring(xml)
        except ET.ParseError:
            bad.add(log_id)
            continue
        for i, e in enumerate(root.findall("event"), start=1):
            data = tuple(
                (d.get("name"), _text(d, "value"), _text(d, "text")) for d in e.findall("data")
            )
            action = tuple((a.get("name"), _text(a, "value")) for a in e.findall("action"))
            rows.append((log_id, i, session, e.get("name"), parse_ts(e.get("timestamp")), data, action))
    return rows, bad


def _text(node, tag):
    child = node.find(tag)
    if child is None:
        return None
    return child.text
