"""A sequential, single-machine model of the document change rules, for tests only."""

from __future__ import annotations

import json

OPS = ("insert", "replace", "patch", "upsert", "delete")


def _payload(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def replay(base: dict[str, str], changes: list[tuple], default: dict | None = None):
    """Return (collection as dict of parsed docs, outcome per change_id)."""
    docs = {k: json.loads(v) for k, v in base.items()}
    outcomes = {}
    seen = {}
    for change_id, _id, op, doc in changes:
        seen.setdefault(change_id, (change_id, _id, op, doc))
    for change_id, _id, op, doc in sorted(seen.values(), key=lambda r: r[0]):
        payload = _payload(doc)
        if op not in OPS or (op != "delete" and payload is None):
            outcomes[change_id] = "invalid"
            continue
        exists = _id in docs
        if op == "insert":
            outcomes[change_id] = "failed" if exists else "inserted"
            if not exists:
                docs[_id] = payload
        elif op == "replace":
            outcomes[change_id] = "modified" if exists else "inserted"
            docs[_id] = payload
        elif op == "patch":
            outcomes[change_id] = "modified" if exists else "failed"
            if exists:
                docs[_id].update(payload)
        elif op == "upsert":
            outcomes[change_id] = "modified" if exists else "inserted"
            if exists:
                docs[_id].update(payload)
            else:
                docs[_id] = dict(default) if default is not None else payload
        else:
            outcomes[change_id] = "deleted" if exists else "failed"
            docs.pop(_id, None)
    return docs, outcomes
