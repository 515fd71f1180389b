"""Plain-Python folds of the change feeds, used as brute-force references.

They apply the batches one after another exactly as the rules read, on
collected rows, so they only suit the small test tables.
"""

from __future__ import annotations

from collections import defaultdict

OPEN_END_YEAR = 9999


def _nl(v):
    """Sort key that puts NULL lowest."""
    return (v is not None, v)


def _flag_rank(flag):
    return 2 if flag is True else 1 if flag is False else 0


def event_replay(store_rows, change_rows):
    """Returns (final store dict, per-batch counts dict)."""
    store = {r["event_id"]: (r["event_date"], r["data"], r["deleted"]) for r in store_rows}
    by_batch = defaultdict(list)
    for r in change_rows:
        by_batch[r["batch_no"]].append(r)
    metrics = {}
    for b in sorted(by_batch):
        rows = by_batch[b]
        counts = {"inserted": 0, "updated": 0, "deleted": 0, "quarantined": 0}
        best = {}
        for r in rows:
            if r["event_id"] is None:
                counts["quarantined"] += 1
                continue
            k = (
                r["change_ts"],
                _flag_rank(r["deleted"]),
                _nl(r["data"]),
                _nl(r["event_date"]),
            )
            if r["event_id"] not in best or k > best[r["event_id"]][0]:
                best[r["event_id"]] = (k, r)
        for key, (_, c) in best.items():
            if key in store:
                if c["deleted"] is True:
                    del store[key]
                    counts["deleted"] += 1
                else:
                    store[key] = (c["event_date"], c["data"], store[key][2])
                    counts["updated"] += 1
            else:
                store[key] = (c["event_date"], c["data"], c["deleted"])
                counts["inserted"] += 1
        metrics[b] = counts
    return store, metrics


def event_lifecycles(store_rows, change_rows):
    """Per event [inserts, updates, deletes, skipped deletes], and the final store; unknown deletes do nothing."""
    store = {r["event_id"]: (r["event_date"], r["data"], r["deleted"]) for r in store_rows}
    counts = {key: [0, 0, 0, 0] for key in store}
    best = {}
    for r in change_rows:
        key = (r["batch_no"], r["event_id"])
        rank = (r["change_ts"], _flag_rank(r["deleted"]), _nl(r["data"]), _nl(r["event_date"]))
        if r["event_id"] is not None and (key not in best or rank > best[key][0]):
            best[key] = (rank, r)
    for (_, event), (_, r) in sorted(best.items(), key=lambda item: item[0]):
        own = counts.setdefault(event, [0, 0, 0, 0])
        if r["deleted"]:
            own[2 if event in store else 3] += 1
            store.pop(event, None)
        elif event in store:
            own[1] += 1
            store[event] = (r["event_date"], r["data"], store[event][2])
        else:
            own[0] += 1
            store[event] = (r["event_date"], r["data"], r["deleted"])
    return counts, store


def customer_type2_replay(version_rows, feed_rows, open_end):
    """Final type 2 dimension (list of tuples) after applying every feed batch in order."""
    dim = [
        [r["customer_id"], r["name"], r["address"], r["is_current"], r["effective_ts"], r["end_ts"]]
        for r in version_rows
    ]
    by_batch = defaultdict(list)
    for r in feed_rows:
        if r["customer_id"] is not None:
            by_batch[r["batch_no"]].append(r)
    for b in sorted(by_batch):
        best = {}
        for r in by_batch[b]:
            k = (r["effective_ts"], _nl(r["location"]), _nl(r["address"]), _nl(r["name"]), _nl(r["loaded_at"]))
            if r["customer_id"] not in best or k > best[r["customer_id"]][0]:
                best[r["customer_id"]] = (k, r)
        known = {row[0] for row in dim}
        opened = []
        for key, (_, s) in best.items():
            if key not in known:
                opened.append([key, s["name"], s["address"], True, s["effective_ts"], open_end])
                continue
            changed = False
            for row in dim:
                if (
                    row[0] == key
                    and row[3] is True
                    and row[2] is not None
                    and s["address"] is not None
                    and row[2] != s["address"]
                ):
                    row[3] = False
                    row[5] = s["effective_ts"]
                    changed = True
            if changed:
                opened.append([key, s["name"], s["address"], True, s["effective_ts"], open_end])
        dim.extend(opened)
    return [tuple(r) for r in dim]
