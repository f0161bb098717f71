"""Per-trace tree walks, run inside ``applyInPandas`` on one trace at a time.

A trace is bounded (hundreds to a few thousand spans), so building its parent
links in pandas inside the task is cheap; Spark partitions and shuffles the
traces. Timestamps are handled as integer microseconds.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd

def _links(pdf: pd.DataFrame):
    ids = set(pdf["SpanId"])
    children = defaultdict(list)
    roots = []
    missing = {}
    for sid, pid in zip(pdf["SpanId"], pdf["ParentSpanId"]):
        if pid == "" or pid == sid:
            roots.append(sid)
        elif pid in ids:
            children[pid].append(sid)
        else:
            missing.setdefault(pid, []).append(sid)
    return ids, children, roots, missing


def tree_depths(pdf: pd.DataFrame) -> pd.DataFrame:
    """Depth and child count of every span of one de-duplicated trace, plus one
    placeholder root per missing parent id."""
    org, trace = pdf["OrgId"].iloc[0], pdf["TraceId"].iloc[0]
    ids, children, roots, missing = _links(pdf)
    depth: dict[str, int] = {}
    queue = deque()
    for r in roots:
        depth[r] = 0
        queue.append(r)
    for pid, kids in missing.items():
        for k in kids:
            depth[k] = 1
            queue.append(k)
    while queue:
        node = queue.popleft()
        for c in children.get(node, ()):
            if c not in depth:
                depth[c] = depth[node] + 1
                queue.append(c)
    # Spans only reachable through a parent cycle: break the cycle at them.
    for sid in pdf["SpanId"]:
        if sid not in depth:
            depth[sid] = 0
            queue.append(sid)
            while queue:
                node = queue.popleft()
                for c in children.get(node, ()):
                    if c not in depth:
                        depth[c] = depth[node] + 1
                        queue.append(c)
    rows = {
        "OrgId": [org] * len(pdf),
        "TraceId": [trace] * len(pdf),
        "SpanId": list(pdf["SpanId"]),
        "ParentSpanId": list(pdf["ParentSpanId"]),
        "ServiceName": list(pdf["ServiceName"]),
        "Depth": [depth[s] for s in pdf["SpanId"]],
        "ChildCount": [len(children.get(s, ())) for s in pdf["SpanId"]],
        "IsPlaceholder": [False] * len(pdf),
    }
    out = pd.DataFrame(rows)
    if missing:
        ph = pd.DataFrame({
            "OrgId": org, "TraceId": trace, "SpanId": list(missing.keys()), "ParentSpanId": "", "ServiceName": "",
            "Depth": 0, "ChildCount": [len(v) for v in missing.values()], "IsPlaceholder": True,
        })
        out = pd.concat([out, ph], ignore_index=True)
    out["Depth"] = out["Depth"].astype("int32")
    out["ChildCount"] = out["ChildCount"].astype("int32")
    return out


def _top_down(pdf: pd.DataFrame) -> list[tuple[str, str | None]]:
    """Every span with its parent (None for the top of a tree), parents first.

    Spans that only a cycle of parents reaches start a tree of their own.
    """
    _, children, roots, missing = _links(pdf)
    order: list[tuple[str, str | None]] = []
    placed: set[str] = set()
    for top in [*roots, *(k for kids in missing.values() for k in kids), *pdf["SpanId"]]:
        level = [(top, None)] if top not in placed else []
        while level:
            level = [(s, p) for s, p in level if s not in placed]
            placed.update(s for s, _ in level)
            order += level
            level = [(child, s) for s, _ in level for child in children.get(s, ())]
    return order


def clock_skew(pdf: pd.DataFrame) -> pd.DataFrame:
    """How far each span's clock is off, judged at calls between services.

    A call cannot outlast its caller. Where a child from another service sticks
    out of a parent that is long enough to hold it, its clock is taken to be off
    by what centres it. A span of the same service shares its parent's clock.
    """
    spans = {s: (int(t), int(d), svc) for s, t, d, svc in zip(pdf["SpanId"], pdf["StartUs"], pdf["DurationUs"], pdf["ServiceName"])}
    offset: dict[str, int] = {}
    corrected: set[str] = set()
    for span, parent in _top_down(pdf):
        offset[span] = offset.get(parent, 0)
        if parent is None:
            continue
        start, length, service = spans[span]
        outer_start, outer_length, outer_service = spans[parent]
        room = outer_length - length
        lead = start + offset[span] - outer_start - offset[parent]
        if service != outer_service and room >= 0 and not 0 <= lead <= room:
            offset[span] += room // 2 - lead
            corrected.add(span)
    out = pdf[["OrgId", "TraceId", "SpanId", "ServiceName", "StartUs"]].copy()
    out["ShiftUs"] = [offset[s] for s in out["SpanId"]]
    out["Corrected"] = [s in corrected for s in out["SpanId"]]
    out["AdjustedStartUs"] = out["StartUs"] + out["ShiftUs"]
    return out


def overview_budget(pdf: pd.DataFrame, budget: int) -> pd.DataFrame:
    """At most ``budget`` spans that tell most about a trace, each with its ancestors.

    Errors come first, then the tops of trees, then the spans that took longest.
    A span whose missing ancestors no longer fit is passed over.
    """
    parent = dict(_top_down(pdf))
    facts = zip(pdf["SpanId"], pdf["StatusCode"], pdf["DurationMs"])
    ranked = sorted((0 if status == "Error" else 1 if parent[s] is None else 2, -float(took), s) for s, status, took in facts)
    names = ("error", "root", "duration")
    reason: dict[str, str] = {}
    for rank, _, span in ranked:
        chain, above = [], span
        while above is not None and above not in reason:
            chain.append(above)
            above = parent[above]
        if len(reason) + len(chain) <= budget:
            reason.update((s, names[rank] if s == span else "ancestor") for s in chain)
    out = pdf.loc[pdf["SpanId"].isin(list(reason)), ["OrgId", "TraceId", "SpanId"]].copy()
    out["Reason"] = [reason[s] for s in out["SpanId"]]
    out["TotalSpans"] = len(pdf)
    out["Truncated"] = len(pdf) > len(out)
    return out


def waterfall(pdf: pd.DataFrame) -> pd.DataFrame:
    """Depth and place from top to bottom of every span that a root leads to.

    Each missing parent becomes a root of its own that starts with its first child.
    """
    _, children, roots, missing = _links(pdf)
    start = dict(zip(pdf["SpanId"], pdf["StartUs"]))
    start |= {parent: min(start[kid] for kid in kids) for parent, kids in missing.items()}
    children |= missing

    def last_first(spans):
        return sorted(spans, key=lambda s: (start[s], s), reverse=True)

    place: dict[str, tuple[int, int]] = {}
    stack = [(root, 0) for root in last_first([*roots, *missing])]
    while stack:
        span, depth = stack.pop()
        place[span] = (depth, len(place) + 1)
        stack += [(kid, depth + 1) for kid in last_first(children.get(span, ()))]

    out = pdf[pdf["SpanId"].isin(list(place))].assign(IsPlaceholder=False)
    if missing:
        made = pd.DataFrame({
            "OrgId": pdf["OrgId"].iloc[0], "TraceId": pdf["TraceId"].iloc[0], "SpanId": list(missing), "ParentSpanId": "",
            "SpanName": "Missing Span", "ServiceName": "unknown", "StartUs": [start[s] for s in missing], "DurationMs": 0.0,
            "StatusCode": "Unset", "IsPlaceholder": True,
        })
        out = pd.concat([out, made], ignore_index=True) if len(out) else made
    out["Depth"] = [place[s][0] for s in out["SpanId"]]
    out["Position"] = [place[s][1] for s in out["SpanId"]]
    return out
