"""Plain-Python versions of queries, for comparison on small tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pandas as pd

from recallgrid.functions.folding import fold_text_value
from recallgrid.sources.workbooks import NA_TOKENS


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _missing(v) -> bool:
    if v is None:
        return True
    if isinstance(v, (str, bytes, list, tuple, dict)):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def records(df: pd.DataFrame):
    out = []
    for row in df.itertuples(index=False):
        out.append(tuple(None if _missing(v) else v for v in row))
    return out


def _int(v):
    return None if v is None else int(v)


def risk_rows_folded(folder: str):
    notice = records(load(folder, "notice"))
    insp = records(load(folder, "inspection"))
    comp = records(load(folder, "company"))
    by_i, by_c = defaultdict(list), defaultdict(list)
    for r in insp:
        if r[0] is not None and r[1] is not None:
            by_i[(fold_text_value(r[0]), _int(r[1]))].append(r)
    for r in comp:
        if r[0] is not None and r[1] is not None:
            by_c[(fold_text_value(r[0]), _int(r[1]))].append(r)
    count = 0
    for n in notice:
        if n[2] is None or n[3] is None or n[4] is None:
            continue
        key = (fold_text_value(n[0]), _int(n[1])) if n[0] is not None and n[1] is not None else None
        i = len(by_i.get(key, [])) if key else 0
        c = len(by_c.get(key, [])) if key else 0
        count += max(i, 1) * max(c, 1)
    return count


def components(folder: str):
    comp = records(load(folder, "company"))
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_reg = defaultdict(list)
    for r in comp:
        if r[0] is None or r[4] is None:
            continue
        node = f"{r[0]}/{'NULL' if r[1] is None else int(r[1])}"
        parent.setdefault(node, node)
        by_reg[r[4].replace("-", "")].append(node)
    for nodes in by_reg.values():
        for other in nodes[1:]:
            union(nodes[0], other)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        label = min(nodes)
        for node in nodes:
            out[node] = (label, len(nodes))
    return out


def canonical(text):
    try:
        return "j" + json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)
    except (TypeError, ValueError):
        return None if text is None else "t" + text


def dedup(folder: str):
    ex = records(load(folder, "training_example"))
    groups = defaultdict(list)
    for r in ex:
        groups[(canonical(r[1]), r[2])].append(r)
    out = {}
    for rows in groups.values():
        first = min(rows, key=lambda r: r[0])
        out[first[0]] = (first[1], first[2], len(rows))
    return out


def conflicts(folder: str):
    ex = records(load(folder, "training_example"))
    groups = defaultdict(list)
    for r in ex:
        groups[canonical(r[1])].append(r)
    out = {}
    for rows in groups.values():
        outs = sorted({r[2] for r in rows if r[2] is not None})
        if len(outs) >= 2:
            first = min(rows, key=lambda r: r[0])
            out[first[0]] = (first[1], len(outs), outs)
    return out


def workbook_rows(folder: str):
    cells = records(load(folder, "sheet_cell"))
    landed = {r[0]: r[1] for r in records(load(folder, "landed_file"))}
    sheet = [c for c in cells if c[1] == 1]
    files = defaultdict(list)
    for c in sheet:
        files[c[0]].append(c)
    out = {}
    for fid, cs in files.items():
        width = max(c[3] for c in cs)
        head = {c[3]: c[6] for c in cs if c[2] == 1}
        names, seen = [], Counter()
        for k in range(1, width + 1):
            base = head.get(k)
            if base is None:
                base = f"Unnamed: {k - 1}"
            n = seen[base]
            seen[base] += 1
            names.append(base if n == 0 else f"{base}.{n}")
        rows = defaultdict(dict)
        for c in cs:
            if c[2] > 1:
                rows[c[2]][c[3]] = c
        for row_no, by_col in rows.items():
            values = {}
            for k, name in enumerate(names, start=1):
                c = by_col.get(k)
                values[name] = None if c is None else _value(c)
            out[(fid, row_no)] = (landed.get(fid), values)
    return out


def _value(c):
    kind, is_date, text = c[4], c[5], c[6]
    if kind == "e" or text is None or text in NA_TOKENS:
        return None
    if kind == "n" and is_date:
        day = pd.Timestamp("1899-12-30") + pd.Timedelta(days=int(float(text) // 1))
        return day.strftime("%Y-%m-%d")
    if kind == "b":
        return "true" if text in ("1", "TRUE", "true", "True") else "false"
    return text


def _named_cells(folder: str):
    """(source, file, column name, cell) for data cells of readable files."""
    cells = records(load(folder, "sheet_cell"))
    landed = {r[0]: r[1] for r in records(load(folder, "landed_file"))}
    files = defaultdict(list)
    for c in cells:
        if c[1] == 1:
            files[c[0]].append(c)
    out = []
    columns = set()
    for fid, cs in files.items():
        width = max(c[3] for c in cs)
        head = {c[3]: c[6] for c in cs if c[2] == 1}
        names, seen = {}, Counter()
        for k in range(1, width + 1):
            base = head.get(k) if head.get(k) is not None else f"Unnamed: {k - 1}"
            n = seen[base]
            seen[base] += 1
            names[k] = base if n == 0 else f"{base}.{n}"
            columns.add((landed.get(fid), names[k]))
        for c in cs:
            if c[2] > 1 and _value(c) is not None:
                out.append((landed.get(fid), fid, names[c[3]], c))
    return out, columns


def infer_types(folder: str):
    cells, columns = _named_cells(folder)
    groups = defaultdict(list)
    for src, _, name, c in cells:
        groups[(src, name)].append(c)
    out = {}
    for key in columns:
        cs = groups.get(key, [])
        n = len(cs)
        if n == 0:
            t = "string"
        elif all(c[4] == "b" for c in cs):
            t = "boolean"
        elif all(c[4] == "n" and c[5] for c in cs):
            t = "timestamp"
        elif all(c[4] == "n" and _is_long(c[6]) for c in cs):
            t = "bigint"
        elif all(c[4] == "n" for c in cs):
            t = "double"
        else:
            t = "string"
        out[key] = (t, n)
    return out


def _is_long(text):
    import re
    return bool(re.fullmatch(r"[+-]?[0-9]+", text or "")) and -2**63 <= int(text) < 2**63


def drift(folder: str):
    cells, _ = _named_cells(folder)
    per_file = defaultdict(list)
    for src, fid, name, c in cells:
        per_file[(src, name, fid)].append(c)
    classes = defaultdict(set)
    files = defaultdict(set)
    for (src, name, fid), cs in per_file.items():
        if all(c[4] == "n" and c[5] for c in cs):
            k = "date"
        elif all(c[4] == "n" for c in cs):
            k = "number"
        elif all(c[4] == "b" for c in cs):
            k = "boolean"
        else:
            k = "text"
        classes[(src, name)].add(k)
        files[(src, name)].add(fid)
    return {key: (sorted(v), len(files[key])) for key, v in classes.items() if len(v) >= 2}


def header_mismatch(folder: str):
    from recallgrid.schemas import SOURCE_COLUMNS
    cells = records(load(folder, "sheet_cell"))
    landed = {r[0]: r[1] for r in records(load(folder, "landed_file"))}
    readable = {c[0] for c in cells if c[1] == 1}
    out = {}
    for fid in readable:
        heads = [c[6] for c in cells if c[0] == fid and c[1] == 1 and c[2] == 1 and c[6] is not None]
        expected = SOURCE_COLUMNS.get(landed.get(fid), [])
        missing = sorted(set(expected) - set(heads))
        unexpected = sorted(set(heads) - set(expected))
        repeated = sorted(h for h, n in Counter(heads).items() if n > 1)
        if missing or unexpected or repeated:
            out[fid] = (missing, unexpected, repeated)
    return out


CANDIDATE_COLUMNS = ["product_name", "country", "inspection_item", "inspection_result", "recall_action",
                     "risk_grade", "product_type", "manufactured_on", "shelf_life", "company_type"]


def folded_groups_min(rows, key_cols):
    """Group rows (dicts) by folded values of key_cols; min spelling per column."""
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(fold_text_value(r[c]) for c in key_cols)].append(r)
    out = []
    for rs in groups.values():
        out.append(tuple(min((r[c] for r in rs if r[c] is not None), default=None) for c in key_cols))
    return sorted(out, key=repr)


def fold_groups(folder: str):
    notice = load(folder, "notice")
    company = load(folder, "company")
    cols = {"notice.prdct_type_nm": notice["prdct_type_nm"], "notice.plor_nm": notice["plor_nm"],
            "notice.prdct_nm": notice["prdct_nm"], "company.bzenty_nm": company["bzenty_nm"]}
    out = {}
    for name, series in cols.items():
        counts = Counter(v for v in series if v is not None and not (isinstance(v, float) and pd.isna(v)))
        groups = defaultdict(list)
        for v, n in counts.items():
            groups[fold_text_value(v)].append((v, n))
        for vs in groups.values():
            if len(vs) >= 2:
                spellings = sorted(v for v, _ in vs)
                out[(name, spellings[0])] = (spellings, sum(n for _, n in vs))
    return out
