"""Plain-Python restatements of the registry rules, used as test oracles.

They read the stored tables with pyarrow and apply each rule row by row, with
no Spark involved, so the Spark operators are checked against an independent
implementation.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections import Counter, defaultdict, deque

import numpy as np
import pyarrow.parquet as pq

COMPANY_TYPES = ("str", "str", "int", "int", "float", "str")
PARTNER_TYPES = ("str", "int", "str", "str", "str")
INT_RE = re.compile(r"-?[0-9]+")
FLOAT_RE = re.compile(r"-?([0-9]+([.][0-9]*)?|[.][0-9]+)")


def read(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def split_fields(s: str) -> list[str]:
    out, i, n = [], 0, len(s)
    while True:
        if i < n and s[i] == '"':
            j = i + 1
            while j < n:
                if s[j] != '"':
                    j += 1
                elif j + 1 < n and s[j + 1] == '"':
                    j += 2
                else:
                    break
            if j < n and (j + 1 == n or s[j + 1] == ";"):
                out.append(s[i : j + 1])
                if j + 1 == n:
                    return out
                i = j + 2
                continue
        k = s.find(";", i)
        if k == -1:
            out.append(s[i:])
            return out
        out.append(s[i:k])
        i = k + 1


def unquote(f: str | None):
    if f is None:
        return None
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        f = f[1:-1].replace('""', '"')
    return f or None


def typed(v, t):
    if v is None or t == "str":
        return v
    if t == "int":
        if INT_RE.fullmatch(v):
            x = int(v)
            return x if -(2**31) <= x < 2**31 else None
        return None
    v = v.strip(" ")
    if FLOAT_RE.fullmatch(v):
        return float(np.float32(v))
    return None


def decode(b: bytes, charset: str) -> str:
    s = b.decode("utf-8", "replace") if charset == "utf-8" else b.decode("latin-1")
    return s[:-1] if s.endswith("\r") else s


def is_blank(b: bytes) -> bool:
    return b in (b"", b"\r")


def candidates(files: list[dict]) -> dict[int, str]:
    out = {}
    for f in files:
        name = f["name"]
        if name.endswith(".csv"):
            if name.startswith("empresas_"):
                out[f["file_id"]] = "empresas"
            elif name.startswith("socio_"):
                out[f["file_id"]] = "socio"
    return out


def data_lines(lines: list[dict], file_ids) -> list[dict]:
    by_file = defaultdict(list)
    for r in lines:
        if r["file_id"] in file_ids:
            by_file[r["file_id"]].append(r)
    out = []
    for fid, rows in by_file.items():
        rows = sorted((r for r in rows if not is_blank(r["line"])), key=lambda r: r["line_no"])
        out.extend(rows[1:])
    return out


def parse(lines: list[dict], file_ids, types, charset: str = "utf-8") -> list[tuple]:
    out = []
    for r in data_lines(lines, file_ids):
        fields = split_fields(decode(r["line"], charset))
        vals = [typed(unquote(fields[i] if i < len(fields) else None), t) for i, t in enumerate(types)]
        out.append((r["file_id"], r["line_no"], *vals))
    return out


def quarantine(lines: list[dict], file_ids, types) -> list[tuple]:
    out = []
    for r in data_lines(lines, file_ids):
        try:
            r["line"].decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        fields = split_fields(decode(r["line"], "utf-8"))
        bad = not valid or len(fields) != len(types)
        for i, t in enumerate(types):
            if t in ("int", "float") and i < len(fields):
                v = unquote(fields[i])
                if v is not None and typed(v, t) is None:
                    bad = True
        if bad:
            out.append((r["file_id"], r["line_no"], r["line"]))
    return out


def latest(files: list[dict], category: str, as_of=None):
    cands = candidates(files)
    rows = [f for f in files if cands.get(f["file_id"]) == category and (as_of is None or f["modified_at"] <= as_of)]
    if not rows:
        return None
    return max(rows, key=lambda f: (f["modified_at"], f["name"].encode()))


def ranking(files: list[dict]) -> list[tuple]:
    cands = candidates(files)
    out = []
    for cat in ("empresas", "socio"):
        rows = [f for f in files if cands.get(f["file_id"]) == cat]
        rows.sort(key=lambda f: (f["modified_at"], f["name"].encode()), reverse=True)
        out.extend((cat, f["file_id"], i + 1) for i, f in enumerate(rows))
    return out


def gold(partners: list[tuple], companies: list[tuple], fc="foreign", size="03", n=1) -> list[tuple]:
    """partners: (cnpj, ..., code) with code last; companies: (cnpj, ..., cod_porte) with cod_porte last."""
    groups = defaultdict(lambda: [0, False])
    for p in partners:
        g = groups[p[0]]
        g[0] += 1
        g[1] = g[1] or p[-1] == fc
    by_id = defaultdict(list)
    for c in companies:
        if c[0] is not None:
            by_id[c[0]].append(c[-1])
    out = []
    for cnpj, (cnt, foreign) in groups.items():
        sizes = by_id.get(cnpj) if cnpj is not None else None
        if sizes:
            out.extend((cnpj, cnt, foreign, s == size and cnt > n) for s in sizes)
        else:
            out.append((cnpj, cnt, foreign, False))
    return out


def archive_rows(archives: list[dict], inbox="/landing/inbox") -> list[dict]:
    out = []
    for a in archives:
        path = a["path"]
        parent, _, name = path.rpartition("/")
        low = name.lower()
        if parent != inbox or a["length"] <= 0 or not low.endswith(".zip"):
            continue
        if "socio" not in low and "empresas" not in low:
            continue
        cat = "socio" if "socio" in low else "empresas"
        rec = {"path": path, "category": cat, "member": None, "member_bytes": None, "status": None,
               "line_count": None, "lines": []}
        try:
            with zipfile.ZipFile(io.BytesIO(a["content"])) as zf:
                info = next((z for z in zf.infolist() if not z.filename.endswith("/")), None)
                if info is None:
                    rec["status"] = "empty"
                else:
                    data = zf.read(info)
                    parts = data.split(b"\n")
                    if parts and parts[-1] == b"":
                        parts.pop()
                    rec.update(member=info.filename, member_bytes=info.file_size, status="landed",
                               line_count=len(parts), lines=parts)
        except Exception:
            rec["status"] = "failed"
        out.append(rec)
    return out


def owner_edges(companies: list[dict], partners: list[dict]) -> Counter:
    known = {c["cnpj"] for c in companies if c["cnpj"] is not None}
    edges = Counter()
    for p in partners:
        if p["tipo_socio"] == 1 and p["cnpj"] is not None and p["documento_socio"] in known:
            edges[(p["documento_socio"], p["cnpj"])] += 1
    return edges


def ancestors(edges) -> dict[tuple, int]:
    up = defaultdict(set)
    for owner, owned in edges:
        up[owned].add(owner)
    out = {}
    for start in list(up):
        seen = {}
        q = deque((a, 1) for a in up[start])
        while q:
            node, d = q.popleft()
            if node in seen:
                continue
            seen[node] = d
            q.extend((a, d + 1) for a in up.get(node, ()))
        for node, d in seen.items():
            out[(start, node)] = d
    return out


def shared_partner_groups(partners: list[dict]) -> dict[str, tuple[str, int]]:
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for p in partners:
        c = p["cnpj"]
        if c is None:
            continue
        parent.setdefault(c, c)
        d = p["documento_socio"]
        if d is None or "*" in d:
            continue
        if d in first:
            a, b = find(first[d]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[d] = c
    members = defaultdict(list)
    for c in parent:
        members[find(c)].append(c)
    out = {}
    for ms in members.values():
        g = min(ms, key=lambda s: s.encode())
        for m in ms:
            out[m] = (g, len(ms))
    return out
