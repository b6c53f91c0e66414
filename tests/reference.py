"""Plain-Python statements of some rules, used as brute-force references in tests."""

from __future__ import annotations

import base64
import binascii
import re


def decode_text(text: str | None) -> str | None:
    """Base64 text -> str: foreign characters dropped, padding optional, bad UTF-8 replaced."""
    if text is None:
        return None
    cleaned = re.sub(r"[^A-Za-z0-9+/=]", "", text)
    m = re.fullmatch(r"([A-Za-z0-9+/]*)(=*)", cleaned)
    if m is None:
        return None
    core, pad = m.groups()
    if len(core) % 4 == 1 or len(pad) > 2:
        return None
    if pad and (len(core) + len(pad)) % 4 != 0:
        return None
    try:
        raw = base64.b64decode(core + "=" * (-len(core) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None
    return raw.decode("utf-8", errors="replace")


def tokens(categories: str | None) -> list[str]:
    """Comma-split category tokens, each stripped of white space as str.strip() does."""
    if categories is None:
        return []
    return [t.strip() for t in categories.split(",")]


def pagerank(edges: list[tuple[str, str]], nodes: list[str], d: float = 0.85,
             rounds: int = 1000) -> dict[str, float]:
    """Power iteration with dangling mass spread uniformly."""
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = [0] * n
    for s, _ in edges:
        out[idx[s]] += 1
    rank = [1.0 / n] * n
    for _ in range(rounds):
        contrib = [0.0] * n
        for s, t in edges:
            contrib[idx[t]] += rank[idx[s]] / out[idx[s]]
        dangling = sum(r for r, o in zip(rank, out) if o == 0)
        new = [(1 - d) / n + d * (c + dangling / n) for c in contrib]
        if max(abs(a - b) for a, b in zip(new, rank)) < 1e-15:
            rank = new
            break
        rank = new
    return dict(zip(nodes, rank))


def components(edges: list[tuple[str, str]], nodes: list[str]) -> dict[str, str]:
    """Smallest id of each node's weakly connected component (union-find)."""
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in nodes}
