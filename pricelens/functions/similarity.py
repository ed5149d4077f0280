"""Token-set name similarity and greedy clustering inside one block.

These run inside ``applyInPandas`` on one bounded block at a time; Spark
spreads the blocks over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings.

    Bit-parallel over Python integers (Hyyrö 2004): one pass over ``b``
    with word-level operations on a bit vector as long as ``a``.
    """
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        m = masks.get(ch, 0)
        u = v & m
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio(a: str, b: str) -> float:
    """200 × LCS / (len a + len b); 0 when both are empty."""
    total = len(a) + len(b)
    if total == 0:
        return 0.0
    return 200.0 * lcs_length(a, b) / total


def _token_parts(a: str, b: str, ta: frozenset | None = None, tb: frozenset | None = None) -> tuple[str, str, str] | None:
    """(I, A, B) of two names: sorted shared tokens, and I followed by each side's rest."""
    ta = set(a.split()) if ta is None else ta
    tb = set(b.split()) if tb is None else tb
    if not ta or not tb:
        return None
    shared = " ".join(sorted(ta & tb))
    rest_a = " ".join(sorted(ta - tb))
    rest_b = " ".join(sorted(tb - ta))
    full_a = (shared + " " + rest_a).strip() if shared else rest_a
    full_b = (shared + " " + rest_b).strip() if shared else rest_b
    return shared, full_a, full_b


def _prefix_ratio(prefix: str, whole: str) -> float:
    """ratio(prefix, whole) where ``prefix`` starts ``whole``: its LCS is its own length."""
    total = len(prefix) + len(whole)
    return 200.0 * len(prefix) / total if total else 0.0


def token_set_score(a: str, b: str, needed: float = 0.0, ta: frozenset | None = None, tb: frozenset | None = None) -> float:
    """Token-set similarity of two names in 0..100.

    With I the sorted shared tokens and A, B the shared tokens followed by
    each side's sorted remaining tokens, the best of ratio(I, A),
    ratio(I, B) and ratio(A, B). I starts both A and B, so the first two
    need no LCS. When even the length bound of ratio(A, B) cannot reach
    ``needed`` and neither closed form does, the LCS is skipped and the
    returned value (below ``needed``) is only an upper bound. ``ta`` and
    ``tb`` are the names' token sets when the caller has them already.
    """
    parts = _token_parts(a, b, ta, tb)
    if parts is None:
        return 0.0
    shared, full_a, full_b = parts
    best = max(_prefix_ratio(shared, full_a), _prefix_ratio(shared, full_b))
    la, lb = len(full_a), len(full_b)
    bound = 200.0 * min(la, lb) / (la + lb) if la + lb else 0.0
    if bound <= best:
        return best
    if best < needed and bound < needed:
        return bound
    return max(best, ratio(full_a, full_b))


def _eligible(store_a, store_b, name_a: str, name_b: str) -> bool:
    return store_a is not None and store_b is not None and store_a != store_b and bool(name_a) and bool(name_b)


def block_pairs(rows: list[tuple], bonus: float, threshold: float) -> Iterable[tuple[int, int, float]]:
    """All qualifying pairs (row_a, row_b, score) of one block in listing order.

    ``rows`` are (row_ord, store, name_clean, brand_clean), already sorted
    in listing order. Stores are compared before names are scored.
    """
    cache: dict[tuple[str, str, float], float] = {}
    tokens = {r[2]: frozenset(r[2].split()) for r in rows}
    for i, (ra, sa, na, ba) in enumerate(rows):
        for rb, sb, nb, bb in rows[i + 1:]:
            if not _eligible(sa, sb, na, nb):
                continue
            extra = bonus if ba and ba == bb else 0.0
            key = (na, nb, extra)
            base = cache.get(key)
            if base is None:
                base = cache[key] = token_set_score(na, nb, threshold - extra, tokens[na], tokens[nb])
            s = min(base + extra, 100.0)
            if s >= threshold:
                yield ra, rb, s


def greedy_clusters(rows: list[tuple], bonus: float, threshold: float) -> list[tuple[int, int, float]]:
    """Greedy star clusters of one block: (row_ord, seed_row, confidence).

    Rows are visited in listing order; each unassigned row seeds a group and
    claims every later unassigned row it pairs with. Members never recruit.
    A seed's confidence is its score with its first member; seeds that claim
    nobody stay unassigned.
    """
    assigned = [False] * len(rows)
    cache: dict[tuple[str, str, float], float] = {}
    tokens = {r[2]: frozenset(r[2].split()) for r in rows}
    out: list[tuple[int, int, float]] = []
    for i, (ra, sa, na, ba) in enumerate(rows):
        if assigned[i]:
            continue
        members: list[tuple[int, float]] = []
        for j in range(i + 1, len(rows)):
            if assigned[j]:
                continue
            rb, sb, nb, bb = rows[j]
            if not _eligible(sa, sb, na, nb):
                continue
            extra = bonus if ba and ba == bb else 0.0
            key = (na, nb, extra)
            base = cache.get(key)
            if base is None:
                base = cache[key] = token_set_score(na, nb, threshold - extra, tokens[na], tokens[nb])
            s = min(base + extra, 100.0)
            if s >= threshold:
                members.append((j, s))
        if not members:
            continue
        assigned[i] = True
        out.append((ra, ra, members[0][1]))
        for j, s in members:
            assigned[j] = True
            out.append((rows[j][0], ra, s))
    return out
