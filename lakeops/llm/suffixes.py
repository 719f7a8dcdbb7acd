"""Suffix arrays by linear grouping: suffixes are grouped by their longest Lyndon prefix, then sorted."""

from __future__ import annotations

from collections import defaultdict


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes in lexicographic order (a suffix sorts before its own extensions).

    First phase: groups begin as suffixes of equal first byte and are processed from the highest down.
    Every suffix points to the nearest one before it in a lower group. The suffixes pointed to are moved
    to the end of their groups, those with more pointers last; in the end all suffixes of a group share
    their longest Lyndon prefix. Second phase: in sorted order, each suffix puts the one before it, and
    those that this one's pointers lead to, on the next free places of their groups.
    """
    n = len(text) + 1
    codes = [*(c + 1 for c in text), 0]  # the end is smaller than any byte
    order = sorted(range(n), key=codes.__getitem__)
    place, group = [0] * n, [0] * n
    first: dict[int, int] = {}
    for at, s in enumerate(order):
        place[s], group[s] = at, first.setdefault(codes[s], at)
    size = [0] * n
    for g in group:
        size[g] += 1
    before = [-1] * n
    end = n
    while end:
        low = group[order[end - 1]]
        if end - low == 1:  # most groups end up with one suffix
            s, end = order[low], low
            j = s - 1
            while j >= 0 and group[j] >= low:
                j = before[j]
            before[s] = j
            if j >= 0 and size[g := group[j]] > 1:
                size[g] -= 1
                last, at = g + size[g], place[j]
                other = order[last]
                order[at], order[last], place[other], place[j], group[j], size[last] = other, j, at, last, last, 1
            continue
        members = sorted(order[low:end])
        pointed: dict[int, int] = {}
        for s in members:
            j = s - 1
            while j >= 0 and group[j] >= low:
                j = before[j]
            before[s] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        if len({group[j] for j in pointed}) == len(pointed):  # each is alone in its group's move
            for j in pointed:
                if size[g := group[j]] > 1:
                    size[g] -= 1
                    last, at = g + size[g], place[j]
                    other = order[last]
                    order[at], order[last], place[other], place[j], group[j], size[last] = other, j, at, last, last, 1
            end = low
            continue
        by_count = defaultdict(list)
        for s, times in pointed.items():
            by_count[times].append(s)
        for times in sorted(by_count, reverse=True):
            together = defaultdict(list)
            for s in by_count[times]:
                together[group[s]].append(s)
            for g, moved in together.items():
                last = g + size[g]
                for s in moved:
                    last -= 1
                    other, at = order[last], place[s]
                    order[at], order[last], place[other], place[s] = other, s, at, last
                if last > g:
                    size[last], size[g] = len(moved), last - g
                    for s in moved:
                        group[s] = last
        end = low
    free = list(range(n))
    out, placed = [-1] * n, bytearray(n)
    out[0], placed[n - 1] = n - 1, 1
    for at in range(n):
        j = out[at] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            at_free = free[g]
            out[at_free] = j
            free[g] = at_free + 1
            placed[j] = 1
            j = before[j]
    return out[1:]
