"""Suffix arrays by induced sorting, and common prefix lengths, on numpy arrays."""

from __future__ import annotations

import numpy as np

NARROW = 512


def _types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one."""
    step = np.sign(np.diff(text.astype(np.int64)))
    index = np.where(step != 0, np.arange(len(step)), len(step) - 1)
    smaller = np.append(step[np.minimum.accumulate(index[::-1])[::-1]] > 0, True)
    return smaller


def _place(sa: np.ndarray, text: np.ndarray, small: np.ndarray, wanted: bool, came: np.ndarray,
           free: np.ndarray, way: int) -> None:
    """Puts the suffixes before those in ``came`` into the next free places of their letters."""
    before = came[came > 0] - 1
    before = before[small[before] == wanted]
    if not len(before):
        return
    letters = text[before]
    order = np.argsort(letters, kind="stable")
    letters = letters[order]
    starts = np.flatnonzero(np.append(True, letters[1:] != letters[:-1]))
    counts = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(starts, counts)
    sa[free[letters] + way * place] = before[order]
    free[letters[starts]] += way * counts


def _induce_narrow(text: np.ndarray, small: np.ndarray, lms: np.ndarray, ends: np.ndarray
                   ) -> np.ndarray:
    """Few letters: whole letters at a time."""
    sa = np.full(len(text), -1, np.int64)
    begins = np.append(0, ends[:-1])
    of_lms = np.searchsorted(text[lms], np.arange(len(ends) + 1))
    head = begins.copy()
    for c in range(len(ends)):
        done = begins[c]
        while done < head[c]:
            came, done = sa[done:head[c]], head[c]
            _place(sa, text, small, False, came, head, 1)
        _place(sa, text, small, False, lms[of_lms[c]:of_lms[c + 1]], head, 1)
    tail = ends - 1
    for c in range(len(ends) - 1, -1, -1):
        done = ends[c] - 1
        while done > tail[c]:
            came, done = sa[tail[c] + 1:done + 1][::-1], tail[c]
            _place(sa, text, small, True, came, tail, -1)
        _place(sa, text, small, True, sa[begins[c]:head[c]][::-1], tail, -1)
    sa[0] = len(text) - 1
    return sa


def _induce_wide(text: np.ndarray, small: np.ndarray, lms: np.ndarray, ends: np.ndarray
                 ) -> np.ndarray:
    """Many letters: one suffix at a time."""
    letters, is_small, size = text.tolist(), small.tolist(), len(text)
    sa = [-1] * size
    counts = np.bincount(text[lms], minlength=len(ends))
    first = ends - counts
    place = first[text[lms]] + np.arange(len(lms)) - np.append(0, np.cumsum(counts)[:-1])[text[lms]]
    for at, suffix in zip(place.tolist(), lms.tolist()):
        sa[at] = suffix
    head = np.append(0, ends[:-1]).tolist()
    for i in range(size):
        before = sa[i] - 1
        if before >= 0 and not is_small[before]:
            c = letters[before]
            sa[head[c]] = before
            head[c] += 1
    tail = (ends - 1).tolist()
    for i in range(size - 1, -1, -1):
        before = sa[i] - 1
        if before >= 0 and is_small[before]:
            c = letters[before]
            sa[tail[c]] = before
            tail[c] -= 1
    sa[0] = size - 1
    return np.array(sa, np.int64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the sorted suffixes of ``text``, whose last letter is 0 and the only 0.

    Suffixes are classified as smaller or larger than their successor. The
    substrings between leftmost smaller suffixes are sorted by induction and
    named; their own order comes from the suffix array of the names, and
    induces that of all suffixes.
    """
    if len(text) == 1:
        return np.zeros(1, np.int64)
    small = _types(text)
    ends = np.cumsum(np.bincount(text))
    induce = _induce_narrow if len(ends) <= NARROW else _induce_wide
    leftmost = np.append(False, small[1:] & ~small[:-1])
    lms = np.flatnonzero(leftmost)
    found = induce(text, small, lms[np.argsort(text[lms], kind="stable")], ends)
    order = found[leftmost[found]]
    length = np.zeros(len(text), np.int64)
    length[lms] = np.diff(np.append(lms, len(text)))
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    active, step = np.flatnonzero(same), 0
    while len(active):
        x, y = a[active], b[active]
        equal = text[np.minimum(x + step, len(text) - 1)] == text[np.minimum(y + step, len(text) - 1)]
        same[active[~equal]] = False
        active = active[equal & (step < length[x])]
        step += 1
    name = np.zeros(len(text), np.int64)
    name[order] = np.append(0, np.cumsum(~same))
    names = name[lms]
    if names.max() + 1 < len(lms):
        order = lms[suffix_array(names)]
    return induce(text, small, order, ends)


def common_prefixes(text: np.ndarray, sa: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per start, in text order: the suffix sorted before it and their common length.

    Where the letters before both suffixes agree, the length is one less than
    at the start before; only the other lengths are counted, eight bytes at a
    time. ``text`` holds bytes.
    """
    size = len(text)
    before = np.empty(size, np.int64)
    before[sa[1:]], before[sa[0]] = sa[:-1], -1
    padded = np.concatenate([text.astype(np.uint8), np.zeros(16, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[:size + 8]
    words = np.ascontiguousarray(words).view("<u8")[:, 0]
    places = np.arange(size)
    follows = (before > 0) & (places > 0)
    follows[follows] = text[places[follows] - 1] == text[before[follows] - 1]
    counted = np.flatnonzero(~follows)
    length = np.zeros(size, np.int64)
    active = counted[before[counted] >= 0]
    while len(active):
        x = words[active + length[active]] ^ words[before[active] + length[active]]
        whole = x == 0
        length[active] += np.where(whole, 8, np.bitwise_count((x & -x) - np.uint64(1)) >> 3)
        active = active[whole]
    source = np.maximum.accumulate(np.where(follows, 0, places))
    return before, length[source] - (places - source)
