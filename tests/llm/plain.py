"""What operators on documents should return, worked out plainly from all texts at once."""

import re
from collections import Counter, defaultdict

import numpy as np


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def grouped(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def groups_of(texts):
    """Id, size of the shingle set, smallest id of the group and number of links of each text."""
    sets, holders, common = {}, defaultdict(list), Counter()
    for i, t in sorted(texts.items()):
        w = re.findall("[^\x20\x09-\x0D]+", lower(t))
        sets[i] = {tuple(w[k: k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
        for shingle in sets[i]:
            common.update((j, i) for j in holders[shingle])
            holders[shingle].append(i)
    links = [(i, j) for (i, j), n in common.items() if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n)]
    root, ends = grouped(links, sets), Counter(i for link in links for i in link)
    return {(i, len(s), root[i], ends[i]) for i, s in sets.items()}


def without_repeats_of(texts):
    """Bytes, removed ones and what is left of each text, by looking up every string of 50 bytes."""
    seen, want = {}, {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if seen.setdefault(data[k: k + 50], i) < i:
                gone[k: k + 50] = True
        want[i] = len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])
    return want


def benchmark_words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def contamination_of(texts, items):
    """Words, hit words, items found and the verdict for each text; ``items`` are pairs of id and text."""
    windows = defaultdict(set)
    for item, t in items:
        w = benchmark_words(t)
        for k in range(max(0, len(w) - 12) or bool(w)):
            windows[tuple(w[k: k + 13])].add(item)
    want = {}
    for i, t in texts.items():
        w, hit, found = benchmark_words(t), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[k: k + size])):
                    hit |= set(range(k, k + size))
                    found |= ids
        want[i] = len(w), len(hit), sorted(str(x) for x in found if x is not None), bool(hit) and 20 * len(hit) >= len(w)
    return want


BASE = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
               r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def secrets_of(text):
    """Start, place of the kind in BASE, kind and end of every strong part in a text, in order."""
    return sorted((m.start(), at, kind, m.end()) for at, (kind, (pattern, group, least)) in enumerate(BASE.items())
                  for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
