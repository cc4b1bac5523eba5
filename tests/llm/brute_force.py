"""Plain Python versions of what the operators return, for small tables. Rows are (doc_id, text) pairs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import xxhash

SPACE = " \t\n\x0b\x0c\r"
LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def kept_lines(rows):
    """(doc_id, lines, dropped lines, text that stays) of each row."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return out


def simhash(text, size=3):
    own = words((text or "").translate(LOWER))
    shingles = [" ".join(own[i : i + size]) for i in range(max(1, len(own) - size + 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(rows, distance=3):
    """(doc_id, fingerprint, least linked doc_id) of each row, from all pairs of fingerprints."""
    prints = {text: simhash(text) for _, text in rows}
    distinct = sorted(set(prints.values()))
    root = {f: f for f in distinct}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    least = {}
    for doc, text in rows:
        r = find(prints[text])
        least[r] = min(least.get(r, doc), doc)
    return [(doc, f"{prints[text]:016x}", least[find(prints[text])]) for doc, text in rows]


SECRETS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile(r"[0-9a-f]+"), 24),
}


def secrets(text):
    """(start, place of the kind, end) of every secret of the three base kinds."""
    found = []
    for k, (pattern, least) in enumerate(SECRETS.values()):
        for m in pattern.finditer(text or ""):
            if len(m[m.re.groups]) >= least:
                found.append((m.start(), k, m.end()))
    return sorted(found)


def text_counts(text):
    """(words, code points in words, marks, repeated lines, words in repeated windows of three)."""
    own = words(text)
    windows = Counter(zip(own, own[1:], own[2:]))
    repeated = {i + k for i, w in enumerate(zip(own, own[1:], own[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def surprises(texts, order=5):
    """The surprise per letter of each text under a modified Kneser-Ney model of all of them, one byte after the other."""
    padded = [b"\n" * (order - 1) + t.encode() for t in texts]
    counts = {order: Counter(t[i : i + order] for t in padded for i in range(len(t) - order + 1))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(sequence[1:] for sequence in counts[k + 1])
    off, total, given = {}, Counter(), Counter()
    for k, own in counts.items():
        seen = [max(1, sum(n == x for n in own.values())) for x in (1, 2, 3, 4)]
        y = seen[0] / (seen[0] + 2 * seen[1])
        off[k] = [max(0.1, min(x, x - (x + 1) * y * seen[x] / seen[x - 1])) for x in (1, 2, 3)]
        for sequence, n in own.items():
            total[k, sequence[:-1]] += n
            given[k, sequence[:-1]] += off[k][min(n, 3) - 1]

    def probability(sequence):
        k = len(sequence)
        if not k:
            return 1 / 256
        n, context = counts[k][sequence], (k, sequence[:-1])
        return (n - off[k][min(n, 3) - 1] + given[context] * probability(sequence[1:])) / total[context]

    letters = lambda text: sum(65 <= b <= 90 or 97 <= b <= 122 or b >= 192 for b in text.encode())
    log = lambda t: -sum(math.log(probability(t[i : i + order])) for i in range(len(t) - order + 1))
    return [log(t) / max(1, letters(text)) for t, text in zip(padded, texts)]
