"""Plain versions of the operators, for small inputs: what each must return."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

WHITE = " \t\n\x0b\f\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def kept_lines(docs, least=10):
    """(lines, dropped, text left) per document."""
    last = 2**63 - 1
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(WHITE))
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(last if doc_id is None else doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        own = last if doc_id is None else doc_id
        kept = [x for x in lines if len(key(x)) < least or min(holders[key(x)]) == own]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def benchmark_hits(docs, items, span=13):
    """(words, words hit, items found) per document."""
    known = defaultdict(set)
    for item_id, text in items:
        w = words(text)
        size = min(span, len(w))
        for at in range(len(w) - size + 1 if w else 0):
            known[tuple(w[at : at + size])].add(item_id)
    out = []
    for _, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in known}:
            for at in range(len(w) - size + 1):
                if own := known.get(tuple(w[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= own
        out.append((len(w), len(hit), sorted(i for i in found if i is not None)))
    return out


def fingerprint(text, shingle=4):
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", lower(text or "")) if x]
    parts = [w[i : i + shingle] for i in range(max(1, len(w) - shingle + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(" ".join(p).encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=4):
    """For each fingerprint, a number for its connected set."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def url_verdict(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = lower(host)
    fits = [(len(h), len(p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits, default=(0, 0, None, default))[2:])


def kept_bytes(docs, span=50):
    """(bytes, bytes removed, runs, bytes left) per document."""
    texts = [(d, (t or "").encode()) for d, t in docs]
    first = {}
    for doc_id, data in texts:
        for at in range(len(data) - span + 1):
            first[data[at : at + span]] = min(first.get(data[at : at + span], doc_id), doc_id)
    out = []
    for doc_id, data in texts:
        gone = np.zeros(len(data) + 2, bool)
        for at in range(len(data) - span + 1):
            gone[at + 1 : at + 1 + span] |= first[data[at : at + span]] < doc_id
        runs = int((np.diff(gone.astype(int)) == 1).sum())
        out.append((len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone[1:]) if not g)))
    return out


def kept_words(docs, window=20):
    """(words, words removed, text left) per document, in the order of their ids."""
    seen, out = set(), []
    for _, text in docs:
        own = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        gone = set()
        for at in range(len(own) - window + 1):
            run = tuple(own[at : at + window])
            if run in seen:
                gone |= set(range(at, at + window))
            seen.add(run)
        out.append((len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return out


def filter_audit(docs, labels):
    """{(part, order, step): counts} by running the filters one after another."""
    fails, first = {}, {}
    for doc_id, text, part in docs:
        text = text or ""
        own = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        capitals = sum("A" <= c <= "Z" for c in text)
        failed = "A" * (len(own) < 50) + "B" * (100 * len(set(own)) < 65 * len(own)) + "C" * (100 * capitals > 5 * len(text))
        failed += "D" * bool(set(text) & set("#$%&*|")) + "E" * (text in first)
        first.setdefault(text, doc_id)
        fails[doc_id] = failed, part or "", *labels.get(doc_id, (None, None))
    out, share = {}, defaultdict(int)
    for part in {own[1] for own in fails.values()}:
        for order in itertools.permutations("ABCDE"):
            left = {i for i, own in fails.items() if own[1] == part}
            every = set(left)
            for step, name in enumerate(order, 1):
                hit = {i for i in every if name in fails[i][0]}
                gone, left = left & hit, left - hit
                share[part, name] += len(gone)
                lost = [sum(fails[i][k] == 1 for i in gone) for k in (2, 3)]
                out[part, "".join(order), step] = [len(left), len(gone), len(hit - gone), sum(fails[i][0] == name for i in every), *lost]
    return {key: (*counts, share[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def ranked(docs, items, top=20):
    """(item_id, rank, doc_id, score) by scoring every document."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
    own = {i: Counter(terms(text)) for i, text in docs}
    own = {i: c for i, c in own.items() if c}
    total, held = sum(c.total() for c in own.values()), Counter(t for c in own.values() for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for i, c in own.items():
            m = 75 + 25 * c.total() * len(own) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(own) + 2) / (2 * held[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c), i))
        out += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1)]
    return out
