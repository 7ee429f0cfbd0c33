"""Plain versions of the corpus operators, for comparison on small inputs."""

import base64
import hashlib
import re
from collections import Counter, defaultdict

import xxhash

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def ascii_lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def licenses(text):
    """n_words, n_base, first_word, last_word and base labels."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def cut_repeats(texts: dict, length: int):
    """Per id: n_bytes, n_removed, n_spans and hash of what is left."""
    data = {k: (v or "").encode() for k, v in texts.items()}
    count = Counter(d[i : i + length] for d in data.values() for i in range(len(d) - length + 1))
    out = {}
    for k, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        out[k] = (len(d), sum(gone), spans, sha256(bytes(b for b, g in zip(d, gone) if not g)))
    return out


def copies(texts: dict):
    """Per id: keep_id, group_size, kept and hash of the text."""
    plain = {k: re.sub(r"[\x20\x09-\x0D]+", " ", v or "") for k, v in texts.items()}
    groups = defaultdict(list)
    for k, v in plain.items():
        groups[v].append(k)
    return {k: (min(groups[v]), len(groups[v]), k == min(groups[v]), sha256(v.encode())) for k, v in plain.items()}


def measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = text or ""
    words = spaced_words(text)
    lines = [line for line in text.split("\n") if spaced_words(line)]
    triples = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def fingerprint(text, size=4):
    words = spaced_words(ascii_lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: dict, radius=4):
    """Per id: the smallest id reachable over links of at most ``radius`` bits."""
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    distinct = {}
    for k in sorted(prints):
        first = distinct.setdefault(prints[k], k)
        root[k] = first
    values = list(distinct)
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= radius:
                x, y = sorted((find(distinct[a]), find(distinct[b])))
                root[y] = x
    return {k: find(k) for k in prints}


def warc_rows(pages: dict):
    """Per id: payload_bytes, payload_digest, record_type and refers_to."""
    data = {k: (v or "").encode() for k, v in pages.items()}
    first = {}
    for k in sorted(data):
        first.setdefault(data[k], k)
    return {
        k: (len(d), base64.b32encode(hashlib.sha1(d).digest()).decode(), "response" if first[d] == k else "revisit", None if first[d] == k else first[d])
        for k, d in data.items()
    }
