"""Secrets in text: known forms, and strings that look random.

Strings of many letters and digits are candidates. A window slides over each, its
character counts are kept up to date by the one character that leaves and the one
that enters, and with them the Shannon entropy of the window. A string whose highest
entropy reaches the bound of its character class is reported, unless it is on the
allow list."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.common import text_or_empty

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE, DIGIT = re.compile(r"[A-Za-z0-9+/_=-]{20,}"), re.compile("[0-9]")
WINDOW = 20
#: Bits per character that a window of each class needs, most specific class first.
CLASSES = (
    ("digits", re.compile(r"[0-9]+"), 9.0),
    ("hex", re.compile(r"[0-9A-Fa-f]+"), 3.0),
    ("upper", re.compile(r"[0-9A-Z]+"), 3.4),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7),
)
#: Harmless forms: UUIDs, dates with words, paths and names put together from plain words.
ALLOWED = re.compile(
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|([A-Za-z]+|[0-9]{1,4})([/_=-]+([A-Za-z]+|[0-9]{1,4}))*|.*(example|sample|dummy).*",
    re.IGNORECASE,
)
KINDS = ("assign", "access", "hex", "random")

Span = tuple[int, int, str]


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """Highest Shannon entropy, in bits per character, of any window of a string."""
    size = min(window, len(text))
    term = [0.0] + [n * log2(n) for n in range(1, size + 1)]
    counts = Counter(text[:size])
    total = sum(term[n] for n in counts.values())
    least = total
    for old, new in zip(text, text[size:]):
        if old != new:
            total += term[counts[old] - 1] - term[counts[old]] + term[counts[new] + 1] - term[counts[new]]
            counts[old] -= 1
            counts[new] += 1
            least = min(least, total)
    return log2(size) - least / size if size else 0.0


def looks_random(text: str) -> bool:
    bound = next(bits for _, form, bits in CLASSES if form.fullmatch(text))
    return not ALLOWED.fullmatch(text) and highest_entropy(text) >= bound


def secrets(text: str) -> list[Span]:
    """``start, end, kind`` of every secret, by start and then kind."""
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    candidates = [m for m in CANDIDATE.finditer(text) if DIGIT.search(m[0])]
    taken = bytearray(len(text) if candidates else 0)
    for start, end, _ in spans if candidates else ():
        taken[start:end] = bytes([1]) * (end - start)
    for m in candidates:
        start, end = m.span()
        if taken.find(1, start, end) < 0 and looks_random(m[0]):
            spans.append((start, end, "random"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every document: an array of ``kind, start, end`` in code
    points, end exclusive.

    Kinds: ``assign`` (a named password or token), ``access`` (an access key id),
    ``hex`` (a long hexadecimal string) and ``random`` (by entropy, outside the
    others). A null text counts as empty; repeated rows give repeated rows; other
    columns of ``docs`` are ignored."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in secrets(t)] for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "spans": found})

    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )
