"""Personal data in text: patterns, and a character tagger for what they miss.

The tagger learns from spans that the patterns label in the documents themselves, and
then also marks numbers and addresses in forms that no pattern states, such as a phone
number without its plus. It reads overlapping windows of a text. Each window decides
about its middle only, which gives one sequence of tags for the whole text, so a span
that crosses windows comes out in one piece."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.llm import tagger
from fraudmart.llm.common import text_or_empty

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What a span of the tagger has to look like to count.
FORMS = {
    "email": re.compile(r"[^\s@]+@[^\s@]+\.[^\s@]+"),
    "ip": re.compile(r"[0-9]{1,3}(?:[.\x20]{1,3}[0-9]{1,3}){3}"),
    "card": re.compile(r"(?:[0-9][\x20./-]{0,2}){14,19}"),
    "phone": re.compile(r"[+(]?(?:[0-9][\x20()./-]{0,3}){10,15}"),
}
MARK = re.compile(r"[0-9@]")
WINDOW, STRIDE, HIDDEN = 96, 48, 16
#: Labelled windows that the tagger learns from, and its learning steps.
TRAINING_WINDOWS, STEPS = 1500, 150
#: Symbols: digits as one, letters by case, these marks, white space, anything else.
MARKS = "@.-+()_%/:,="

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def known_forms(text: str) -> list[Span]:
    """``start, end, kind`` of all matches of the patterns, by start and then kind."""
    spans, free = [], 0
    for at in re.finditer("@", text):
        start = free + len(text[free : at.start()].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at.end())
        free = at.end()
        if start < at.start() and domain:
            spans.append((start, domain.end(), "email"))
            free = domain.end()
    if MARK.search(text):
        spans += [(*m.span(), "ip") for m in IP.finditer(text) if all(int(p[-4:]) < 256 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
        spans += [(*m.span(), "card") for m in CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        spans += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    out = np.full(len(codes), 4, np.int64)
    for i, (low, high) in enumerate((("0", "9"), ("a", "z"), ("A", "Z"), ("\t", " "))):
        out[(codes >= ord(low)) & (codes <= ord(high))] = i
    for i, mark in enumerate(MARKS, 5):
        out[codes == ord(mark)] = i
    return out


def tags(text: str, spans: list[Span]) -> np.ndarray:
    """0 outside, then one tag for the first character and one for the rest of each kind."""
    out = np.zeros(len(text), np.int64)
    for start, end, kind in reversed(spans):
        out[start:end] = 2 * KINDS.index(kind) + 2
        out[start] -= 1
    return out


def learn(docs: DataFrame, windows: int = TRAINING_WINDOWS) -> tagger.Weights | None:
    """A tagger trained on up to ``windows`` pieces of text around digits and at signs,
    labelled by the patterns; None if there are none."""
    text = F.col("text")
    pieces = docs.where(text.rlike("[0-9@]")).select(
        F.explode(F.regexp_extract_all(text, F.lit(rf"(?s).{{0,40}}[0-9@].{{0,{WINDOW - 41}}}"), F.lit(0))).alias("piece")
    )
    sample = [r.piece for r in pieces.distinct().orderBy(F.xxhash64("piece"), "piece").limit(windows).collect()]
    if not sample:
        return None
    padded = [p.ljust(WINDOW) for p in sample]
    text_, labels = (np.stack(x, 1) for x in ([symbols(p) for p in padded], [tags(p, known_forms(p)) for p in padded]))
    weights = tagger.new_weights(5 + len(MARKS), 2 * len(KINDS) + 1, HIDDEN)
    return tagger.train(weights, text_, labels, STEPS)


def tag_texts(weights: tagger.Weights, texts: list[str]) -> list[np.ndarray]:
    """Tags of whole texts. Windows without a digit or at sign hold nothing."""
    places, pieces = [], []
    for i, text in enumerate(texts):
        starts = {max(s, 0) for m in MARK.finditer(text) for at in [m.start() // STRIDE * STRIDE] for s in (at - STRIDE, at)}
        for start in sorted(starts):
            places.append((i, start))
            pieces.append(symbols(text[start : start + WINDOW].ljust(WINDOW)))
    out = [np.zeros(len(t), np.int64) for t in texts]
    margin = (WINDOW - STRIDE) // 2
    for at in range(0, len(pieces), 512):
        found = tagger.best_tags(weights, np.stack(pieces[at : at + 512], 1))
        for (i, start), window in zip(places[at : at + 512], found.T):
            low = margin if start else 0
            part = out[i][start + low : start + WINDOW - margin]
            part[:] = window[low : low + len(part)]
    return out


def tagged_spans(text: str, tagged: np.ndarray) -> list[Span]:
    """Spans of the tagger that have the form of their kind."""
    spans = []
    kinds = (tagged + 1) // 2
    cuts = np.flatnonzero((np.diff(kinds, prepend=0) != 0) | (tagged % 2 == 1)).tolist() + [len(text)]
    for start, end in zip(cuts, cuts[1:]):
        if kinds[start]:
            kind, piece = KINDS[kinds[start] - 1], text[start:end]
            start, end = end - len(piece.lstrip()), start + len(piece.rstrip())
            if FORMS[kind].fullmatch(text[start:end]) and (kind != "card" or _luhn(_digits(text[start:end]))):
                spans.append((start, end, kind))
    return spans


def find_personal_data(docs: DataFrame, weights: tagger.Weights | None) -> DataFrame:
    """``doc_id, spans`` of every document: an array of ``kind, start, end, known`` in code
    points, end exclusive.

    All matches of the patterns are kept and ``known``; the tagger adds spans that touch
    none of them. A null text counts as empty. Repeated rows give repeated rows; other columns
    of ``docs`` are ignored."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 1000):
                texts = rows["text"][at : at + 1000].tolist()
                tagged = tag_texts(weights, texts) if weights else [np.zeros(len(t), np.int64) for t in texts]
                found = []
                for text, labels in zip(texts, tagged):
                    known = spans = known_forms(text)
                    if labels.any():
                        taken = tags(text, spans) > 0
                        spans = known + [s for s in tagged_spans(text, labels) if not taken[s[0] : s[1]].any()]
                    of_patterns = set(known)
                    found.append([{"kind": s[2], "start": s[0], "end": s[1], "known": s in of_patterns} for s in sorted(spans, key=_order)])
                yield pd.DataFrame({"doc_id": rows["doc_id"][at : at + 1000].to_numpy(), "spans": found})

    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long, known: boolean>>"
    )
