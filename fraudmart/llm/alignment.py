"""Aligning the tokens of two tokenizers, and which of them belong together.

Both tokenizers cut a text into tokens that cover its bytes. Where a token of each ends at
the same byte, a group of tokens ends; tokens of one group are linked. Neither tokenizer
here joins anything across the border of a word, so words are aligned once and remembered.

Very long texts are cut into byte ranges that different tasks align. What a range yields is
a fragment: tokens up to its first common end, which may continue a group of the range
before, then closed groups, then tokens after its last common end. Joining neighbouring
fragments gives a fragment again, in whatever order they are joined, so they are put
together as a tree."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice, pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fraudmart.llm.common import stored, text_or_empty

#: Words that a worker remembers, and the longest that it does, in characters.
REMEMBERED, LONGEST = 75_000, 40
#: Characters of a very long text that one task aligns, and fragments joined at once.
RANGE, FAN_IN = 1 << 16, 32
#: Links of documents that are looked up together.
BLOCK = 2_000_000
#: Groups of tokens that a task holds before it hands them on.
HELD = 200_000
#: A pair of ids is one number: the first id, then so many bits for the second.
PAIR_BITS = 15
#: A space and what follows, up to the next space between words.
WORD = re.compile(r"(?s) .*?(?:[^\s\u180e](?= +[^ ])|\Z)")
CUT = rf"(?s).{{{RANGE},}}?[!-~\p{{L}}](?=\x20+[^\x20])|.+"


@dataclass(slots=True, eq=False)
class Aligned:
    """Tokens, groups, and links of a piece of text. ``groups`` is written as
    ``a1,a2|b1;a3|b2,b3``. ``pairs`` and ``links`` are the bytes of arrays: linked ids, and
    how often; a pair may come several times."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: bytes
    links: bytes


def links_of(groups: list[tuple[list[int], list[int]]]) -> tuple[bytes, bytes]:
    """Pairs of ids in a common group and how often they occur, each pair once. A group of
    many tokens takes as long as it has different ids."""
    counts: Counter[int] = Counter()
    for a_ids, b_ids in groups:
        if len(a_ids) == len(b_ids) == 1:
            counts[a_ids[0] << PAIR_BITS | b_ids[0]] += 1
            continue
        of_b = Counter(b_ids)
        for a, n in Counter(a_ids).items():
            for b, m in of_b.items():
                counts[a << PAIR_BITS | b] += n * m
    return np.array(list(counts), np.int32).tobytes(), np.array(list(counts.values()), np.int64).tobytes()


def written(groups: list[tuple[list[int], list[int]]]) -> str:
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


class Aligner:
    """Both tokenizers, and the words that they have cut so far."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        # The byte-level alphabet writes printable Latin-1 letters as themselves and numbers
        # the other bytes from 256 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(i): i for i in printable} | {chr(256 + n): i for n, i in enumerate(sorted(set(range(256)).difference(printable)))}
        self.a_bytes = {i: bytes(letters.get(c, 0) for c in token) for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_sizes = np.array([len(b) for b in self.b_bytes])
        if len(pieces) > 1 << PAIR_BITS or max(self.a_bytes) >= 1 << 31 - PAIR_BITS:
            raise ValueError("the vocabularies are too large for pairs of 31 bits")
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{b_path} has pieces that reach across words")
        self.known: dict[str, Aligned | None] = {}

    def align(self, word: str, a_ids: list[int], b_ids: list[int]) -> Aligned | None:
        """The groups of one word; None if the tokens do not spell it."""
        raw = word.encode()
        if b"".join([self.a_bytes[i] for i in a_ids]) != raw or b"".join([self.b_bytes[i] for i in b_ids]) != raw:
            return None
        groups, a_from, b_from, i, a_end, b_end = [], 0, 0, 0, 0, 0
        for j, b in enumerate(b_ids, 1):
            b_end += len(self.b_bytes[b])
            while a_end < b_end:
                a_end += len(self.a_bytes[a_ids[i]])
                i += 1
            if a_end == b_end:
                groups.append((a_ids[a_from:i], b_ids[b_from:j]))
                a_from, b_from = i, j
        return Aligned(len(a_ids), len(b_ids), len(groups), written(groups), *links_of(groups))

    def align_plain(self, words: list[str]) -> list[Aligned]:
        """The same for many words at once, which are encoded as one text. They must end
        in a letter or sign, be short, and have no U+2581, so that the tokens spell them."""
        text = "".join(words)
        a = np.array(self.a.encode(text, add_special_tokens=False).ids)
        b = np.array(self.b.encode(text[1:]))
        a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        a_from = np.append(0, np.flatnonzero(np.isin(a_ends, b_ends, assume_unique=True)) + 1)
        b_from = np.append(0, np.flatnonzero(np.isin(b_ends, a_ends, assume_unique=True)) + 1)
        n_a, n_b = np.diff(a_from), np.diff(b_from)

        # Every token of one side with every one of the other, group by group.
        starts = np.append(0, (n_a * n_b).cumsum())
        group = np.repeat(np.arange(len(n_a)), n_a * n_b)
        inside = np.arange(starts[-1]) - starts[group]
        pairs = (a[a_from[group] + inside // n_b[group]] << PAIR_BITS | b[b_from[group] + inside % n_b[group]]).astype(np.int32)

        a_names, b_names = map(str, a.tolist()), map(str, b.tolist())
        groups = [
            f"{next(a_names)}|{next(b_names)}" if n == m == 1 else f"{','.join(islice(a_names, n))}|{','.join(islice(b_names, m))}"
            for n, m in zip(n_a.tolist(), n_b.tolist())
        ]
        ends = np.cumsum([len(w.encode()) for w in words])
        last = np.searchsorted(a_ends[a_from[1:] - 1], ends) + 1
        cuts = [np.append(0, x[last]).tolist() for x in (a_from, b_from, np.arange(len(starts)), starts)]
        ones, out = np.ones(int(np.diff(cuts[3]).max()), np.int64).tobytes(), []
        for (a0, a1), (b0, b1), (g0, g1), (p0, p1) in zip(*[pairwise(c) for c in cuts]):
            out.append(Aligned(a1 - a0, b1 - b0, g1 - g0, ";".join(groups[g0:g1]), pairs[p0:p1].tobytes(), ones[: 8 * (p1 - p0)]))
        return out

    def words(self, text: str) -> list[Aligned | None]:
        """The words of a text that begins with a space."""
        words = WORD.findall(text)
        new = list(set(words).difference(self.known))
        plain = [w for w in new if len(w) <= LONGEST and "▁" not in w and not w[-1].isspace() and w[-1] != "\u180e"]
        if plain:
            self.known.update(zip(plain, self.align_plain(plain)))
        if len(plain) < len(new):
            odd = [w for w in new if w not in self.known]
            a_ids = [e.ids for e in self.a.encode_batch_fast(odd, add_special_tokens=False)]
            b_ids = self.b.encode([w[1:] for w in odd], num_threads=1)
            self.known.update((w, self.align(w, a, b)) for w, a, b in zip(odd, a_ids, b_ids))
        found = [self.known[w] for w in words]
        full = len(self.known) > REMEMBERED
        for word in new:
            if full or len(word) > LONGEST:
                del self.known[word]
        return found


@cache
def aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(a_path, b_path)


def summed(pairs: list[bytes], links: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Links of several pieces of text as one, sorted by pair."""
    pairs, counts = np.frombuffer(b"".join(pairs), np.int32), np.frombuffer(b"".join(links), np.int64)
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts, first) if len(first) else counts


#: Tokens up to the first common end, closed groups (None without a common end), the rest.
Fragment = tuple[str, str | None, str]


def continued(left: str, right: str) -> str:
    """One open group from two."""
    if not left or not right:
        return left or right
    return "|".join(",".join(filter(None, ids)) for ids in zip(left.split("|"), right.split("|")))


def combined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring byte ranges."""
    if left[1] is None:
        return continued(left[0], right[0]), right[1], right[2]
    middle = continued(left[2], right[0])
    if right[1] is None:
        return left[0], left[1], middle
    return left[0], ";".join(filter(None, (left[1], middle, right[1]))), right[2]


def fragment_of(groups: str) -> Fragment:
    """The fragment of a range that ends where a group ends."""
    head, _, rest = groups.partition(";")
    return head, rest, ""


def whole(fragment: Fragment) -> str:
    """All groups, once nothing can follow or precede."""
    return ";".join(filter(None, fragment))


ALIGNED = "doc_id long, block long, n_a long, n_b long, n_groups long, groups string, pairs array<int>, links array<long>"
_NOTHING = (0, 0, 0, "", np.zeros(0, np.int32), np.zeros(0, np.int64))


def _align_short(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool, block, names = aligner(a_path, b_path), TaskContext.get().partitionId() << 32, [c.split()[0] for c in ALIGNED.split(", ")]
        out, size, held = [], 0, 0
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                words = tool.words(" " + text) if text else [None]
                if None in words:
                    out.append((doc_id, block, *_NOTHING))
                    continue
                counts = [sum(x) for x in zip(*[(w.n_a, w.n_b, w.n_groups) for w in words])]
                out.append((doc_id, block, *counts, ";".join([w.groups for w in words]), *summed([w.pairs for w in words], [w.links for w in words])))
                size, held = size + counts[2], held + counts[2]
                if size > BLOCK:
                    size, block = 0, block + 1
                if held > HELD:
                    yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})
                    out, held = [], 0
            if out:
                yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})
                out, held = [], 0

    return docs.mapInPandas(align, ALIGNED)


def _align_long(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """As :func:`_align_short`, with the byte ranges of each text in different tasks."""
    fragment = "doc_id long, row long, place long, head string, closed string, tail string, spelled boolean"

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = aligner(a_path, b_path)
        for rows in batches:
            for row in rows.itertuples():
                words = tool.words(row.text)
                spelled = None not in words
                parts = fragment_of(";".join([w.groups for w in words])) if spelled else ("", None, "")
                values = {"doc_id": [row.doc_id], "row": row.row, "place": row.place, "head": parts[0], "closed": [parts[1]], "tail": parts[2], "spelled": spelled}
                yield pd.DataFrame(values).astype({"doc_id": "Int64"})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        # Neighbours first, so that no text is copied more often than the tree is high.
        parts = [(h, None if c is None else c, t) for h, c, t in zip(rows["head"], rows["closed"], rows["tail"])]
        while len(parts) > 1:
            parts = [combined(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        head, closed, tail = parts[0]
        place, spelled = rows["place"].iloc[0] // FAN_IN, bool(rows["spelled"].all())
        return rows.iloc[:1].assign(place=place, head=head, closed=[closed], tail=tail, spelled=spelled)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                text = whole((row.head, row.closed, row.tail)) if row.spelled else ""
                groups = [tuple([int(i) for i in ids.split(",")] for ids in g.split("|")) for g in text.split(";")] if text else []
                counts = [sum(map(len, side)) for side in zip(*groups)] or [0, 0]
                pairs, links = summed(*[[x] for x in links_of(groups)])
                values = (row.doc_id, -1 - row.row, *counts, len(groups), text, pairs, links)
                yield pd.DataFrame([values], columns=[c.split()[0] for c in ALIGNED.split(", ")]).astype({"doc_id": "Int64"})

    parts = F.regexp_extract_all(F.concat(F.lit(" "), "text"), F.lit(CUT), F.lit(0))
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), parts.alias("parts"))
    ranges = numbered.select("doc_id", "row", F.posexplode("parts").alias("place", "text"))
    found = stored(ranges.repartition("row", "place").mapInPandas(align, fragment))
    left = found.agg(F.max("place")).first()[0]
    while left:
        found = found.groupBy("row", F.floor(F.col("place") / FAN_IN)).applyInPandas(join, fragment)
        left //= FAN_IN
    return found.mapInPandas(finish, ALIGNED)


def align(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Tokens (``n_a``, ``n_b``), ``groups`` and links of every document, by a byte-level
    tokenizer (a .json file) and one of sentencepiece (a .model file).

    Both read the text after a space; no special tokens are added, and their strings in a
    text are plain text. Null and empty texts, and texts that the tokens do not spell
    exactly, have no tokens. Repeated rows give repeated rows; other columns are ignored."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    long = F.length("text") > 2 * RANGE
    return _align_short(texts.where(~long), a_path, b_path).unionByName(_align_long(texts.where(long), a_path, b_path))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: how many documents link two ids, and whether no other
    partner of the first id has more."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count())
    first = F.shiftright("pair", PAIR_BITS)
    highest = counts.groupBy(first.alias("first")).agg(F.max("count").alias("highest"))
    return counts.join(highest, first == F.col("first")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def with_link_counts(aligned: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of stored :func:`align` rows with ``n_links``, ``n_best`` (links to the
    partner that most documents link) and ``count_sum`` (documents that have each link).

    Documents are looked up in blocks: only the different pairs of a block are joined with
    the counts, not those of every document."""
    of_block = aligned.select(F.col("block").alias("of"), F.explode("pairs").alias("pair")).distinct()
    known = of_block.join(pair_counts(aligned), "pair")

    def look_up(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("pair")
        pairs, counts, best = (found[c].to_numpy() for c in ("pair", "count", "best"))
        out = []
        for own, links in zip(docs["pairs"], docs["links"]):
            at = np.searchsorted(pairs, own)
            out.append((links.sum(), links[best[at]].sum(), links @ counts[at]) if len(own) else (0, 0, 0))
        return docs[columns].assign(**dict(zip(("n_links", "n_best", "count_sum"), np.array(out, np.int64).reshape(-1, 3).T)))

    schema = T.StructType([*[aligned.schema[c] for c in columns], *[T.StructField(c, T.LongType()) for c in ("n_links", "n_best", "count_sum")]])
    wanted = aligned.select("block", "pairs", "links", *columns)
    return wanted.groupBy("block").cogroup(known.groupBy("of")).applyInPandas(look_up, schema)
