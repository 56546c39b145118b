"""Token ids and exact token counts of every prefix, word by word.

The tokenizers read here drop white space before they merge, so the tokens of a text
are those of its words in turn. A worker therefore asks the library once per word and
remembers the answer, up to :data:`REMEMBERED` words."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate
from operator import sub

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Token, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fraudmart.llm.common import text_or_empty

REMEMBERED = 500_000
#: Runs of letters up to this length are counted by the library, prefix by prefix.
SHORT_RUN = 24

#: Last token of a prefix inside a run, tokens so far, tokens if the run ends there.
State = tuple[str, int | None, int | None]


def open_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a .json file; its texts' words must be independent."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    tokenizer = Tokenizer.from_file(path)
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if ids("to be\n or") != ids("to") + ids("be") + ids("or"):
        raise ValueError(f"{path} does not drop white space between words")
    return tokenizer


class WordMemory:
    """What ``compute`` returns for a word, remembered for the next texts.

    The first :data:`REMEMBERED` words stay, which covers the frequent ones; later
    ones are computed for each text anew."""

    def __init__(self, compute: Callable[[list[str]], list[bytes]]):
        self.compute, self.known = compute, {}

    def joined(self, text: bytes) -> bytes:
        """The values of the words of a text, joined."""
        words, known = text.split(), self.known
        new = list(set(words).difference(known))
        if new:
            known.update(zip(new, self.compute([w.decode("utf-8", "replace") for w in new])))
        values = b"".join(map(known.__getitem__, words))
        if len(known) > REMEMBERED:
            for word in new:
                del known[word]
        return values


@cache
def id_memory(path: str) -> WordMemory:
    """Little-endian unsigned 32-bit token ids by word; one memory per Python worker."""
    tokenizer = open_tokenizer(path)
    plain, encode = PlainWords(path, tokenizer), tokenizer.encode_batch_fast

    def ids(words: list[str]) -> list[bytes]:
        found = [[t.id for piece in plain.pieces(w) for t in plain.tokens(piece)] if plain.covers(w) else None for w in words]
        others = encode([w for w, known in zip(words, found) if known is None], add_special_tokens=False)
        rest = (e.ids for e in others)
        return [np.array(next(rest) if known is None else known, "<u4").tobytes() for known in found]

    return WordMemory(ids)


@cache
def prefix_memory(path: str) -> WordMemory:
    """How much each letter of a word changes the token count; one memory per worker."""
    return WordMemory(PrefixCounts(path).steps)


class PlainWords:
    """Words of Latin letters, digits and signs, split as the tokenizer's own pattern does.

    For them lower-casing is all that its normalisation changes, one letter for one, so
    the merges can be applied to the pieces directly, several times faster than by a
    call per word."""

    def __init__(self, path: str, tokenizer: Tokenizer):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = [t["content"] for t in content["added_tokens"]]
        self.pieces_of = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.latin = re.compile("[!-~\u00a1-\u012f\u0131-\u017f]+").fullmatch  # U+0130 has two lower-case letters
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {code: as_bytes(chr(code))[0][0] for code in range(0xA1, 0x180)}
        self.model = tokenizer.model

    def covers(self, word: str) -> bool:
        return self.latin(word) is not None and not any(s in word for s in self.special)

    def pieces(self, word: str) -> list[str]:
        return self.pieces_of(word.lower())

    def tokens(self, piece: str) -> list[Token]:
        return self.model.tokenize(piece if piece.isascii() else piece.translate(self.letters))


class PrefixCounts:
    """Exact token counts of all prefixes of a word by dynamic programming.

    The count of a prefix is that of the runs of letters or signs it completes and
    that of the run it breaks off. Runs that begin alike share the counts of their
    common prefixes, so the library is asked once for each beginning.

    In a long run that would take quadratic time. There the tokens of a prefix are
    those of a shorter prefix and one last token, which follows from the neighbours
    alone: two tokens may stand side by side if merging their joined letters gives
    these two again. One pass over the run thus settles every prefix."""

    def __init__(self, path: str):
        self.tokenizer = open_tokenizer(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.vocab, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.end_tokens = {t.removesuffix(self.end) for t in self.vocab if t.endswith(self.end)}
        self.longest = max(map(len, self.vocab))
        self.special = {t["content"] for t in content["added_tokens"]}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)")
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.beginnings: dict[str, tuple[int, bytes]] = {"": (0, b"")}
        self.words = PlainWords(path, self.tokenizer)

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def merged(self, *tokens: str) -> list[str]:
        """The tokens that merging the letters of ``tokens`` gives."""
        parts: list[str] = []
        for token in tokens:
            ends = bool(self.end) and token.endswith(self.end)
            parts += token.removesuffix(self.end) if ends else token
            parts[-1] += self.end if ends else ""
        while True:
            pairs = [(self.ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in self.ranks]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, before: str, token: str) -> bool:
        if len(self.neighbours) > 2 * REMEMBERED:
            self.neighbours.clear()
        wanted = [before, token] if before else [token]
        fits = self.neighbours[before, token] = self.merged(*wanted) == wanted
        return fits

    def after(self, letters: str, states: list[State]) -> State:
        """The state of the next prefix; ``states`` has those of all shorter ones."""
        i = len(states)
        open_ = closed = inner_count = None
        for j in range(max(0, i - self.longest), i):
            token = letters[j:i]
            inner = open_ is None and token in self.vocab
            last = closed is None and token in self.end_tokens
            if not inner and not last:
                continue
            before, count, _ = states[j]
            if count is None:
                continue
            if inner:
                fits = self.neighbours.get((before, token))
                if self.may_follow(before, token) if fits is None else fits:
                    open_, inner_count = token, count + 1
            if last:
                fits = self.neighbours.get((before, token + self.end))
                if self.may_follow(before, token + self.end) if fits is None else fits:
                    closed = count + 1
            if open_ and closed:
                break
        return open_ or "", inner_count, closed

    def long_run(self, letters: str) -> bytes:
        """How much each letter of a long run changes its token count. A letter outside
        ASCII is given, and counted, as its bytes."""
        states: list[State] = [("", 0, 0)]
        for _ in letters:
            states.append(self.after(letters, states))
        counts = [ended for _, _, ended in states]
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def short_run(self, letters: str) -> bytes:
        """How much each letter of a short run changes its token count."""
        known, n = self.beginnings, len(letters)
        while letters[:n] not in known:
            n -= 1
        total, steps = known[letters[:n]]
        for i in range(n + 1, len(letters) + 1):
            count = len(self.words.tokens(letters[:i]))
            steps += (count - total).to_bytes(4, "little", signed=True)
            total = count
            if len(known) < REMEMBERED:
                known[letters[:i]] = total, steps
        return steps

    def plain(self, word: str) -> list[int]:
        """Counts of the prefixes of a word without special tokens, from length 1."""
        normal = word.lower() if word.isascii() else self.tokenizer.normalizer.normalize_str(word)
        if len(normal) != len(word) or not unicodedata.is_normalized("NFC", word):
            return [self.encoded(word[:i]) for i in range(1, len(word) + 1)]
        counts, base = [], 0
        for letters, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
            counts += [base] * (start - len(counts))
            if letters[0] == "'" and end - start > 1:  # 're may not end in its middle
                inside = [self.encoded(word[start:i]) for i in range(start + 1, end + 1)]
            else:
                inside = list(accumulate(array("i", self.long_run(letters))))
                if len(letters) != end - start:  # one letter for each byte
                    inside = [inside[i - 1] for i in accumulate(len(c.encode()) for c in normal[start:end])]
            counts += [base + n for n in inside]
            base = counts[-1]
        return counts + [base] * (len(word) - len(counts))

    def word(self, word: str) -> list[int]:
        """Counts of the prefixes of a word, from length 1."""
        counts: list[int] = []
        base, before = 0, ""
        for part in self.special_parts.split(word):
            if part in self.special:
                start = base - (self.encoded(before) if before else 0)
                counts += [start + self.encoded(before + part[:i]) for i in range(1, len(part))]
                counts.append(base + 1)
            elif part:
                counts += [base + n for n in self.plain(part)]
            base, before = counts[-1] if counts else 0, "" if part in self.special else part
        return counts

    def steps(self, words: list[str]) -> list[bytes]:
        """By word, how much each letter changes the count."""
        found = []
        for word in words:
            if "'" not in word and self.words.covers(word):
                pieces = self.words.pieces(word)
                if max(map(len, pieces)) <= SHORT_RUN:
                    found.append(b"".join(map(self.short_run, pieces)))
                    continue
            counts = self.word(word)
            found.append(array("i", map(sub, counts, [0, *counts])).tobytes())
        return found


def _is_space(letters: np.ndarray) -> np.ndarray:
    return (letters == 32) | ((letters >= 9) & (letters <= 13))


def prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_bytes, prefix_tokens``: element i of the array (from 0) is the exact
    number of tokens of the first i characters of the text.

    Ask the array with :func:`tokens_within` and :func:`longest_prefix`. No special
    tokens are added; special strings in a text count as the tokenizer reads them. A
    null text counts as empty and has the array [0]. Repeated rows give repeated rows;
    other columns of ``docs`` are ignored."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = prefix_memory(tokenizer_path)
        for rows in batches:
            for at in range(0, len(rows), 256):
                part = rows.iloc[at : at + 256]
                arrays = []
                for text in part["text"]:
                    letters = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), "<u4")
                    steps = np.zeros(len(letters) + 1, "<i4")
                    steps[1:][~_is_space(letters)] = np.frombuffer(memory.joined(text), "<i4")
                    arrays.append(np.cumsum(steps, dtype="<i4"))
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_bytes": part["text"].map(len), "prefix_tokens": arrays})

    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    return texts.mapInPandas(count, "doc_id long, n_bytes long, prefix_tokens array<int>")


def tokens_within(prefix: Column, characters: int | Column) -> Column:
    """Tokens of the first ``characters`` characters; the whole text if it is shorter."""
    return F.get(prefix, F.least(F.lit(characters), F.size(prefix) - 1))


def longest_prefix(prefix: Column, budget: int | Column) -> Column:
    """Most characters from the start of the text that make up to ``budget`` tokens."""
    return F.array_max(F.transform(prefix, lambda n, i: F.when(n <= budget, i)))
