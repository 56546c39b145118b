"""Accepting or rejecting URLs by host rules, and by a language model where no rule fits.

The rules label a part of the URLs. Two Markov models over characters, one of accepted
and one of rejected URLs, then tell for every other URL which kind it resembles. Each
predicts a character from up to two before it and falls back to fewer where those were
rarely seen (Witten-Bell smoothing). A URL's score is the difference of its
log-likelihoods per character. It is accepted from the bound on that best separates
URLs with a rule that were held out of learning.

Characters are mapped to :data:`SYMBOLS` kinds, so the models have at most SYMBOLS^3
entries at any input size; that is why every task can hold them and score its URLs alone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: 26 letters, digits as one, ten marks, everything else as one, and the start.
SYMBOLS = 39
_KINDS = "^abcdefghijklmnopqrstuvwxyz0./?=&_%:#-*"
#: Each kind is written as a character of its own, from this code on.
_FIRST_CODE = 48
ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: One URL in this many is held out to set the bound.
FOLDS = 5
#: Steps of the bound per unit of score.
BINS = 200


@dataclass(frozen=True)
class Rule:
    """A host with its subdomains, and how the path has to begin."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty without ``://`` or for null."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _triples(url: Column) -> Column:
    """Each character of a URL after the two before it, as symbols."""
    text = F.translate(F.regexp_replace(url, r"(?s)^.*?://", ""), UPPER + "123456789", LOWER + "0" * 9)
    marked = F.concat(F.lit("^^"), F.regexp_replace(text, r"[^a-z0./?=&_%:#-]", "*"))
    coded = F.translate(marked, _KINDS, "".join(chr(_FIRST_CODE + i) for i in range(SYMBOLS)))
    return F.regexp_extract_all(coded, F.lit("(?=(...))"), F.lit(1))


def mean_ratio(triples: Column, ratios: dict[str, float]) -> Column:
    """Mean of the ratios of all triples; 0 if there are none. The ratios become one array,
    in which a triple's characters give its place."""
    dense = [0.0] * SYMBOLS**3
    for triple, ratio in ratios.items():
        first, middle, last = (ord(c) - _FIRST_CODE for c in triple)
        dense[(first * SYMBOLS + middle) * SYMBOLS + last] = ratio
    known = F.split(F.lit(",".join(map(repr, dense))), ",").cast("array<double>")
    kind = lambda triple, place: F.ascii(F.substring(triple, place, 1)) - _FIRST_CODE
    place = lambda t: (kind(t, 1) * SYMBOLS + kind(t, 2)) * SYMBOLS + kind(t, 3)
    total = F.aggregate(triples, F.lit(0.0), lambda total, t: total + F.get(known, place(t)))
    return F.when(F.size(triples) > 0, total / F.size(triples)).otherwise(0.0)


def _log_likelihood(n: str) -> Column:
    """Smoothed log-probability of a triple's last character, by the counts in ``n``."""
    seen = F.when(F.col(n) > 0, F.col("last"))
    likely = F.lit(1.0 / SYMBOLS)
    for context, event in ((["all"], ["last"]), (["middle"], ["middle", "last"]), (["first", "middle"], ["first", "middle", "last"])):
        within = Window.partitionBy(*context)
        total, kinds = F.sum(n).over(within), F.size(F.collect_set(seen).over(within))
        count = F.sum(n).over(Window.partitionBy(*event))
        likely = F.when(total > 0, (count + kinds * likely) / (total + kinds)).otherwise(likely)
    return F.log(likely)


def language_model_ratio(labelled: DataFrame) -> DataFrame:
    """``triple, ratio`` for every triple of the ``triples`` column: how much more likely
    its last character is in accepted URLs than in rejected ones. Counts cover all rows;
    rows without a ``label`` count for neither model."""
    counted = (
        labelled.select(F.explode("triples").alias("triple"), "label")
        .groupBy("triple")
        .agg(*[F.sum(F.when(F.col("label") == name, 1).otherwise(0)).alias(name) for name in (ALLOW, BLOCK)])
        .select("*", *[F.substring("triple", i, 1).alias(c) for i, c in ((1, "first"), (2, "middle"), (3, "last"))])
        .withColumn("all", F.lit(0))
    )
    return counted.select("triple", (_log_likelihood(ALLOW) - _log_likelihood(BLOCK)).alias("ratio"))


def best_bound(counts: list[tuple[int, int, int]]) -> float:
    """Bound with the highest mean share of accepted URLs at or above it and of rejected
    ones below it, from ``bin, accepted, rejected``; midway
    between the bins it separates, and 0 if one kind is missing."""
    accepted, rejected = (sum(c[i] for c in counts) for i in (1, 2))
    if not accepted or not rejected:
        return 0.0
    counts = sorted(counts)
    best, share, bound, before = 0.0, 1.0, 0.0, counts[0][0]
    for at, allow, block in counts:
        if share > best:
            best, bound = share, (before + at) / 2 / BINS
        share += block / rejected - allow / accepted
        before = at
    return bound


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every page.

    The longest rule that fits decides; ``rule`` is null where none does and the
    models decide. A null or empty URL has the score 0. Rows that repeat an id and URL
    are returned as often as they occur; other columns of ``pages`` are ignored."""
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    judged = judged.select("*", rule.alias("rule"), verdict.alias("by_rule"), _triples(F.col("url")).alias("triples"))

    held_out = F.pmod(F.xxhash64("url"), F.lit(FOLDS)) == 0
    ratios = language_model_ratio(judged.select("triples", F.when(~held_out, F.col("by_rule")).alias("label")))
    scored = judged.withColumn("score", mean_ratio(F.col("triples"), {r["triple"]: r["ratio"] for r in ratios.collect()}))
    bins = (
        scored.where(held_out & F.col("by_rule").isNotNull())
        .groupBy(F.round(F.col("score") * BINS).cast("int").alias("bin"))
        .agg(*[F.count_if(F.col("by_rule") == name).alias(name) for name in (ALLOW, BLOCK)])
    )
    bound = best_bound([tuple(row) for row in bins.collect()])
    by_model = F.when(F.col("score") >= bound, ALLOW).otherwise(BLOCK)
    return scored.select("page_id", "host", "path", "rule", F.coalesce("by_rule", by_model).alias("verdict"), "score")
