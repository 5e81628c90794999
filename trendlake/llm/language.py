"""Identify languages with character language models under interpolated Kneser-Ney smoothing.

Each language has a model of the next letter given the previous ones. Its n-grams are
kept as sorted arrays of 64-bit hashes beside their log probabilities, so a batch of
texts is scored by binary search in numpy. A text gets the language whose model gives the
lowest cross-entropy per letter; the confidence is calibrated on labelled texts that the
models haven't seen, as is the cross-entropy beyond which a text is in none of the
languages.

Models are fitted on a bounded sample per language; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SPACE = 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BATCH_CHARS = 1_000_000
_letter_table: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    """For each code point up to the last block with letters: whether it is one."""
    global _letter_table
    if _letter_table is None:
        _letter_table = np.fromiter((chr(c).isalpha() for c in range(0x32400)), bool)
    return _letter_table


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters of all texts in one array, with one space for each run of other
    characters and around each text, and where each text starts."""
    joined = " ".join(["", *(t.lower() for t in texts), ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    lengths = np.array([len(t.lower()) + 1 for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    codes = np.where(_is_letter()[np.minimum(codes, 0x323FF)], codes, SPACE)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE)
    keep[starts[:-1]] = True
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[starts[:-1]]


def _hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """hashes[n][i]: hash of the n characters that end at i (n from 1)."""
    mixed = codes.astype(np.uint64) + np.uint64(1)
    mixed = (mixed * _STEP) ^ ((mixed * _STEP) >> np.uint64(29))
    out = [np.zeros(len(codes), np.uint64), mixed]
    for _ in range(2, order + 1):
        longer = mixed.copy()
        longer[1:] += out[-1][:-1] * _STEP
        out.append(longer)
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


@dataclass
class LanguageModels:
    """Per n-gram length: sorted hashes of the n-grams seen in any language, and a row of
    log probabilities with a column per language; likewise for contexts and the weight
    left to shorter n-grams."""

    languages: list[str] = field(default_factory=list)
    order: int = 4
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    sharpness: float = 1.0
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def cross_entropy(self, texts: list[str]) -> np.ndarray:
        """Natural-log cross-entropy per character: a row per text, a column per language."""
        codes, starts = _letters(texts)
        hashes = _hashes(codes, self.order)
        total = np.zeros((len(codes), len(self.languages)), np.float32)
        left = np.arange(len(codes))
        for n in range(self.order, 0, -1):
            keys, log_p = self.grams[n]
            at, hit = _find(keys, hashes[n][left])
            total[left[hit]] += log_p[at[hit]]
            left = left[~hit]
            if n > 1 and len(left):
                keys, log_rest = self.contexts[n]
                at, hit = _find(keys, hashes[n - 1][left - 1])
                total[left[hit]] += log_rest[at[hit]]
        total[left] += np.float32(-14)  # a letter that no language has
        ends = np.append(starts[1:], len(codes))
        sums = np.add.reduceat(total, starts, axis=0, dtype=np.float64)
        return -sums / (ends - starts)[:, None]

    def predict(self, text: Column) -> Column:
        """Struct of ``lang``, ``score`` (0 to 1) and ``accepted``. A missing text or one
        without a letter gets ``und`` with score 0. ``accepted`` is false for a text that is
        less like its language than any calibration text, which speaks for another language."""
        models = self

        @F.pandas_udf("lang string, score double, accepted boolean")
        def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield models.identify(texts.tolist())

        return identify(text)

    def identify(self, texts: list[str | None]) -> pd.DataFrame:
        lang, score, accepted = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        known = [i for i, t in enumerate(texts) if t and self.languages and any(map(str.isalpha, t))]
        while known:
            size, n = 0, 0
            while n < len(known) and (n == 0 or size < _BATCH_CHARS):
                size += len(texts[known[n]])
                n += 1
            part, known = known[:n], known[n:]
            entropy = self.cross_entropy([texts[i] for i in part])
            best = entropy.argmin(axis=1)
            lowest = entropy.min(axis=1)
            weight = np.exp(-self.sharpness * (entropy - lowest[:, None]))
            score[part] = 1 / weight.sum(axis=1)
            accepted[part] = lowest <= self.limits[best]
            for i, b in zip(part, best):
                lang[i] = self.languages[b]
        return pd.DataFrame({"lang": lang, "score": score, "accepted": accepted})


def _kneser_ney(texts: list[str], order: int, discount: float = 0.75):
    """For one language, per n-gram length: hashes, log probabilities, and for each n-gram
    the hash of its context and of its shorter ending; contexts and their leftover weights."""
    codes, _ = _letters(texts)
    hashes = _hashes(codes, order)
    grams, contexts = [None], [None, None]
    seen = {n: np.unique(hashes[n][n - 1:], return_index=True, return_counts=True) for n in range(1, order + 1)}
    below = None
    for n in range(1, order + 1):
        keys, first, counts = seen[n]
        first = first + n - 1
        if n < order:
            # How many different characters stand before it, instead of how often it occurs.
            _, longer, _ = seen[n + 1]
            endings = hashes[n][longer + n]
            at, hit = _find(keys, endings)
            counts = np.maximum(np.bincount(at[hit], minlength=len(keys)), 1)
        if n == 1:
            p = counts / counts.sum()
        else:
            context = hashes[n - 1][first - 1]
            ctx, of, kinds = np.unique(context, return_inverse=True, return_counts=True)
            whole = np.bincount(of, counts)
            rest = discount * kinds / whole
            at, _ = _find(grams[n - 1][0], hashes[n - 1][first])
            p = (counts - discount) / whole[of] + rest[of] * below[at]
            contexts.append((ctx, np.log(rest)))
        ending = hashes[n - 1][first]
        grams.append((keys, np.log(p), hashes[n - 1][first - 1] if n > 1 else ending, ending))
        below = p
    return grams, contexts


def fit_models(samples: dict[str, list[str]], order: int = 4) -> LanguageModels:
    """Models of several languages, merged so that one search serves them all."""
    models = LanguageModels(sorted(samples), order, [None], [None, None])
    fitted = [_kneser_ney(samples[lang], order) for lang in models.languages]
    for n in range(1, order + 1):
        keys, first = np.unique(np.concatenate([g[n][0] for g, _ in fitted]), return_index=True)
        context, ending = (np.concatenate([g[n][k] for g, _ in fitted])[first] for k in (2, 3))
        table = np.full((len(keys), len(fitted)), -14.0, np.float32)
        for column, (grams, contexts) in enumerate(fitted):
            if n > 1:
                at, _ = _find(models.grams[n - 1][0], ending)
                table[:, column] = models.grams[n - 1][1][at, column]
                at, hit = _find(contexts[n][0], context)
                table[hit, column] += contexts[n][1][at[hit]]
            at, hit = _find(grams[n][0], keys)
            table[hit, column] = grams[n][1][at[hit]]
        models.grams.append((keys, table))
        if n > 1:
            ctx = np.unique(np.concatenate([c[n][0] for _, c in fitted]))
            rest = np.zeros((len(ctx), len(fitted)), np.float32)
            for column, (_, contexts) in enumerate(fitted):
                at, hit = _find(contexts[n][0], ctx)
                rest[hit, column] = contexts[n][1][at[hit]]
            models.contexts.append((ctx, rest))
    models.limits = np.full(len(fitted), np.inf)
    return models


def calibrate(models: LanguageModels, samples: dict[str, list[str]]) -> None:
    """Set the sharpness of scores to what makes the true languages likeliest, and the
    rejection limits to the worst calibration text plus a tenth."""
    texts = [(k, t) for k, lang in enumerate(models.languages) for t in samples.get(lang, ())]
    if not texts:
        return
    truth, entropy = np.array([k for k, _ in texts]), models.cross_entropy([t for _, t in texts])

    def likelihood(sharpness: float) -> float:
        logit = -sharpness * entropy
        logit -= logit.max(axis=1, keepdims=True)
        return float((logit[np.arange(len(truth)), truth] - np.log(np.exp(logit).sum(axis=1))).mean())

    models.sharpness = max((2.0 ** k for k in range(-2, 7)), key=likelihood)
    for k in range(len(models.languages)):
        if (truth == k).any():
            models.limits[k] = 1.1 * np.quantile(entropy[truth == k, k], 0.995)


#: Pieces that are taken of a text too long to learn from whole.
PIECES = 10


def _bounded(text: Column, longest: int) -> Column:
    """The text, or ``PIECES`` pieces spread evenly over it if it is longer than ``longest``,
    which they have together. Pieces hold letters with single spaces between words."""
    size = longest // PIECES

    def pieces(words: Column) -> Column:
        gap = (F.length(words) - size) / (PIECES - 1)
        return F.when(F.length(words) <= longest, words).otherwise(F.array_join(F.transform(
            F.sequence(F.lit(0), F.lit(PIECES - 1)),
            lambda i: F.substring(words, (i * gap).cast("int") + 1, F.lit(size))), " "))

    words = F.array(F.regexp_replace(text, r"\P{L}+", " "))
    return F.when(F.length(text) <= longest, text).otherwise(F.element_at(F.transform(words, pieces), 1))


def learn_languages(docs: DataFrame, per_language: int = 400, longest: int = 20_000, order: int = 4,
                    text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> LanguageModels:
    """Fit and calibrate on about ``per_language`` documents of each language, drawn by a
    hash of their id; a quarter of them only calibrates. Of a text with more than ``longest``
    characters, pieces from start to end with that many in all are used. Rows without a language, or without a letter, teach nothing. Without any
    such row, every text is ``und``."""
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    # One row per language, like the models themselves.
    counts = {r["lang"]: r["count"] for r in rows.groupBy(F.col(lang).alias("lang")).count().collect()}
    if not counts:
        return LanguageModels()
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    draw = F.shiftrightunsigned(F.xxhash64(F.col(doc_id)), 11) * F.lit(2.0 ** -53) / F.element_at(shares, F.col(lang))
    picked = rows.where(draw < 1).select(F.col(lang).alias("lang"), _bounded(F.col(text), longest).alias("text"), draw.alias("draw"))
    fit: dict[str, list[str]] = {}
    check: dict[str, list[str]] = {}
    for row in picked.collect():
        (check if row["draw"] < 0.25 and row["lang"] in fit else fit).setdefault(row["lang"], []).append(row["text"])
    models = fit_models(fit, order)
    calibrate(models, check)
    return models
