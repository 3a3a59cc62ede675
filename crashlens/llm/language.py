"""The languages of documents, as mixtures.

A document's n-grams are modelled as drawn from several languages at once.
Expectation-maximisation estimates the share of each language; a language joins
the set only if it raises the likelihood by more than a penalty, so most
documents end with one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: N-grams of three bytes are hashed to so many features: the size of the model for one language.
FEATURES = 1 << 16
SMOOTHING = 0.5
#: Log-likelihood per n-gram, and in all, that another language must add.
PENALTY_SHARE, PENALTY = 0.02, 10.0
ROUNDS = 30
UNKNOWN = "und"
#: Bytes as the model sees them: ASCII that is no letter counts as space.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def features(text: str) -> np.ndarray:
    """The feature of each three bytes around a letter."""
    data = np.frombuffer(b" " + text.lower().encode().translate(LETTERS) + b" ", np.uint8).astype(np.uint32)
    mixed = (data[:-2] * 0x9E3779B1) ^ (data[1:-1] * 0x85EBCA77) ^ (data[2:] * 0xC2B2AE3D)
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16))[data[1:-1] != 32]


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature counts per language over a partition of (text, lang)."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
            held = totals.setdefault(lang, np.zeros(FEATURES, np.int64))
            held += np.bincount(features(text), minlength=FEATURES)
    for lang, held in totals.items():
        seen = np.flatnonzero(held)
        yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(held[seen])], ["lang", "feature", "n"])


def learn(samples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order and the probability of each feature in each, from (text, lang) rows.

    Rows without text or language teach nothing. The result has ``FEATURES``
    numbers per language, whatever the number of rows.
    """
    known = samples.filter("text is not null and lang is not null").select("text", "lang")
    rows = known.mapInArrow(counted, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    table = np.full((len(names), FEATURES), SMOOTHING)
    table[np.searchsorted(names, rows["lang"]) if len(rows) else [], rows["feature"].astype(int)] += rows["n"].astype(float)
    return names, table / table.sum(axis=1, keepdims=True)


def _shares(counts: np.ndarray, likely: np.ndarray) -> tuple[np.ndarray, float]:
    """The share of each language (rows of ``likely``) and the log-likelihood, by expectation-maximisation."""
    shares, total, last = np.full(len(likely), 1 / len(likely)), counts.sum(), -np.inf
    for _ in range(ROUNDS):
        mixed = shares @ likely
        fit = counts @ np.log(mixed)
        if fit - last < 1e-4 * total ** 0.5:
            break
        last = fit
        shares = shares * (likely @ (counts / mixed)) / total
    return shares, fit


def mixture(text: str, model: np.ndarray) -> dict[int, float]:
    """The shares of the languages (by row of the model) that the text is written in."""
    found = np.bincount(features(text), minlength=FEATURES)
    seen = np.flatnonzero(found)
    counts, likely = found[seen].astype(float), model[:, seen]
    alone = np.log(likely) @ counts
    chosen, shares, fit = [int(alone.argmax())], np.ones(1), alone.max()
    total = counts.sum()
    while len(chosen) < len(model) and total:
        # Only a language that draws weight from the present mixture can raise its likelihood.
        pull = likely @ (counts / (shares @ likely[chosen])) / total
        tries = [(*_shares(counts, likely[[*chosen, j]]), j) for j in range(len(model)) if j not in chosen and pull[j] > 1 + PENALTY_SHARE]
        best = max(tries, key=lambda t: t[1], default=None)
        if best is None or best[1] - fit <= PENALTY + PENALTY_SHARE * total:
            break
        shares, fit = best[:2]
        chosen.append(best[2])
    return dict(zip(chosen, shares.tolist()))


def languages(text: Column, samples: DataFrame) -> Column:
    """A column struct(lang_pred, score, shares) for a text column, learned from ``samples`` (text, lang).

    ``lang_pred`` is the language with the largest share, ``score`` that share
    and ``shares`` a map of all languages found. A null text and one without any
    letter get ``und`` and score 0, as do all texts if the samples teach nothing.
    """
    names, table = learn(samples)
    model = samples.sparkSession.sparkContext.broadcast(table)

    def judged(text: str | None) -> dict:
        if not names or not next(filter(str.isalpha, text or ""), None):
            return {"lang_pred": UNKNOWN, "score": 0.0, "shares": []}
        found = mixture(text, model.value)
        best = max(found, key=lambda k: (found[k], -k))
        return {"lang_pred": names[best], "score": min(1.0, found[best]), "shares": [(names[k], v) for k, v in found.items()]}

    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("shares", pa.map_(pa.string(), pa.float64()))])

    @F.arrow_udf("lang_pred string, score double, shares map<string,double>")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([judged(t.as_py()) for t in texts], kind)

    return judge(text)
