"""Toxicity from document labels alone, by multiple-instance learning.

Labels say that a document is toxic, not where.  Each sentence gets a probability from
its words and their beginnings; noisy-or combines them, so one toxic sentence makes a
toxic document.  Training on whole documents then teaches which sentences are to blame.
"""

from __future__ import annotations

import re
import zlib
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.labelled import fit_logistic, held_out, sample_texts
from churnwise.llm.tables import read_documents, read_labels

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
EDGES = ".,;:!?&%$#*|\"'()[]"
SLOTS = 1 << 18
CACHED = 500_000


@dataclass
class ToxicityModel:
    weights: dict[int, float]  # by feature slot; features without influence are left out
    constant: float
    calibration: tuple[float, float]  # of the log odds


class WordFeatures(dict):
    """Hashed features of each distinct word: the word and its first letters."""

    def __init__(self, wanted=None):
        self.wanted = wanted

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > CACHED:
            self.clear()
        bare = word.strip(EDGES)
        slots = {zlib.crc32(f.encode()) % SLOTS for f in (f"={bare}", bare[:4], bare[:5], bare[:6])} if bare else ()
        self[word] = found = tuple(s for s in slots if self.wanted is None or s in self.wanted)
        return found


def _sentence_slots(text: str, features: WordFeatures):
    for m in SENTENCE.finditer(text):
        found = [f for w in m[0].lower().split() if (f := features[w])]
        if found:
            yield m, set().union(*found)


def _log_odds(log_clean: np.ndarray) -> np.ndarray:
    """Log odds of noisy-or from the log probability that no sentence is toxic."""
    return np.log(-np.expm1(np.minimum(log_clean, -1e-12))) - log_clean


def _telling_features(slot, text, y, least_texts: int = 5, least_z: float = 3.3):
    """Features found clearly more often in toxic texts, with a first weight from their log odds."""
    seen = np.unique(text.astype(np.int64) * SLOTS + slot)
    toxic = y[seen // SLOTS].astype(float)
    ones, all_ = np.bincount(seen % SLOTS, toxic, SLOTS), np.bincount(seen % SLOTS, minlength=SLOTS)
    share = y.mean()
    z = (ones - all_ * share) / np.sqrt(all_ * share * (1 - share) + 1e-9)
    odds = np.log((ones + 0.5) / (y.sum() + 1)) - np.log((all_ - ones + 0.5) / (len(y) - y.sum() + 1))
    keep = (all_ >= least_texts) & (z > least_z)
    return keep, np.where(keep, 1.5 * np.maximum(odds - 1.5, 0), 0)


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 3_000,
          steps: int = 100) -> ToxicityModel:
    """Fit sentence weights on at most ``per_class`` labelled documents of each class.

    A quarter of them is set aside to calibrate the document score.  With labels of one
    class only, or none, every text gets the smoothed share of toxic labels.
    """
    texts, y, share = sample_texts(documents, labels, label, per_class)
    aside = np.random.default_rng(0).random(len(y)) < 0.25
    if len(set(y[aside])) < 2 or len(set(y[~aside])) < 2:
        return ToxicityModel({}, -30.0, (float(np.log(share / (1 - share))), 0.0))
    fit = np.flatnonzero(~aside)
    features, slot, sentence, of = WordFeatures(), array("i"), array("i"), array("i")
    for k, i in enumerate(fit):
        for _, slots in _sentence_slots(texts[i], features):
            slot.extend(slots)
            sentence.extend([len(of)] * len(slots))
            of.append(k)
    slot, sentence, of, target = (np.array(a) for a in (slot, sentence, of, y[fit]))
    keep, w = _telling_features(slot, of[sentence], target)
    slot, sentence = slot[keep[slot]], sentence[keep[slot]]
    row = np.where(target == 1, share / target.mean(), (1 - share) / (1 - target.mean()))
    constant, squares, square = -6.0, np.full(SLOTS, 1e-6), 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(sentence, w[slot], len(of)) + constant, -30, 30)))
        toxic = np.clip(-np.expm1(np.bincount(of, np.log1p(-np.minimum(p, 1 - 1e-12)), len(fit))), 1e-9, 1)
        slope = (row * np.where(target == 1, -(1 - toxic) / toxic, 1))[of] * p
        by_slot, total = np.bincount(slot, slope[sentence], SLOTS) + 1e-2 * w, slope.sum()
        squares, square = squares + by_slot**2, square + total**2
        w -= 0.3 * by_slot / np.sqrt(squares)
        constant -= 0.1 * total / np.sqrt(square)
    model = ToxicityModel({int(s): float(w[s]) for s in np.flatnonzero(keep)}, float(constant), (0.0, 1.0))
    rest = np.flatnonzero(aside)
    odds = _log_odds(_log_clean([texts[i] for i in rest], model)[0])
    a, b = fit_logistic(odds[:, None], y[rest], share)
    model.calibration = (float(a), float(max(b, 0.0)))
    return model


def _log_clean(texts: list[str | None], model: ToxicityModel, features: WordFeatures | None = None):
    """Per text: log probability that no sentence is toxic, and the worst sentence's bounds and probability."""
    features = features or WordFeatures(model.weights)
    idle = float(np.log1p(np.exp(model.constant)))
    totals, worst = np.zeros(len(texts)), []
    for k, text in enumerate(texts):
        total, top = 0.0, None
        for m, slots in _sentence_slots(text or "", features):
            z = min(model.constant + sum(map(model.weights.__getitem__, slots)), 30.0)
            total += float(np.logaddexp(0, z)) - idle
            if top is None or z > top[0]:
                top = (z, m.start(), m.end())
        totals[k] = -(total + idle)
        worst.append(top and (top[1], top[2], 1 / (1 + np.exp(-top[0]))))
    return totals, worst


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Score every text and point at its most suspicious sentence.

    Replaces ``text`` by score, and by worst_start, worst_end (characters) and worst_score
    of the sentence with the highest probability; these are null where no sentence holds
    a telling word.  Null and empty texts have no sentences and score lowest.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = {"score": "double", "worst_start": "int", "worst_end": "int", "worst_score": "double"}
    others = [c for c in documents.columns if c != text and c not in added]
    schema = documents.select(*others, *(F.lit(None).cast(t).alias(c) for c, t in added.items())).schema

    def run(batches):
        m = shared.value
        features = WordFeatures(m.weights)
        a, b = m.calibration
        for batch in batches:
            clean, worst = _log_clean(batch.column("_text").to_pylist(), m, features)
            p = 1 / (1 + np.exp(-np.clip(a + b * _log_odds(clean), -30, 30)))
            spans = [pa.array([w and w[i] for w in worst], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(others))), pa.array(p), *spans],
                                             [*others, *added])

    return documents.select(*others, F.col(text).alias("_text")).mapInArrow(run, schema)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from the labels outside the held-out fold."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    model = train(documents, read_labels(spark, data_dir).where(~held_out("doc_id", 4, 2)))
    rows = documents.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "text")
    return score(rows, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
                                     "worst_start", "worst_end")
