"""Quality classifier by compression.

A text compresses better with a dictionary built from texts like it.  Two zstandard
dictionaries, one of good and one of bad labelled text, give two compressed sizes; their
normalised difference, with the compression rate itself, is calibrated to the probability
that the text is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.labelled import fit_logistic, held_out, sample_texts
from churnwise.llm.tables import read_documents, read_labels

PIECE = 1024
LEVEL = 3


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def _pieces(text: str | None) -> list[bytes]:
    """Short pieces keep a dictionary's influence even over a long text."""
    body = (text or "").encode()
    return [body[k:k + PIECE] for k in range(0, len(body), PIECE)] or [b""]


def _dictionary(texts: list[str], size: int) -> bytes:
    """A dictionary of ``size`` bytes at most, trained on the whole of every text."""
    samples = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to train on: they are the dictionary themselves
        return b"".join(samples)[-size:]


def _compressor(dictionary: bytes):
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if data:
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False).compress


def _features(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: size difference, log rate, log length, and their products."""
    as_good, as_bad = _compressor(good), _compressor(bad)
    sizes = np.array([(sum(len(as_good(p)) for p in ps), sum(len(as_bad(p)) for p in ps), sum(map(len, ps)) + 20)
                      for ps in map(_pieces, texts)], float).reshape(-1, 3)
    a, b, n = sizes.T
    difference, rate, length = (b - a) / (a + b), np.log((a + b) / n), np.log(n)
    return np.c_[difference, rate, difference * rate, rate**2, difference**2, length, difference * length]


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 3_000,
          dictionary_bytes: int = 110_000) -> QualityModel:
    """Fit the model on at most ``per_class`` labelled texts of each class.

    Half of them build the dictionaries, the others calibrate the score.  With labels of
    one class only, or none, every text gets the smoothed share of good labels.
    """
    texts, y, share = sample_texts(documents, labels, label, per_class)
    build = np.random.default_rng(0).random(len(y)) < 0.5
    chosen = lambda mask: [texts[i] for i in np.flatnonzero(mask)]
    good, bad = (_dictionary(chosen(build & (y == c)), dictionary_bytes) for c in (1, 0))
    x, rest = _features(chosen(~build), good, bad), y[~build]
    if len(set(rest)) < 2:
        zeros = np.zeros(x.shape[1])
        return QualityModel(good, bad, zeros, zeros + 1, np.r_[np.log(share / (1 - share)), zeros])
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    return QualityModel(good, bad, centre, scale, fit_logistic((x - centre) / scale, rest, share))


def score(documents: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that ``text`` is good.  Null and empty texts are scored as empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c != score]
    schema = documents.select(*kept, F.lit(0.0).alias(score)).schema

    def run(batches):
        m = shared.value
        for whole in batches:
            for k in range(0, len(whole), 500):
                batch = whole.slice(k, 500)
                x = (_features(batch.column(text).to_pylist(), m.good, m.bad) - m.centre) / m.scale
                p = 1 / (1 + np.exp(-np.clip(m.weights[0] + x @ m.weights[1:], -30, 30)))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(p)], [*kept, score])

    return documents.select(*kept).mapInArrow(run, schema)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from the labels outside the held-out fold."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    model = train(documents, read_labels(spark, data_dir).where(~held_out("doc_id", 5, 0)))
    rows = documents.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "text")
    return score(rows, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
