"""Quality scores from how well texts compress with dictionaries of good and of poor text.

Two zstandard dictionaries are built from labelled text.  Every part of a text
is compressed with both, and the difference of the sizes over the larger one
tells which dictionary knows the text better.  A logistic curve fitted on
labelled texts that went into neither dictionary turns the whole text's
difference, that of its worst part and its compressed size per byte into the
chance that the text is good.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.texts import encoded, in_small_batches, labelled_sample

SAMPLE_ROWS = 8_000
PART_BYTES = 512
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


def _parts(data: bytes) -> list[bytes]:
    return [data[k : k + PART_BYTES] for k in range(0, len(data), PART_BYTES)] or [b""]


def build_dictionary(texts: list[bytes], seed: int = 5) -> bytes:
    """A zstandard dictionary of the texts' parts; their plain content where there is too little to build one."""
    parts = [p for text in texts for p in _parts(text)]
    random.Random(seed).shuffle(parts)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False)


class Sizes:
    """Compressed sizes of texts under both dictionaries, as the three inputs of the score."""

    def __init__(self, good: bytes, poor: bytes) -> None:
        self.good, self.poor = _compressor(good), _compressor(poor)

    def measure(self, data: bytes) -> tuple[float, float, float]:
        sizes = np.array(
            [(len(self.good.compress(p)), len(self.poor.compress(p)), len(p)) for p in _parts(data)], float
        )
        # A short rest says little by itself.
        full = sizes[sizes[:, 2] >= min(PART_BYTES / 4, sizes[:, 2].max())]
        worst = ((full[:, 1] - full[:, 0]) / full[:, :2].max(1)).min()
        good, poor, plain = sizes.sum(0)
        return (poor - good) / max(good, poor), worst, float(np.log(good / max(plain, 1.0)))


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the curve from measured sizes to a score."""

    good: bytes
    poor: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def scores(self, measured: np.ndarray) -> np.ndarray:
        inputs = (measured - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + inputs @ self.weights[1:], -40, 40)))


def fit_curve(measured: np.ndarray, good: np.ndarray, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, spread and weights of a ridge logistic regression, by Newton steps."""
    centre, spread = measured.mean(0), measured.std(0) + 1e-9
    inputs = np.c_[np.ones(len(measured)), (measured - centre) / spread]
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -40, 40)))
        slope = inputs.T @ (good - chance) - ridge * len(good) * weights
        bend = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + ridge * len(good) * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return centre, spread, weights


def fit_quality(sample: pd.DataFrame) -> QualityModel | None:
    """A model from labelled texts (``text``, ``quality``); None unless there are two of each label."""
    texts = [encoded(t) for t in sample["text"]]
    good = sample["quality"].to_numpy() == 1
    odd = np.zeros(len(good), bool)
    for label in (good, ~good):
        odd[np.flatnonzero(label)[::2]] = True
    if min(good.sum(), (~good).sum()) < 2:
        return None
    build = {flag: build_dictionary([t for t, g, o in zip(texts, good, odd) if g == flag and o]) for flag in (True, False)}
    sizes = Sizes(build[True], build[False])
    rest = np.flatnonzero(~odd)
    measured = np.array([sizes.measure(texts[i]) for i in rest])
    return QualityModel(build[True], build[False], *fit_curve(measured, good[rest].astype(float)))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """A model from at most ``sample_rows`` labelled documents, where ``labels.quality`` 1 marks good text."""
    sample = labelled_sample(docs, labels, "quality", sample_rows).toArrow().to_pandas()
    return fit_quality(sample.sort_values(["quality", "text"], ignore_index=True))


def with_quality_score(docs: DataFrame, model: QualityModel | None, keep_from: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``keep_from``, else 0).

    Whole texts are scored; null counts as empty.  Without a model every score
    is 0.5.  Columns that already have these names are replaced.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = Sizes(model.good, model.poor)
        for texts in batches:
            measured = np.array([sizes.measure(encoded(t)) for t in texts]).reshape(-1, 3)
            yield pd.Series(model.scores(measured))

    in_small_batches(docs)
    scores = F.lit(0.5) if model is None else F.pandas_udf(score, "double")("text")
    return docs.withColumn("score", scores).withColumn("predicted", (F.col("score") >= keep_from).cast("int"))
