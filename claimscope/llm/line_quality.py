"""Judge documents by a conditional random field over their lines.

Every line is good or bad, given how it looks and how its neighbours look and
are judged. Forward-backward recursion yields each line's probability of being
good. Their mean, weighted by length, is turned into the probability that the
document is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from claimscope.llm.fitting import logistic, probability
from claimscope.llm.shipping import ship_package
from claimscope.llm.stores import stored
from claimscope.llm.words import scrambled, slices

TRAINING_ROWS = 4_000
SLICE_BYTES = 1 << 20
KINDS = 7


def _kinds() -> np.ndarray:
    """Kind of each byte: upper-case letter, other letter, digit, white space,
    sentence punctuation, other sign, the bar that parts menu entries."""
    kinds = np.full(256, 5)
    kinds[[*range(97, 123), *range(128, 256)]] = 1
    kinds[65:91], kinds[48:58] = 0, 2
    kinds[[9, 10, 11, 12, 13, 32]] = 3
    kinds[list(b".,;:'\"()-?")] = 4
    kinds[ord("|")] = 6
    return kinds


#: A value for each byte, so that their sum tells words apart; 0 for white space.
SIGNS = np.where(_kinds() == 3, 0, scrambled(np.arange(1, 257, dtype=np.uint64)))


def _word_starts(kinds: np.ndarray) -> np.ndarray:
    """Where words start, or the first position if there are none."""
    inside = kinds != 3
    inside[1:] &= kinds[:-1] == 3
    return np.flatnonzero(inside) if inside.any() else np.array([0])


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, the lines of each text, and each line's length.
    An empty text is one empty line."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(joined == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    kinds = _kinds()[joined].astype(np.uint8)
    shares = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(KINDS)], 1)
    shares[:, 3] -= 1
    size = ends - starts
    lines, again = [], []
    for text in texts:
        own, seen = text.split(b"\n"), set()
        lines.append(len(own))
        for line in own:
            again.append(line in seen)
            seen.add(line)
    wide = np.maximum(size, 1)[:, None]
    letter = np.add.reduceat(SIGNS[joined], word := _word_starts(kinds))
    of = np.searchsorted(ends, word)
    same = np.concatenate([[False], (letter[1:] == letter[:-1]) & (of[1:] == of[:-1])])
    words = np.maximum(np.bincount(of, minlength=len(ends)), 1)
    stutter = np.bincount(of, same, len(ends)) / words
    letters = np.maximum(shares[:, 0] + shares[:, 1], 1)
    own = np.column_stack([shares / wide, shares[:, 0] / letters, size / (shares[:, 3] + 1) / 10,
                           np.log1p(size) / 5, np.array(again) & (size > 0), stutter])
    lines = np.array(lines)
    last = np.cumsum(lines) - 1
    after, before = np.roll(own, -1, 0), np.roll(own, 1, 0)
    after[last], before[last - lines + 1] = own[last], own[last - lines + 1]
    return np.hstack([own, before, after, np.ones((len(own), 1))]), lines, size


def marginals(logits: np.ndarray, lines: np.ndarray, links: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each pair
    of neighbouring judgements. All texts advance together, longest first."""
    order = np.argsort(-lines, kind="stable")
    first, lengths = (np.cumsum(lines) - lines)[order], lines[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    half = np.clip(logits, -60, 60) / 2
    local = np.exp(np.stack([-half, half], 1))
    move, ahead, scale = np.exp(links), np.empty_like(local), np.empty(len(local))
    for step, n in enumerate(active):
        at = first[:n] + step
        now = local[at] if step == 0 else local[at] * (ahead[at - 1] @ move)
        scale[at] = now.sum(1)
        ahead[at] = now / scale[at][:, None]
    back, pairs = np.ones_like(local), np.zeros((2, 2))
    for step in range(len(active) - 1, 0, -1):
        at = first[:active[step]] + step
        later = local[at] * back[at] / scale[at][:, None]
        pairs += ahead[at - 1].T @ later * move
        back[at - 1] = later @ move.T
    good = ahead * back
    return good[:, 1] / good.sum(1), pairs


def mean_goodness(texts: list[bytes], values: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Mean probability of the lines of each text, weighted by their length."""
    x, lines, size = line_features(texts)
    good, _ = marginals(x @ values, lines, links)
    starts, size = np.cumsum(lines) - lines, np.maximum(size, 1)
    return np.add.reduceat(good * size, starts) / np.add.reduceat(size, starts)


def fit(texts: list[bytes], labels: np.ndarray, rounds: int = 150, ridge: float = 1e-4
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the features, of neighbouring judgements and of a text's mean.
    Every line of a text carries the text's label; each text weighs the same."""
    x, lines, _ = line_features(texts)
    label = np.repeat(labels, lines).astype(float)
    weight = np.repeat(1 / lines, lines)
    inner = np.ones(len(x), bool)
    inner[np.cumsum(lines) - 1] = False
    seen = np.diag([(inner * (1 - label)).sum(), (inner * label).sum()])
    total = max(inner.sum(), 1)
    values, links = np.zeros(x.shape[1]), np.zeros((2, 2))
    pace = [np.zeros(x.shape[1] + 4), np.zeros(x.shape[1] + 4)]
    for n in range(1, rounds + 1):
        good, pairs = marginals(x @ values, lines, links)
        slope = np.concatenate([x.T @ (weight * (label - good)) / len(lines) - ridge * values,
                                ((seen - pairs) / total - 0.01 * links).ravel()])
        pace[0] = 0.9 * pace[0] + 0.1 * slope
        pace[1] = 0.99 * pace[1] + 0.01 * slope**2
        step = 0.2 * pace[0] / (1 - 0.9**n) / (np.sqrt(pace[1] / (1 - 0.99**n)) + 1e-8)
        values, links = values + step[:-4], links + step[-4:].reshape(2, 2)
    return values, links, logistic(mean_goodness(texts, values, links)[:, None], labels)


def scored(batches: Iterator[pa.RecordBatch], model: tuple, text_col: str, score_col: str
           ) -> Iterator[pa.RecordBatch]:
    """``batches`` with the probability that each text is good. Features take many
    times the memory of their text, so little text is judged at a time."""
    values, links, (slope, base) = model
    for batch in slices(batches, text_col, SLICE_BYTES):
        texts = [text or b"" for text in batch.column(text_col).cast(pa.binary()).to_pylist()]
        found = probability(slope * mean_goodness(texts, values, links) + base)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)],
                                         [*batch.schema.names, score_col])


def quality(docs: DataFrame, labelled: DataFrame, text_col: str = "text", score_col: str = "score",
            rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with a column ``score_col``, in place of one of that name: the
    probability, from 0 to 1, that the text is good.

    ``labelled`` has id, text (bytes) and label (1 good, 0 bad; others are left
    out). At most ``rows`` of it, taken in the order of a hash of the id, train
    the field. Whole texts are scored; a null text counts as one empty line.
    Without labelled rows every score is 0.5."""
    spark = docs.sparkSession
    ship_package(spark)
    sample = stored(labelled.where("label in (0, 1)").orderBy(F.xxhash64("id", F.lit(9)))
                    .limit(rows).select("text", "label"), "quality-sample").toArrow()
    model = fit(sample.column("text").to_pylist(), sample.column("label").to_numpy()) \
        if len(sample) else (np.zeros(line_features([b""])[0].shape[1]), np.zeros((2, 2)), np.zeros(2))
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop(score_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scored(batches, shared.value, text_col, score_col)

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))
