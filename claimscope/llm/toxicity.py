"""Score texts for toxicity with two Kneser-Ney models.

One model learns from texts marked toxic, the other from texts that are not. A
word's evidence is the difference of its two log-likelihoods, which are taken in
two ways:

* By its spelling, per character, so inflected and unseen forms of an abusive
  expression count as well. Only the longest contexts are counted by class.
  Shorter ones count the different characters before them, in both classes
  together, so what is rare in either is judged alike.
* As a whole, by how many texts of either class hold it, backed off to how many
  hold it at all. So an abusive word counts in a language that the toxic texts
  hardly use, whose spelling alone would speak against it.

A text is scored by its mean evidence and by its strongest words, so that a few
abusive words count in a long text.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.fitting import logistic, probability
from claimscope.llm.stores import stored
from claimscope.llm.words import id_and_bytes, scrambled, slices

ORDER, DISCOUNT, WORD_DISCOUNT = 4, 0.75, 1.5
TOP, TOP_WORDS = (1, 4, 16), (1, 3, 10)
TRAINING_ROWS = 8_000
REMEMBERED_WORDS = 400_000


def _positions(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all words between marks for start and end, the word of
    each, and how many characters of its word precede it."""
    text = np.frombuffer(b"".join(b"\x02" + w + b"\x03" for w in words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(lengths) - lengths
    return text, np.repeat(np.arange(len(words)), lengths), \
        np.arange(len(text)) - np.repeat(starts, lengths)


def _contexts(text: np.ndarray, before: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order from 1: hashes of the last characters up to and without
    the present one; the history never leaves the word."""
    codes = scrambled(text.astype(np.uint64) + np.uint64(1))
    history = np.zeros(len(text), np.uint64)
    for order in range(1, ORDER + 1):
        tag = np.uint64(order)
        yield scrambled(history * np.uint64(0x9E3779B97F4A7C15) + codes + tag), scrambled(history + tag)
        back = np.zeros(len(text), np.uint64)
        back[order:] = codes[:-order]
        back[before < order] = 0
        history = scrambled(history + back * np.uint64(2 * order + 1))


class Spelling:
    """What each spelling says about two classes of words.

    Built from interpolated Kneser-Ney models of either class, kept in back-off
    form: the log-likelihood ratio of every character after every history that
    was seen, and the ratio of the back-off weights of each history."""

    def __init__(self, words: list[bytes], counts: np.ndarray):
        """``counts``: texts of each class that hold a word."""
        text, word, before = _positions(words)
        use = before > 0
        chance = np.full((use.sum(), 2), 1 / 256)
        self.grams, self.histories = [], []
        contexts = [(gram[use], history[use]) for gram, history in _contexts(text, before)]
        for order, (gram, history) in enumerate(contexts, 1):
            grams, first, index = np.unique(gram, return_index=True, return_inverse=True)
            if order < ORDER:
                longer = np.unique(contexts[order][0], return_index=True)[1]
                totals = np.repeat(np.bincount(index[longer], minlength=len(grams))[:, None], 2, 1)
            else:
                totals = np.stack([np.bincount(index, w) for w in counts[word[use]].T], 1)
            histories, of = np.unique(history[first], return_inverse=True)
            sums = np.stack([np.bincount(of, t) for t in totals.T], 1)
            kinds = np.stack([np.bincount(of, t > 0) for t in totals.T], 1)
            left = np.where(sums > 0, DISCOUNT * kinds / np.maximum(sums, 1), 1)
            own = np.maximum(totals - DISCOUNT, 0) / np.maximum(sums[of], 1)
            seen = own + left[of] * chance[first]
            chance = seen[index]
            self.grams.append((grams, np.log(seen[:, 1] / seen[:, 0])))
            self.histories.append((histories, np.log(left[:, 1] / left[:, 0])))
        self.whole = dict(zip(words, self._whole(counts).tolist()))

    @staticmethod
    def _whole(counts: np.ndarray) -> np.ndarray:
        """Evidence of known words taken as a whole; that of others is 0. The
        discount is above 1, since a word of a single text tells little."""
        texts = np.maximum(counts.sum(0), 1)
        kept = np.maximum(counts - WORD_DISCOUNT, 0) / texts
        left = 1 - kept.sum(0)
        chance = kept + left * (counts.sum(1) / max(counts.sum(), 1))[:, None]
        return np.log(chance[:, 1] / chance[:, 0] * left[0] / left[1])

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = keys[at] == wanted
        return found, np.where(found, values[at], 0)

    def evidence(self, words: list[bytes]) -> np.ndarray:
        """Log-likelihood of each word in class 1 less that in class 0, per
        character."""
        text, word, before = _positions(words)
        gain = np.zeros(len(text))
        open_ = np.flatnonzero(before > 0)
        for (gram, history), grams, histories in reversed(
                list(zip(_contexts(text, before), self.grams, self.histories))):
            found, value = self._find(*grams, gram[open_])
            gain[open_] += value
            open_ = open_[~found]
            gain[open_] += self._find(*histories, history[open_])[1]
        return np.bincount(word, gain, len(words)) / np.bincount(word, minlength=len(words))


class Evidence(dict):
    """Evidence of words, remembered up to a bound."""

    def __init__(self, model: Spelling):
        self.model = model

    def of(self, texts: list[bytes]) -> np.ndarray:
        """Features of each text."""
        split = [text.lower().split() for text in texts]
        new = set(chain.from_iterable(split)).difference(self)
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = set(chain.from_iterable(split))
        new = list(new)
        for start in range(0, len(new), 20_000):
            part = new[start:start + 20_000]
            self.update(zip(part, self.model.evidence(part).tolist()))
        whole = self.model.whole
        return np.array([features(np.fromiter(map(self.__getitem__, words), float, len(words)), TOP)
                         + features(np.array([whole[w] for w in whole.keys() & set(words)]), TOP_WORDS)[1:]
                         for words in split])


def features(values: np.ndarray, top: tuple[int, ...]) -> list[float]:
    """Mean of the evidence, and the means of the strongest words. Words that
    are missing from these count as 0."""
    if not len(values):
        return [0.0] * (1 + len(top))
    strongest = np.sort(np.partition(values, -min(max(top), len(values)))[-max(top):])[::-1]
    return [values.mean(), *(strongest[:n].sum() / n for n in top)]


def train(texts: DataFrame, rows: int = TRAINING_ROWS) -> tuple[Spelling, np.ndarray, np.ndarray]:
    """Spelling model, feature scale and weights from ``texts`` (id, text,
    label), of which at most ``rows``, taken in the order of a hash of the id,
    are used. Three quarters train the models, which one task builds from their
    words; the others weigh the features."""
    order = F.xxhash64("id", F.lit(5))
    sample = texts.where("label in (0, 1)").orderBy(order).limit(rows).withColumn(
        "part", F.when(F.pmod(order, F.lit(4)) == 0, 2).otherwise(F.col("label")).cast("int"))
    sample = stored(sample.select("text", "label", "part"), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, part in zip(batch.column("text").to_pylist(), batch.column("part").to_pylist()):
                counts[part].update(set(text.lower().split()))
        for label, found in enumerate(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64()),
                 pa.array([label] * len(found), pa.int32())], ["word", "n", "label"])

    counts = (sample.where("part < 2").mapInArrow(count, "word binary, n long, label int")
              .groupBy("word").agg(F.sum(F.expr("if(label = 0, n, 0)")).alias("ordinary"),
                                   F.sum(F.expr("if(label = 1, n, 0)")).alias("toxic")))

    def build(table: pa.Table) -> pa.Table:
        table = table.select(["word", "ordinary", "toxic"])
        found = np.stack([table.column(c).to_numpy() for c in ("ordinary", "toxic")], 1)
        model = Spelling(table.column("word").to_pylist(), found.astype(float))
        return pa.table({"model": [pickle.dumps(model)]})

    built = counts.withColumn("model", F.lit(0)).groupBy("model").applyInArrow(build, "model binary").collect()
    model = pickle.loads(built[0]["model"]) if built else Spelling([b""], np.ones((1, 2)))
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Evidence(shared.value)
        for batch in slices(batches):
            found = known.of(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.tolist(), pa.list_(pa.float64())), batch.column("label")], ["x", "label"])

    rest = sample.where("part = 2").select("text", F.col("label").cast("int")).mapInArrow(
        describe, "x array<double>, label int").collect()
    x = np.array([r["x"] for r in rest]).reshape(len(rest), 1 + len(TOP) + len(TOP_WORDS))
    y = np.array([r["label"] for r in rest], float)
    scale = np.maximum(np.abs(x).max(0, initial=0), 1e-9)
    return model, scale, logistic(x / scale, y)


def toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id",
             text_col: str = "text", rows: int = TRAINING_ROWS) -> DataFrame:
    """(id_col, score) for every row of ``docs``; score is the probability, from
    0 to 1, that the text is toxic.

    ``labelled`` has id, text (bytes) and label (1 toxic, 0 not; others are left
    out). Whole texts are scored. Null and empty texts get the score of a text
    without evidence. Without labelled rows every score is 0.5."""
    texts = id_and_bytes(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(train(labelled, rows))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, scale, weights = shared.value
        known = Evidence(model)
        for batch in slices(batches):
            x = known.of(batch.column("text").to_pylist())
            logit = (x / scale) @ weights[:-1] + weights[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(probability(logit))],
                ["id", "score"])

    return texts.mapInArrow(score, "id long, score double").withColumnRenamed("id", id_col)
