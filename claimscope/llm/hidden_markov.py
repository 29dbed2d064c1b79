"""Score texts with a hidden Markov language model.

A few hidden states, each with its own distribution over words, follow one
another along a text. Baum-Welch rounds train them: tasks compute the expected
counts of their texts, Spark adds these up, and the next round starts from the
sums. A scaled forward recursion then gives the exact likelihood of each text.

The states know the most frequent words one by one and all others by classes
of equal endings. Within its class a rare word's chance follows from its exact
count over all training texts, whatever the state. Tables sent to all tasks
therefore keep a fixed size, while counts are kept for every word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.stores import stored
from claimscope.llm.words import id_and_bytes, slices

STATES, FREQUENT, CLASSES, PIECE = 8, 1 << 17, 1024, 256
ROUNDS, FAN_IN = 13, 256
END = FREQUENT + CLASSES
SYMBOLS = END + 1
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def word_key(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)


def ending_class(word: bytes) -> int:
    """Class of a rare word, from its last four bytes."""
    return (int.from_bytes(word[-4:], "little") * 0x9E3779B1 & 0xFFFFFFFF) * CLASSES >> 32


def count_words(texts: DataFrame) -> DataFrame:
    """(word, class, n), stored: how often each word of ``texts`` occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = list(found)
            batch = pa.RecordBatch.from_arrays(
                [pa.array(map(word_key, words), pa.int64()), pa.array(map(ending_class, words), pa.int32()),
                 pa.array(found.values(), pa.int64())], ["word", "class", "n"])
            found.clear()
            return batch

        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                found.update(text.lower().split())
            if len(found) > 500_000:
                yield flush()
        yield flush()

    counted = texts.select("text").mapInArrow(count, "word long, class int, n long")
    return stored(counted.groupBy("word", "class").agg(F.sum("n").alias("n")), "word-counts")


class Symbols(dict):
    """Symbol of each word: its rank if it is frequent, else its class."""

    def __init__(self, frequent: dict[int, int]):
        self.frequent = frequent

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 400_000:
            self.clear()
        symbol = self.frequent.get(word_key(word))
        self[word] = symbol = FREQUENT + ending_class(word) if symbol is None else symbol
        return symbol


def encode(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(id, row, learn, symbols, rare), stored: the symbols of each text, its end
    included, and the keys of its words that are not frequent."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Symbols(dict(zip(shared.value.tolist(), range(len(shared.value)))))
        for batch in slices(batches):
            symbols, rare = [], []
            for text in batch.column("text").to_pylist():
                words = text.lower().split()
                found = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
                symbols.append(np.append(found, np.int32(END)).tobytes())
                rare.append([word_key(words[i]) for i in np.flatnonzero(found >= FREQUENT)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("learn"), pa.array(symbols, pa.binary()),
                 pa.array(rare, pa.list_(pa.int64()))], ["id", "learn", "symbols", "rare"])

    coded = texts.mapInArrow(turn, "id long, learn boolean, symbols binary, rare array<long>")
    return stored(coded.withColumn("row", F.monotonically_increasing_id()), "coded-texts")


def _layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the sequences, longest first, and how many reach each step."""
    order = np.argsort(-lengths, kind="stable")
    steps = np.arange(lengths.max(initial=0))
    return (np.cumsum(lengths) - lengths)[order], np.searchsorted(-lengths[order], -steps, "left")


def pieces(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts laid end to end, cut every 256 tokens: for each piece, where it
    starts, its length, and whether it goes on from the piece before. Then its
    first token is that piece's last, so the move across the cut is in it."""
    counts = np.maximum(-(-lengths // PIECE), 1)
    text = np.repeat(np.arange(len(lengths)), counts)
    cut = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * PIECE
    inner = cut > 0
    return ((np.cumsum(lengths) - lengths)[text] + cut - inner,
            np.minimum(PIECE, lengths[text] - cut) + inner, inner)


def expected_counts(symbols: np.ndarray, lengths: np.ndarray, start: np.ndarray, move: np.ndarray,
                    emit: np.ndarray, inner: np.ndarray | None = None
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward recursion over sequences laid end to end: expected
    starts, moves between states, and symbols by state. Tokens are put in order
    of their step, so each step works on one run of columns, a row per state.
    ``inner`` marks sequences that go on from another one: their first token is
    no start, is counted there, and may have any state, as often as usual."""
    inner = np.zeros(len(lengths), bool) if inner is None else inner[np.argsort(-lengths, kind="stable")]
    usual = np.linalg.matrix_power(move.astype(float), 1024)[0].astype(start.dtype)
    first, active = _layout(lengths)
    ends = np.cumsum(active)
    steps = list(zip(ends - active, ends))
    symbols = symbols[np.concatenate([first[:n] + step for step, n in enumerate(active)])].astype(np.intp)
    local = np.stack([chances.take(symbols) for chances in emit.T])
    ahead, ones, last = np.empty_like(local), np.ones_like(start), 0
    for a, b in steps:
        now = local[:, a:b] * (move.T @ ahead[:, last:last + b - a] if a else
                               np.where(inner, usual[:, None], start[:, None]))
        scale = 1 / (ones @ now)
        np.multiply(now, scale, out=ahead[:, a:b])
        local[:, a:b] *= scale
        last = a
    moves, back = np.zeros(move.shape), local[:, :0]
    for (last, _), (a, b) in zip(steps[-2::-1], steps[:0:-1]):
        later, before = local[:, a:b], ahead[:, last:last + b - a]
        later[:, :back.shape[1]] *= back
        moves += before @ later.T
        back = move @ later
        before *= back
    ahead[:, :len(first)][:, inner] = 0
    counts = np.stack([np.bincount(symbols, s, len(emit)) for s in ahead])
    return ahead[:, :len(first)].sum(1, dtype=float), moves * move, counts


def log_likelihood(symbols: np.ndarray, lengths: np.ndarray, start: np.ndarray, move: np.ndarray,
                   emit: np.ndarray) -> np.ndarray:
    """log10 probability of each of the sequences laid end to end."""
    order = np.argsort(-lengths, kind="stable")
    first, active = _layout(lengths)
    total, ahead = np.zeros(len(lengths)), None
    for step, n in enumerate(active):
        now = emit[symbols[first[:n] + step]] * (start if step == 0 else ahead[:n] @ move)
        scale = now.sum(1)
        total[:n] += np.log10(scale)
        ahead = now / scale[:, None]
    result = np.empty(len(lengths))
    result[order] = total
    return result


def baum_welch(coded: DataFrame, model: tuple[np.ndarray, ...], prior: np.ndarray) -> tuple[np.ndarray, ...]:
    """The model after one round over ``coded`` (symbols). The more different words a
    state shows for its tokens, the more weight ``prior``, the distribution of
    all words, has in it. Tasks compute in single precision and add up in double. Their sums are added
    by ``FAN_IN`` at a time, so no group grows with the number of tasks."""
    shared = coded.sparkSession.sparkContext.broadcast([x.astype(np.float32) for x in model])
    states = len(model[0])

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, move, emit = (np.asfortranarray(x) for x in shared.value)
        sums = [np.zeros(x.shape) for x in (start, move, emit.T)]
        for batch in slices(batches, "symbols", 2 << 20):
            parts = batch.column("symbols").to_pylist()
            starts, lengths, inner = pieces(np.array([len(p) // 4 for p in parts]))
            at = np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
            found = expected_counts(np.frombuffer(b"".join(parts), np.int32)[at], lengths, start, move, emit, inner)
            sums = [a + b for a, b in zip(sums, found)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(states), pa.int32()), pa.array([TaskContext.get().partitionId()] * states, pa.int32()),
             pa.array([np.concatenate([sums[0][k:k + 1], sums[1][k], sums[2][k]]).tobytes()
                       for k in range(states)], pa.binary())], ["state", "task", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py()) for c in table.column("counts"))
        return table.slice(0, 1).set_column(2, "counts", pa.array([total.tobytes()]))

    conf = coded.sparkSession.conf
    usual = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")  # else the shuffled counts of all rounds stay on disk
    try:
        schema = "state int, task int, counts binary"
        sums, tasks = coded.select("symbols").mapInArrow(expect, schema), coded.rdd.getNumPartitions()
        while tasks > 0:
            sums = (sums.withColumn("task", F.expr(f"task div {FAN_IN}").cast("int"))
                    .groupBy("state", "task").applyInArrow(add, schema))
            tasks = (tasks - 1) // FAN_IN
        rows = sums.collect()
    finally:
        conf.set(FREE_SHUFFLES, usual)
        shared.destroy()  # else the driver keeps the models of all rounds
    counts = np.stack([np.frombuffer(r["counts"]) for r in sorted(rows, key=lambda r: r["state"])])
    start, move, emit = counts[:, 0] + 1, counts[:, 1:1 + states] + 1, counts[:, 1 + states:]
    emit = emit + (1 + (emit > 0.5).sum(1, keepdims=True)) * prior
    return (start / start.sum(), move / move.sum(1, keepdims=True),
            np.ascontiguousarray((emit / emit.sum(1, keepdims=True)).T))


def text_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_tokens, n_known, train_tokens, base_score, score) for every
    row of ``docs``, having learned from the rows for which ``learn`` is true.

    Tokens are words, A-Z in lower case, and one end of text. ``score`` is the
    model's log10 probability of the whole text; a word not met in training
    counts as one unknown word of its class. ``base_score`` is that of single
    token counts, each raised by a half. ``n_known`` counts the text's tokens
    met in training, ``train_tokens`` all tokens trained on. A null text counts
    as empty. Every round of training reads all training texts."""
    texts = id_and_bytes(docs, id_col, text_col, F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = count_words(texts.where("learn"))
    ends = texts.where("learn").count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = words + ends, distinct + (ends > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "class", "n").toArrow()
    frequent, top_counts = top.column("word").to_numpy(), top.column("n").to_numpy().astype(float)

    class_words, class_kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        class_words[row[0]], class_kinds[row[0]] = row[1], row[2]
    own_class = top.column("class").to_numpy()
    class_words -= np.bincount(own_class, top_counts, CLASSES)
    class_kinds -= np.bincount(own_class, minlength=CLASSES)
    inside = class_words + 0.5 * (class_kinds + 1)

    symbol_counts = np.zeros(SYMBOLS)
    symbol_counts[:len(top)], symbol_counts[FREQUENT:END], symbol_counts[END] = top_counts, class_words, ends
    used = np.ones(SYMBOLS, bool)
    used[len(top):FREQUENT] = False
    prior = np.where(used, symbol_counts + 0.5, 0)
    prior /= prior.sum()

    coded = encode(texts, frequent)
    learned = coded.where("learn")
    random = np.random.default_rng(3)
    emit = (prior * random.uniform(0.5, 1.5, (STATES, SYMBOLS))).T
    model = (np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.02 / (STATES - 1)), emit / emit.sum(0))
    np.fill_diagonal(model[1], 0.98)
    if ends:
        for _ in range(ROUNDS):
            model = baum_welch(learned, model, prior)

    offset = np.log10(tokens + 0.5 * (kinds + 1))
    base = np.log10(symbol_counts + 0.5) - offset
    base[FREQUENT:END] = -offset
    within = np.zeros(SYMBOLS)
    within[FREQUENT:END] = -np.log10(inside)
    shared = docs.sparkSession.sparkContext.broadcast((model, base, within, symbol_counts > 0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, base, within, met = shared.value
        met = met.copy()
        met[FREQUENT:END] = False
        for batch in slices(batches, "symbols", 16 << 20):
            parts = batch.column("symbols").to_pylist()
            symbols = np.frombuffer(b"".join(parts), np.int32)
            lengths = np.array([len(p) // 4 for p in parts])
            starts = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(lengths),
                 pa.array(np.add.reduceat(met[symbols], starts, dtype=np.int64)),
                 pa.array(np.add.reduceat(base[symbols], starts)),
                 pa.array(log_likelihood(symbols, lengths, *model) + np.add.reduceat(within[symbols], starts))],
                ["id", "row", "n_tokens", "met", "base", "log"])

    scored = coded.select("id", "row", "symbols").mapInArrow(
        score, "id long, row long, n_tokens long, met long, base double, log double")
    rare = (coded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare_met"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log")))
    added = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("met") + F.coalesce("rare_met", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + added).alias("base_score"),
        (F.col("log") + added).alias("score"))
