"""How far the sources of each language lie apart in the terms they use.

The distance of two sources sums, over all terms of their language, the
difference of the terms' smoothed frequencies. Most terms are missing from most
sources, so it is put together from what can be counted once:

1. the distance if neither source had any term;
2. for each source, what its own terms add against a source without them;
3. for the terms that two sources share, a correction.

Only the last needs pairs of sources. The rows of all terms (their sources, in
order, with frequencies) form a frequent-pattern tree: rows that begin alike
share a path, and each node corrects the pairs it forms with its ancestors once,
times the number of terms below it. Rows are sorted, so a task walks the tree of
its range with one open path and never holds it whole.

All arithmetic is in integers, so results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.shipping import ship_package
from claimscope.llm.stores import stored
from claimscope.llm.words import slices

UNIT = 1_000_000_000
PRIOR = 5
HELD_COUNTS, HELD_PAIRS = 500_000, 1_000_000
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def count_terms(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and the documents
    that hold it. Each source also has a row without a term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, documents) in found.items():
                rows = len(times) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * rows, pa.string()), pa.array([source] * rows, pa.string()),
                     pa.array([None, *times], pa.binary()).cast(pa.string()),
                     pa.array([0, *times.values()], pa.int64()),
                     pa.array([0, *map(documents.__getitem__, times)], pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
            found.clear()

        for batch in slices(batches):
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                if (lang, source) not in found:
                    found[lang, source] = Counter(), Counter()
                times, documents = found[lang, source]
                terms = text.translate(LETTERS).split()
                times.update(terms)
                documents.update(set(terms))
            if sum(len(times) for times, _ in found.values()) > HELD_COUNTS:
                yield from flush()
        yield from flush()

    ship_package(docs.sparkSession)
    read = docs.select(*(F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"))),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"))
    counted = read.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def frequency(count: str, total: str, terms: str) -> Column:
    """Smoothed frequency of a term, in billionths and one more."""
    return F.expr(f"1 + (cast({count} as decimal(20, 0)) + {PRIOR}) * {UNIT} "
                  f"div (cast({total} as decimal(20, 0)) + {PRIOR} * {terms})")


def shared_term_corrections(rows: DataFrame) -> DataFrame:
    """(lang, source, other, value) summed over ``rows`` (lang, path, terms):
    what the terms that two sources share add to their distance. A path lists
    (source, p, p0) by source: the frequency of the term and of a missing one."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources: dict[tuple[str, str], int] = {}
        path: list[tuple] = []
        terms: list[int] = []
        numbers, chances, bases = (np.zeros(64, np.int64) for _ in range(3))
        pairs: list[np.ndarray] = []
        values: list[np.ndarray] = []
        held, lang = 0, None

        def close(depth: int) -> None:
            """Leave the nodes below ``depth``."""
            nonlocal held
            while len(path) > depth:
                path.pop()
                k, n = len(path), terms.pop()
                if k:
                    terms[-1] += n
                    p, p0 = chances[k], bases[k]
                    pairs.append(numbers[:k] << 32 | numbers[k])
                    values.append(n * (abs(chances[:k] - p) - abs(chances[:k] - p0)
                                       - abs(bases[:k] - p) + abs(bases[:k] - p0)))
                    held += k

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal held
            if pairs:
                names = list(sources)
                found, at = np.unique(np.concatenate(pairs), return_inverse=True)
                sums = np.zeros(len(found), np.int64)
                np.add.at(sums, at, np.concatenate(values))
                one, two = (found >> 32).tolist(), (found & 0xFFFFFFFF).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[i][0] for i in one]), pa.array([names[i][1] for i in one]),
                     pa.array([names[i][1] for i in two]), pa.array(sums)],
                    ["lang", "source", "other", "value"])
            pairs.clear()
            values.clear()
            held = 0

        for batch in batches:
            for row in batch.to_pylist():
                own = [(item["source"], item["p"], item["p0"]) for item in row["path"]]
                same = 0
                if row["lang"] == lang:
                    while same < min(len(path), len(own)) and path[same] == own[same]:
                        same += 1
                close(same)
                lang = row["lang"]
                if len(own) > len(numbers):
                    numbers, chances, bases = (np.resize(a, 2 * len(own)) for a in (numbers, chances, bases))
                for depth, item in enumerate(own[same:], same):
                    path.append(item)
                    terms.append(0)
                    numbers[depth] = sources.setdefault((lang, item[0]), len(sources))
                    chances[depth], bases[depth] = item[1:]
                terms[-1] += row["terms"]
                if held > HELD_PAIRS:
                    yield from flush()
        close(0)
        yield from flush()

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartitionByRange(parts, "lang", "path").sortWithinPartitions("lang", "path")
            .mapInArrow(walk, "lang string, source string, other string, value long")
            .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))


def divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
               min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of each language.

    A term is a run of letters, with A-Z in lower case and everything beyond
    ASCII taken as a letter. Terms in at least ``min_documents`` documents of a
    language count. Part ``pair`` ranks all other sources of the language by
    their distance; part ``term`` ranks the ``top_terms`` terms that the source
    uses most above the language as a whole. Equal values rank by name.

    Null texts, languages and sources count as empty ones, which are ranked like
    any other. Repeated rows count each time. A source without terms has its
    distances too; a source that is alone in its language has no pairs. An empty
    table gives no rows."""
    counts = count_terms(docs, text_col, lang_col, source_col)
    whole = Window.partitionBy("lang", "term")
    counts = stored(counts.withColumns({"in_docs": F.sum("docs").over(whole), "in_lang": F.sum("n").over(whole)})
                    .where(F.col("term").isNull() | (F.col("in_docs") >= min_documents)), "source-terms")
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = (counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
             .groupBy("lang").agg(F.count("term").alias("terms"), F.sum("n").alias("lang_total")))
    sources = stored(sources.join(langs, "lang").withColumn(
        "p0", F.when(F.col("terms") > 0, frequency("0", "total", "terms")).otherwise(0)), "term-sources")
    held = stored(counts.where("term is not null").join(sources, ["lang", "source"])
                  .withColumn("p", frequency("n", "total", "terms")), "term-frequencies")

    above = (held.withColumn("value", F.col("p") - frequency("in_lang", "lang_total", "terms"))
             .where("value > 0").select("lang", "source", F.lit("term").alias("part"),
                                        F.col("term").alias("item"), "value"))

    rows = (held.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "p0"))).alias("path"))
            .groupBy("lang", "path").agg(F.count("*").alias("terms")))
    shared = shared_term_corrections(rows)

    two = sources.select("lang", "source", "p0", "terms").join(
        sources.select("lang", F.col("source").alias("other"), F.col("p0").alias("q0")), "lang").where("source <> other")
    base = F.abs(F.col("p0") - F.col("q0"))
    asked = two.select("lang", "source", "other", F.col("q0").alias("at"), F.lit(0).alias("terms"),
                       base.alias("base"), F.when(F.expr("source < other"), base * F.col("terms")).otherwise(0).alias("without"))
    own = held.groupBy("lang", "source", "p").agg(F.count("*").alias("terms")).select(
        "lang", "source", F.lit(None).cast("string").alias("other"), F.col("p").alias("at"), "terms",
        F.lit(0).alias("base"), F.lit(0).alias("without"))
    everyone = Window.partitionBy("lang", "source")
    below = everyone.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    weight = F.col("at") * F.col("terms")
    alone = asked.unionByName(own).select("*", *(
        F.sum(what).over(window).alias(name) for name, what, window in (
            ("n", F.col("terms"), everyone), ("sum", weight, everyone),
            ("n_below", F.col("terms"), below), ("sum_below", weight, below))))
    alone = alone.where("other is not null").withColumn(
        "value", F.expr("without + at * n_below - sum_below + sum - sum_below - at * (n - n_below) - base * n"))

    parts = (alone.select("lang", "source", "other", "value").unionByName(shared)
             .select("lang", F.explode(F.array(F.struct("source", "other"), F.struct(
                 F.col("other").alias("source"), F.col("source").alias("other")))).alias("pair"), "value"))
    apart = parts.groupBy("lang", "pair").agg(F.sum("value").alias("value")).select(
        "lang", "pair.source", F.lit("pair").alias("part"), F.col("pair.other").alias("item"), "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return ranked.unionByName(apart.withColumn("rank", F.row_number().over(order)))
