"""How far the sources of a corpus differ in the words they use, language by language.

Frequencies are integers: a term that a source uses ``count`` times gets ``1 + floor(10^9 * (count + 1)
/ (all + terms))``, with ``all`` the source's occurrences of the language's kept terms. A frequency
``p`` differs from ``q`` by ``floor((p - q)^2 / q)``. The audit lists

* ``pair``: for each source every other one, by the sum of differences over all kept terms, and
* ``term``: for each source the terms it uses more than the language as a whole.

Most terms are rare, and very many have the same counts in the same sources. So the pair sums do not
go over terms and pairs of sources. A term's row holds its nonzero counts in the order of the
sources; sorted, the rows are the paths of a frequent-pattern tree, whose nodes stand for all terms
that begin alike. What two sources' counts add beyond either alone is worked out once for a node and
each of its ancestors, times the node's number of terms. Everything else follows from how often each
count occurs in a source.

Work and memory per row grow with the number of sources of a language, and the result with its square.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshwork.operators import skew
from meshwork.operators.iterate import Stager

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
#: Different terms that a task gathers before it passes their counts on.
HELD_TERMS = 1_000_000
#: Bytes of one text that are split into terms at a time.
PIECE_BYTES = 1 << 20
#: Node-ancestor pairs worked out at a time.
STEP_PAIRS = 1 << 18

# In UTF-8, all characters beyond U+007F are made of bytes from 0x80 on.
_TERM, _GAP = re.compile(rb"[a-z\x80-\xff]+"), re.compile(rb"[^a-z\x80-\xff]")


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text cut between terms into pieces of about ``PIECE_BYTES``."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, and a row without a term for each of those."""
    occurrences: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in occurrences.items():
            terms[b""] = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64()),
                 pa.array([documents[lang, source][t] for t in terms], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        occurrences.clear()
        documents.clear()

    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            seen: set[bytes] = set()
            found = occurrences[lang, source]
            for piece in _pieces(text.as_py().lower()):
                terms = _TERM.findall(piece)
                found.update(terms)
                seen.update(terms)
            documents[lang, source].update(seen)
        if sum(map(len, occurrences.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def frequency(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10^9 * (count + 1) / (total + terms))`` in exact arithmetic."""
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(SCALE)
    return F.call_function("div", scaled, F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    """``floor((p - q)^2 / q)`` of two frequencies."""
    return F.call_function("div", (p - q) * (p - q), q)


def _shared_lengths(lang: np.ndarray, start: np.ndarray, size: np.ndarray, *items: np.ndarray) -> np.ndarray:
    """How many leading items each row has in common with the row before it."""
    shared = np.zeros(len(size), np.int64)
    rows = np.flatnonzero(lang[1:] == lang[:-1]) + 1
    depth = 0
    while len(rows):
        rows = rows[np.minimum(size[rows], size[rows - 1]) > depth]
        here, before = start[rows] + depth, start[rows - 1] + depth
        rows = rows[np.logical_and.reduce([item[here] == item[before] for item in items])]
        shared[rows] += 1
        depth += 1
    return shared


def _beyond_either(p: np.ndarray, p_none: np.ndarray, q: np.ndarray, q_none: np.ndarray) -> np.ndarray:
    """What a term that two sources use adds to their difference beyond what each use adds by itself."""
    def f(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a - b) ** 2 // b
    return f(p, q) - f(p, q_none) - f(p_none, q) + f(p_none, q_none)


def _tree_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair corrections ``lang, source, other, value`` of sorted paths ``lang, path, terms``.

    The rows of a batch are walked as a frequent-pattern tree, one depth after the other. A node's
    number of terms is that of the rows from its first one to the next that branches off above it.
    """
    for batch in batches:
        lang = batch.column(0).dictionary_encode()
        code = lang.indices.to_numpy()
        lists = batch.column(1)
        start = lists.offsets.to_numpy().astype(np.int64)
        start, size = start[:-1] - start[0], np.diff(start)
        place, p, none = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in lists.flatten().flatten())
        shared = _shared_lengths(code, start, size, place, p)
        terms = np.concatenate([[0], np.cumsum(batch.column(2).to_numpy())])
        for depth in range(1, int(size.max(initial=0))):
            first = np.flatnonzero(shared <= depth)
            stands_for = terms[np.append(first[1:], len(size))] - terms[first]
            deep = size[first] > depth
            first, stands_for = first[deep], stands_for[deep]
            step = max(1, STEP_PAIRS // depth)
            for a in range(0, len(first), step):
                rows, weight = first[a:a + step], np.repeat(stands_for[a:a + step], depth)
                above = (start[rows][:, None] + np.arange(depth)).ravel()
                node = np.repeat(start[rows] + depth, depth)
                keys, at = np.unique(np.stack([np.repeat(code[rows], depth), place[above], place[node]]), axis=1, return_inverse=True)
                for one, other, (x, y) in ((above, node, (1, 2)), (node, above, (2, 1))):
                    value = np.zeros(keys.shape[1], np.int64)
                    np.add.at(value, at.ravel(), weight * _beyond_either(p[one], none[one], p[other], none[other]))
                    yield pa.RecordBatch.from_arrays(
                        [lang.dictionary.take(pa.array(keys[0])), pa.array(keys[x], pa.int32()), pa.array(keys[y], pa.int32()),
                         pa.array(value)], ["lang", "place", "other", "value"])


def _pair_sums(facts: DataFrame, groups: DataFrame, stager: Stager) -> DataFrame:
    """``lang, place, other, value``: the summed differences of every two sources of a language."""
    paths = stager.stage(
        facts.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("place", "p", "none"))).alias("path"))
        .groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms")), "paths", pinned=True)
    both = (paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
            .mapInArrow(_tree_pairs, "lang string, place int, other int, value long"))

    # one source uses the term, the other counts as if it didn't
    uses = facts.groupBy("lang", "place", "p", "none").agg(F.count(F.lit(1)).alias("times"))
    others = groups.select("lang", F.col("place").alias("other"), F.col("none").alias("other_none"), "terms")
    hot = skew.hot_keys_two_sided(uses.groupBy("lang").agg(F.count(F.lit(1)).alias("n")),
                                  others.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "lang")
    met = skew.grid_join(uses, others, "lang", hot, left_spread=["place", "p"], right_spread=["other"]).filter("place != other")
    one = met.select("lang", F.explode(F.array(
        F.struct("place", "other", (F.col("times") * (difference(F.col("p"), F.col("other_none"))
                                                      - difference(F.col("none"), F.col("other_none")))).alias("value")),
        F.struct(F.col("other").alias("place"), F.col("place").alias("other"),
                 (F.col("times") * (difference(F.col("other_none"), F.col("p"))
                                    - difference(F.col("other_none"), F.col("none")))).alias("value")))).alias("s"))
    neither = (groups.select("lang", "place", "none").join(others, "lang").filter("place != other")
               .select("lang", "place", "other", (F.col("terms") * difference(F.col("none"), F.col("other_none"))).alias("value")))
    return (neither.unionByName(one.select("lang", "s.*")).unionByName(both).groupBy("lang", "place", "other")
            .agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("long").alias("value")))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of ``docs (text, lang, source)``: ``lang, source, part, item, value, rank``.

    Terms are runs of letters A-Z, as a-z, and characters beyond ASCII. A language keeps those in
    ``least_documents`` of its documents. Part ``pair`` lists every other source of the language by
    the summed difference of all kept terms, seen from the other source's frequencies; part ``term``
    the ``top_terms`` terms that the source uses more than the language. Ranks start at 1 for the
    largest value and go by the item's bytes among equal ones.

    A null text, language or source counts as an empty one. A source without kept terms still has
    its pairs, whose value is 0 if the language keeps no term. Repeated rows count each time. Other
    columns are ignored.
    """
    stager = Stager(docs.sparkSession, "source-divergence")
    read = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stager.stage(read.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
                          .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
                          "counts", pinned=True)
    kept = stager.stage(counts.filter("term != ''").groupBy("lang", "term")
                        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"), F.collect_list(F.struct("source", "n")).alias("uses"))
                        .filter(F.col("docs") >= least_documents).drop("docs"), "kept-terms", pinned=True)
    uses = kept.select("lang", "term", "in_lang", F.inline("uses"))
    of_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    of_source = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = (counts.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
              .select("lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("total", "terms", "lang_total")])
              .withColumn("none", frequency(zero, F.col("total"), F.col("terms")))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source"))))
    groups = stager.stage(groups, "groups", pinned=True)

    keyed = groups.select(F.struct("lang", "source").alias("group"), "place", "none", "total", "terms", "lang_total")
    facts = stager.stage(
        skew.lookup_join(uses.withColumn("group", F.struct("lang", "source")), keyed, "group", "inner")
        .select("lang", "source", "term", "place", "none", frequency(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
                frequency(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q")), "frequencies", pinned=True)

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    more_used = facts.filter("p > q").select("lang", "source", F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))
    names = groups.select("lang", "source", "place")
    pairs = (_pair_sums(facts, groups, stager).join(names, ["lang", "place"])
             .join(names.select("lang", F.col("source").alias("item"), F.col("place").alias("other")), ["lang", "other"]))
    return ranked(pairs, "pair").unionByName(ranked(more_used, "term").filter(F.col("rank") <= top_terms))


def corpus_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between all sources of the ``documents`` table."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
