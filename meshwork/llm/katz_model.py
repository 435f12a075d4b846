"""Katz backoff language model over word pairs, learnt and applied in one sweep over a corpus.

A word's probability after another is its discounted count there, or the context's backoff weight
times the word's own probability if the two never met. Counts up to 5 get Good-Turing discounts,
and each context keeps one count for what it hasn't seen, so every weight is positive. The
weights make each context's probabilities sum to one over the known words, the end of the text
and one class for all unknown words.

Neither the model nor the texts fit on one machine, so they meet in partitions. Texts are cut
into chunks; each chunk sends its word pairs to the partitions of their second words, packed as
arrays. There every count of a word is at hand, and its part of each document's score can be
summed. What depends on the first word is settled with the table of contexts: it takes only the
pairs that never met in training. A word too frequent for one partition, of which there are no
more than partitions, is counted beforehand and spread by its first words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm.word_hashes import splitmix, text_bytes, word_hashes
from meshwork.operators.iterate import Stager

HELD_OUT_FOLD, FOLDS = 2, 7
#: Largest count that is discounted.
DISCOUNTED = 5
START, END = np.uint64(1), np.uint64(2)
CHUNK_TOKENS, CHUNK_DOCS = 1_000_000, 1 << 14
PARTITION_TOKENS = 1_250_000
#: Bytes of text whose tokens are held at once, unless one text is longer.
SLICE_BYTES = 6_000_000
_TRAINING = np.uint16(1 << 15)
#: Columns for the numbers of pairs that occur once, twice and so on, up to the first full count.
_LEVELS = [f"n{r}" for r in range(1, DISCOUNTED + 2)]


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether the model doesn't learn from a document; rows without an id count as id ''."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS == HELD_OUT_FOLD


def discounts(sizes: dict[int, int]) -> np.ndarray:
    """Good-Turing discounts for counts from 0 to the first that keeps its full value.

    ``sizes[r]`` is how many types occur ``r`` times. Where these numbers are too irregular to
    give a discount between 0 and 1, as in small corpora, it is ``1 - b / r`` with Ney's estimate
    of ``b``.
    """
    n = [sizes.get(r, 0) for r in range(DISCOUNTED + 2)]
    flat = (n[1] + 0.5) / (n[1] + 2 * n[2] + 1)
    out = np.ones(DISCOUNTED + 2)
    last = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        turing = ((r + 1) * n[r + 1] / (r * n[r]) - last) / (1 - last) if n[r] and last != 1 else 0.0
        out[r] = turing if 0 < turing < 1 else 1 - flat / r
    return out


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all rows with the token before each and its row; every row closes with an end."""
    words, at = word_hashes(column)
    words = np.where(words <= END, words + np.uint64(8), words)
    current = np.insert(words, at[1:], END)
    first = at[:-1] + np.arange(len(at) - 1)
    before = np.concatenate([[START], current[:-1]])
    before[first] = START
    return current, before, np.repeat(np.arange(len(at) - 1), np.diff(at) + 1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of bounded text size; the text is the last column."""
    for batch in batches:
        ends = text_bytes(batch.column(batch.num_columns - 1))[1]
        a = 0
        while a < len(batch):
            b = max(a + 1, int(np.searchsorted(ends, ends[a] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(a, b - a)
            a = b


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        words, counts = _totals(tokens_of(batch.column(0))[0])
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _totals(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with how often each occurs or the sum of its weights."""
    if not len(keys):
        return keys, np.zeros(0, np.int64 if weights is None else weights.dtype)
    if weights is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.diff(first, append=len(keys)) if weights is None else np.add.reduceat(weights, first)


_PACKED = {"doc_keys": np.int64, "words": np.uint64, "word_pairs": np.uint32, "contexts": np.uint64, "pair_docs": np.uint16,
           "docs": np.uint16, "times": np.uint32}


def _squeezed(values: np.ndarray, kind: type) -> bytes:
    """An array as compressed bytes, behind its length."""
    data = values.astype(kind).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _read(data: pa.BinaryScalar, kind: type) -> np.ndarray:
    """What ``_squeezed`` packed."""
    data = data.as_py()
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd"), kind)


def _pack(partitions: int, frequent: np.ndarray):
    """Cuts texts into chunks and packs their word pairs by partition.

    A row holds, for one chunk and partition, the distinct words with their numbers of contexts,
    the contexts, how many documents have each pair, those documents' places among the row's own, and
    how often they have it.
    """
    schema = pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in _PACKED]])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            doc_keys = batch.column(0).to_numpy(zero_copy_only=False)
            marks = np.where(np.asarray(batch.column(1)).astype(bool), _TRAINING, np.uint16(0))
            current, before, row = tokens_of(batch.column(2))
            a = 0
            while a < len(current):
                b = min(a + CHUNK_TOKENS, int(np.searchsorted(row, row[a] + CHUNK_DOCS)))
                own, previous, doc = current[a:b], before[a:b], (row[a:b] - row[a]).astype(np.uint64)
                vocabulary = _totals(np.concatenate([own, previous[:1], [START]]))[0]
                word = np.searchsorted(vocabulary, own).astype(np.uint64)
                context = np.concatenate([np.searchsorted(vocabulary, previous[:1]).astype(np.uint64), word[:-1]])
                context[previous == START] = np.searchsorted(vocabulary, START)
                home = splitmix(vocabulary) % np.uint64(partitions)
                part = home[word]
                spread = np.isin(vocabulary, frequent)[word]
                part[spread] = home[context[spread]]
                order = np.argsort(part.astype(np.min_scalar_type(partitions)), kind="stable")
                # 21 bits for a word, 21 for its context and 14 for the document
                tokens = (word << np.uint64(35) | context << np.uint64(14) | doc)[order]
                ends = np.cumsum(np.bincount(part.astype(np.int64), minlength=partitions))
                rows = []
                for p, (low, high) in enumerate(zip([0, *ends[:-1]], ends)):
                    if low == high:
                        continue
                    triples, times = _totals(tokens[low:high])
                    pairs, pair_docs = _totals(triples >> np.uint64(14))
                    docs = (triples & np.uint64(CHUNK_DOCS - 1)).astype(np.int64)
                    used, place = np.unique(docs, return_inverse=True)
                    words, word_pairs = _totals(pairs >> np.uint64(21))
                    rows.append((p, doc_keys[row[a] + used], vocabulary[words], word_pairs, vocabulary[pairs & np.uint64((1 << 21) - 1)],
                                 pair_docs, place.astype(np.uint16) | marks[row[a] + docs], times))
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), *[
                    pa.array([_squeezed(r[k], t) for r in rows], pa.binary()) for k, t in enumerate(_PACKED.values(), 1)]],
                    schema=schema)
                a = b

    return packed


_FOUND = pa.schema([("kind", pa.string()), ("key", pa.int64()), ("doc", pa.int64()), ("times", pa.int64()), ("tokens", pa.int64()),
                    ("amount", pa.float64()), ("base", pa.float64()), *[(n, pa.int64()) for n in _LEVELS]])


def _found(kind: str, n: int, **columns: np.ndarray) -> pa.Table:
    return pa.table([pa.array([kind] * n, pa.string()) if f.name == "kind" else
                     pa.array(columns[f.name].astype(f.type.to_pandas_dtype())) if f.name in columns else pa.nulls(n, f.type)
                     for f in _FOUND], schema=_FOUND)


def _weigh(total: int, types: int, word_discounts: np.ndarray, unseen_mass: float, frequent: dict[int, int]):
    """Sums one partition's part of all scores and of the table of contexts.

    Gives rows of three kinds: ``doc`` (a document's tokens, those known, sums of logarithms, and
    how many of its pairs have each small count), ``context`` (a word's successors in the same
    way, and the sum of their probabilities as words) and ``unseen`` (pairs that need a backoff
    weight).
    """

    def weighed(table: pa.Table) -> pa.Table:
        doc_keys, words, word_pairs, contexts, pair_docs, docs, times = (
            [_read(x, t) for x in table.column(c)] for c, t in _PACKED.items())
        del table
        shift = np.cumsum([0, *map(len, doc_keys)])
        place = np.concatenate([(d & ~_TRAINING).astype(np.int32) + np.int32(s) for d, s in zip(docs, shift)])
        doc_keys, contexts, docs, times = map(np.concatenate, (doc_keys, contexts, docs, times))
        words = np.repeat(np.concatenate(words), np.concatenate(word_pairs))
        pair = np.repeat(np.arange(len(words), dtype=np.int32), np.concatenate(pair_docs))
        met = np.bincount(pair, weights=np.where(docs & _TRAINING, times, 0)).astype(np.int64)
        del docs, word_pairs, pair_docs

        keys = splitmix(words) ^ contexts
        known_pairs, pair_counts = _totals(keys, met)
        at_pair = np.searchsorted(known_pairs, keys)
        pair_count = pair_counts[at_pair]
        known_words, word_counts = _totals(words, met)
        for word, n in frequent.items():
            word_counts[known_words == np.uint64(word)] = n
        word_count = word_counts[np.searchsorted(known_words, words)]
        del keys, met

        chance = np.where(word_count > 0, word_discounts[np.where(word_count > DISCOUNTED, 0, word_count)] * word_count / (total + 1),
                          unseen_mass)
        # a word is also the context of the token after it
        as_context = np.where((word_count > 0) & (words != END), -np.log10(word_count + 1), 0.0)
        amount = np.where(pair_count > 0, np.log10(np.maximum(pair_count, 1)), np.log10(chance)) + as_context
        base = np.log10((word_count + 1) / (total + types + 1))
        used = np.flatnonzero(np.bincount(place, minlength=len(doc_keys)))

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(place, weights=values[pair] * times, minlength=len(doc_keys))[used]

        out = [_found("doc", len(used), doc=doc_keys[used], tokens=summed(np.ones(len(words))), times=summed(word_count > 0),
                      amount=summed(amount), base=summed(base), **{n: summed(pair_count == r) for r, n in enumerate(_LEVELS, 1)})]
        unseen = np.flatnonzero(pair_count[pair] == 0)
        out.append(_found("unseen", len(unseen), key=contexts[pair[unseen]].view(np.int64), doc=doc_keys[place[unseen]],
                          times=times[unseen]))

        single = np.zeros(len(known_pairs), np.int64)
        single[at_pair] = np.arange(len(words))
        single = single[pair_counts > 0]
        single = single[np.argsort(contexts[single])]
        if len(single):
            context, counts = contexts[single], pair_count[single]
            first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
            out.append(_found("context", len(first), key=context[first].view(np.int64), times=np.add.reduceat(counts, first),
                              amount=np.add.reduceat(chance[single], first),
                              **{n: np.add.reduceat((counts == r).astype(np.int64), first) for r, n in enumerate(_LEVELS, 1)}))
        return pa.concat_tables(out)

    return weighed


def _sizes(counts: DataFrame) -> dict[int, int]:
    """How many words have each of the small counts."""
    return {r["n"]: r["count"] for r in counts.filter(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()}


def text_scores(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document ``(doc_id, text)`` under a model of those not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are
    words and one end per text; ``n_known`` of them occur in training. ``base_score`` is that of
    single words with one added to every count. A null text counts as empty and has an end only.
    Rows that repeat an id, or have none, are scored one by one. Other columns are ignored.
    """
    stager = Stager(docs.sparkSession, "katz", compression="zstd")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # rows with the same key are equal, and so are their scores
    rows = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), text.alias("text"),
                       F.xxhash64("doc_id", text).alias("doc"))
    words = stager.stage(rows.filter("NOT held_out").select("text").mapInArrow(_count_words, "word long, n long")
                         .groupBy("word").agg(F.sum("n").alias("n")), "words", pinned=True)
    facts = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("types")).first()
    total, types = facts["total"], facts["types"]
    word_discounts = discounts(_sizes(words))
    lost_words = F.sum(F.when(F.col("n") <= DISCOUNTED, F.col("n") * (1 - F.array(*map(F.lit, word_discounts.tolist()))[F.col("n").cast("int")])))
    unseen_mass = ((words.agg(lost_words).first()[0] or 0.0) + 1) / (total + 1)
    partitions = total // PARTITION_TOKENS + 1
    # fewer words than partitions can be this frequent
    frequent = {r["word"] % (1 << 64): r["n"] for r in words.filter(F.col("n") > total / partitions).collect()}

    packed = rows.select("doc", ~F.col("held_out"), "text").mapInArrow(
        _pack(partitions, np.array(sorted(frequent), np.uint64)), "part int, " + ", ".join(f"{c} binary" for c in _PACKED))
    found = stager.stage(packed.groupBy("part").applyInArrow(
        _weigh(total, types, word_discounts, unseen_mass, frequent),
        "kind string, key long, doc long, times long, tokens long, amount double, base double, "
        + ", ".join(f"{n} long" for n in _LEVELS)), "found", pinned=True)

    contexts, unseen = found.filter("kind = 'context'"), found.filter("kind = 'unseen'").select("key", "doc", F.col("times").alias("_times"))
    # each pair is in one partition, so its counts can be summed before the contexts are put together
    sizes = contexts.agg(F.coalesce(F.sum(F.when(F.col("key") == int(START), F.col("times"))), F.lit(0)).alias("starts"),
                         *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in _LEVELS]).first()
    pair_discounts = discounts({r: sizes[n] for r, n in enumerate(_LEVELS, 1)}).tolist()
    lost = sum((F.col(n) * (r * (1 - pair_discounts[r])) for r, n in enumerate(_LEVELS, 1)), F.lit(0.0))
    # the context's own token has already divided by the context's count
    weights = (contexts.select("key", "amount", lost.alias("lost")).groupBy("key")
               .agg(F.log10((F.sum("lost") + 1) / (1 - F.sum("amount"))).alias("weight")))
    # contexts too frequent for one task, no more than partitions, are sent to the pairs instead
    hot = F.col("key").isin([int(START), *(int(np.uint64(word).view(np.int64)) for word in frequent)])
    backoff = (unseen.filter(~hot).join(weights.filter(~hot), "key")
               .unionByName(unseen.filter(hot).join(F.broadcast(weights.filter(hot)), "key"))
               .select("doc", (F.col("_times") * F.col("weight")).alias("amount")))
    small_counts = sum((F.col(n) * math.log10(pair_discounts[r]) for r, n in enumerate(_LEVELS, 1)), F.lit(0.0))
    sums = (found.filter("kind = 'doc'").select("doc", "tokens", "times", "base", (F.col("amount") + small_counts).alias("amount"))
            .unionByName(backoff, allowMissingColumns=True).groupBy("doc")
            .agg(*[F.sum(c).alias(c) for c in ("tokens", "times", "base", "amount")]))
    copies = rows.groupBy("doc_id", "held_out", "doc").agg(F.count(F.lit(1)).alias("copies"))
    start = math.log10(sizes["starts"] + 1)
    return (copies.join(sums, "doc").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", "held_out", (F.col("tokens") / F.col("copies")).cast("long").alias("n_tokens"),
                    (F.col("times") / F.col("copies")).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") / F.col("copies")).alias("base_score"), (F.col("amount") / F.col("copies") - start).alias("score")))


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every row of the ``documents`` table."""
    return text_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"))
