"""Text quality from overlapping heuristics, without hand-made labels.

Each heuristic labeller calls a document good, bad or neither. How far to trust each is not
given: expectation-maximisation (Dawid and Skene 1979) finds the accuracies under which their
agreements over the whole corpus are most likely, and with them the probability that each
combination of votes means good text. Those probabilities are the labels that a linear scorer on
hashed features learns, which then judges documents by their text alone, including those on
which the labellers are silent or at odds.

The corpus enters the estimation as a table of vote combinations with their counts, which has at
most ``3 ** labellers`` rows whatever the corpus holds. The scorer learns from a sample of
``SAMPLE`` documents; everything else covers all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm.word_hashes import coefficients, distinct, is_space, shingle_hashes, text_bytes, word_hashes
from meshwork.operators.iterate import Stager

SAMPLE = 8000
PAIR_FEATURES, LEVELS = 1024, 10
#: Added to a text's length, so that the few pairs of a short text don't decide alone.
PRIOR_LENGTH = 256
FEATURES = PAIR_FEATURES + 3 * LEVELS + 1
#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
FUNCTION_WORDS = (
    "the of and to in a is that it for was on are with as der die und das den von zu mit sich des ein ist im nicht "
    "le la les de et des un une est que dans pour du en el los y las por se con una su il di che per non "
    "o e do da em um os het een van op te zijn").split()
#: Labellers: what they measure, from which value on they say good and bad. Shares of all
#: characters (symbols, capitals) or words (the others).
LABELLERS = (
    ("symbols", 0.01, 0.05),
    ("capitals", 0.2, 0.4),
    ("word repeated at once", 0.05, 0.2),
    ("repeated shingles", 0.15, 0.4),
    ("words without function words", 0.93, 0.985),
    ("words without a pause", 0.97, 0.998),
    ("exclamations", 0.05, 0.25),
)

#: Function words by the top 20 bits of their hashes; one word in 15,000 is taken for one.
_FUNCTIONAL = np.zeros(1 << 20, bool)
_FUNCTIONAL[word_hashes(pa.array([" ".join(FUNCTION_WORDS)]))[0] >> np.uint64(44)] = True
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8))
_PAUSES = np.isin(np.arange(256), np.frombuffer(b".,;:?", np.uint8))
_PAIR_SEED = np.uint32(coefficients(31, 1)[0] >> np.uint64(32)) | np.uint32(1)


def measured(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per text: its words, the labellers' measures and the scorer's features."""
    data, at = text_bytes(column)
    words, word_at = word_hashes(column)
    for k, shingles in enumerate(shingle_hashes(words, word_at)):
        text, own = data[at[k]:at[k + 1]], words[word_at[k]:word_at[k + 1]]
        n = len(own)
        if not n:
            yield 0, np.zeros(len(LABELLERS)), np.zeros(FEATURES, np.float32)
            continue
        chars = np.bincount(text, minlength=256)
        letters = max(1, int(chars[65:91].sum() + chars[97:123].sum()))
        ends = np.append(is_space(text[1:]), True)
        at_once = np.count_nonzero(own[1:] == own[:-1]) / n
        repeated = 1 - len(distinct(shingles)) / len(shingles)
        functional = np.count_nonzero(_FUNCTIONAL[own >> np.uint64(44)]) / n
        measures = np.array([
            chars[_SYMBOLS].sum() / len(text), chars[65:91].sum() / letters, at_once, repeated, 1 - functional,
            1 - np.count_nonzero(_PAUSES[text] & ends) / n, np.count_nonzero((text == ord("!")) & ends) / n])
        features = np.zeros(FEATURES, np.float32)
        pairs = (text[:-1].astype(np.uint32) << np.uint32(8) | text[1:]) * _PAIR_SEED >> np.uint32(22)
        if len(pairs):
            features[:PAIR_FEATURES] = np.sqrt(np.bincount(pairs, minlength=PAIR_FEATURES) / (len(pairs) + PRIOR_LENGTH))
        for i, share in enumerate((at_once, repeated, functional)):
            features[PAIR_FEATURES + i * LEVELS + min(LEVELS - 1, int(share * LEVELS))] = 1
        features[-1] = 1
        yield n, measures, features


def votes(measures: np.ndarray) -> int:
    """All labellers' votes as one number in base 3: 0 bad, 1 neither, 2 good."""
    out = 0
    for value, (_, good, bad) in zip(measures, LABELLERS):
        out = out * 3 + (2 if value <= good else 0 if value >= bad else 1)
    return out


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability of good text for each combination of votes, by expectation-maximisation.

    ``patterns`` is one row of votes (0, 1, 2) per combination. Starts from the majority of the
    votes, which also settles which of the two classes is the good one.
    """
    good = (patterns.sum(axis=1) + 0.5) / (2 * patterns.shape[1] + 1)
    cast = (patterns[:, :, None] == np.arange(3)).astype(float)
    for _ in range(steps):
        likelihood = []
        for weight in (counts * (1 - good), counts * good):
            votes_given = (np.einsum("p,plv->lv", weight, cast) + 1) / (weight.sum() + 3)
            likelihood.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("plv,lv->p", cast, np.log(votes_given)))
        updated = 1 / (1 + np.exp(np.clip(likelihood[0] - likelihood[1], -500, 500)))
        if np.abs(updated - good).max(initial=0) < 1e-9:
            break
        good = updated
    return good


def fit_scorer(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by accelerated gradient descent."""
    weights = ahead = np.zeros(features.shape[1], np.float32)
    rate = 4 / (np.square(features).sum(axis=1).mean() + penalty)
    for k in range(steps):
        error = 1 / (1 + np.exp(-features @ ahead)) - labels
        new = ahead - rate * (features.T @ error / len(labels) + penalty * ahead)
        ahead, weights = new + k / (k + 3) * (new - weights), new
    return weights


def quality_scores(docs: DataFrame, keep_from: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """Quality of every document ``(doc_id, text)``: ``doc_id, quality, weak_label, kept``.

    ``quality`` is the scorer's probability of good text, ``weak_label`` that of the labellers,
    and ``kept`` whether the quality is at least ``keep_from``. A null, empty or wordless text has
    no quality: 0 and not kept. Each row is judged alone, whatever its id. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [votes(m) if n else None for n, m, _ in measured(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.int32())], ["doc_id", "votes"])

    ballots = Stager(spark, "quality").stage(texts.mapInArrow(voted, "doc_id long, votes int"), "votes", pinned=True)
    counted = ballots.filter("votes IS NOT NULL").groupBy("votes").count().orderBy("votes").collect()
    codes = np.array([r["votes"] for r in counted], np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(LABELLERS))[::-1] % 3
    good = dict(zip(codes.tolist(), estimate_accuracies(patterns, np.array([r["count"] for r in counted], float))))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(good[votes(m)], f.tobytes()) for n, m, f in measured(batch.column(0)) if n]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.float64()), pa.array([r[1] for r in rows], pa.binary())],
                                             ["label", "features"])

    chosen = (ballots.filter("votes IS NOT NULL AND doc_id IS NOT NULL").select("doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct())
    learned = texts.join(chosen, "doc_id", "left_semi").select("text").mapInArrow(featured, "label double, features binary").toPandas()
    weights = np.zeros(FEATURES, np.float32)
    if len(learned):
        weights = fit_scorer(np.frombuffer(b"".join(learned["features"]), np.float32).reshape(len(learned), -1),
                             learned["label"].to_numpy(np.float32))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality, labels = [], []
            for n, measures, features in measured(batch.column(1)):
                quality.append(float(1 / (1 + np.exp(-float(features @ weights)))) if n else 0.0)
                labels.append(good[votes(measures)] if n else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(quality, pa.float64()), pa.array(labels, pa.float64()),
                 pa.array([q >= keep_from for q in quality], pa.bool_())], ["doc_id", "quality", "weak_label", "kept"])

    return texts.mapInArrow(scored, "doc_id long, quality double, weak_label double, kept boolean")


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of the ``documents`` table."""
    return quality_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"))
