"""Language identification with a string kernel.

Two texts are as alike as the byte n-grams of lengths 1 to 3 that both contain (the presence
variant of the blended spectrum kernel, normalised by their numbers of n-grams). The classifier is
one-versus-rest kernel ridge regression in the Nyström approximation: a text is compared only
with some landmark texts of every language, so scoring a batch is two matrix products.

It learns from about ``SAMPLE_PER_LANGUAGE`` labelled texts of each language; all texts are read
whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm.word_hashes import coefficients, text_bytes

SAMPLE_PER_LANGUAGE, LANDMARKS_PER_LANGUAGE = 800, 32
LENGTHS = (1, 2, 3)
BITS = 14
RIDGE = 1e-4
HELD_OUT_FOLD, FOLDS = 0, 5
UNKNOWN = "und"
_SEEDS = (coefficients(41, len(LENGTHS)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ROWS = 256


def gram_presence(text: np.ndarray, out: np.ndarray) -> None:
    """Marks in ``out`` the hash buckets of the n-grams of a text's bytes."""
    grams = np.zeros(len(text), np.uint32)
    lowered = _LOWER[text].astype(np.uint32)
    for seed, n in zip(_SEEDS, LENGTHS):
        grams = grams[:len(text) - n + 1] << np.uint32(8) | lowered[n - 1:] if len(text) >= n else grams[:0]
        out[(grams * seed + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)] = True


def has_letter(text: np.ndarray) -> bool:
    """Whether UTF-8 bytes hold a letter of any script."""
    if (((text | 32) - np.uint8(97)) < 26).any():
        return True
    return any(c.isalpha() for c in text[text > 127].tobytes().decode("utf-8", "ignore"))


def presences(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-gram presence of texts, some rows at a time, and which of them have a letter."""
    data, at = text_bytes(column)
    for first in range(0, len(column), _ROWS):
        rows = range(first, min(first + _ROWS, len(column)))
        marks = np.zeros((len(rows), 1 << BITS), bool)
        lettered = np.zeros(len(rows), bool)
        for k, row in enumerate(rows):
            text = data[at[row]:at[row + 1]]
            lettered[k] = len(text) and has_letter(text)
            if lettered[k]:
                gram_presence(text, marks[k])
        yield marks, lettered


class KernelClassifier:
    """Nyström kernel ridge regression on n-gram presences."""

    def __init__(self, marks: np.ndarray, languages: list[str], landmarks: int = LANDMARKS_PER_LANGUAGE):
        self.languages = sorted(set(languages))
        labels = np.array([self.languages.index(x) for x in languages])
        chosen = np.sort(np.concatenate([np.flatnonzero(labels == k)[:landmarks] for k in range(len(self.languages))]))
        self.landmarks = self._unit(marks[chosen])
        kernel = self.kernel(marks).astype(float)
        among = kernel[chosen]
        targets = np.where(labels[:, None] == np.arange(len(self.languages)), 1.0, -1.0)
        # every language weighs the same, however many texts it has
        weight = (1 / np.bincount(labels))[labels][:, None]
        system = kernel.T @ (kernel * weight) + RIDGE * among + 1e-9 * np.eye(len(chosen))
        self.weights = np.linalg.solve(system, kernel.T @ (targets * weight)).astype(np.float32)

    @staticmethod
    def _unit(marks: np.ndarray) -> np.ndarray:
        return marks / np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1)).astype(np.float32)

    def kernel(self, marks: np.ndarray) -> np.ndarray:
        """Kernel values between texts and the landmarks."""
        return self._unit(marks) @ self.landmarks.T

    def predict(self, marks: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its regression value, mapped from -1..1 to 0..1."""
        values = self.kernel(marks) @ self.weights
        return [self.languages[k] for k in values.argmax(axis=1)], np.clip((values.max(axis=1) + 1) / 2, 0, 1)


def learned_classifier(docs: DataFrame) -> KernelClassifier | None:
    """A classifier from a sample of the labelled texts ``(doc_id, text, lang)``, None without any."""
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    shares = {r["lang"]: min(1.0, SAMPLE_PER_LANGUAGE / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return None
    share = F.create_map(*[F.lit(x) for pair in sorted(shares.items()) for x in pair])[F.col("lang")]
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) < share * (1 << 30))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for marks, lettered in presences(batch.column(2)):
                part = batch.slice(at, len(marks)).filter(pa.array(lettered))
                at += len(marks)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(
                    [np.packbits(m).tobytes() for m in marks[lettered]], pa.binary())], ["doc_id", "lang", "marks"])

    sample = (chosen.select("doc_id", "lang", "text").mapInArrow(marked, "doc_id long, lang string, marks binary")
              .toPandas().sort_values(["doc_id", "lang", "marks"]))
    if sample.empty:
        return None
    bits = np.unpackbits(np.frombuffer(b"".join(sample["marks"]), np.uint8)).reshape(len(sample), -1)
    return KernelClassifier(bits.astype(bool), sample["lang"].tolist())


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, for measuring accuracy; rows without an id are."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS == HELD_OUT_FOLD


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Language of every document ``(doc_id, text, lang)``.

    Returns ``doc_id, held_out, lang_pred, score``. Learns from the rows that are not held out and
    have a ``lang``; predictions read nothing but the text. Texts that are null or without a
    letter, and all texts if nothing is labelled, are ``und`` with score 0. Each row is judged
    alone, whatever its id. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"),
                       held_out().alias("held_out"))
    model = learned_classifier(rows.filter("NOT held_out"))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for marks, lettered in presences(batch.column(2)):
                names, values = model.predict(marks) if model else ([UNKNOWN] * len(marks), np.zeros(len(marks)))
                languages += [name if ok else UNKNOWN for name, ok in zip(names, lettered)]
                scores.append(np.where(lettered, values, 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(languages, pa.string()),
                 pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    return rows.select("doc_id", "held_out", "text").mapInArrow(
        predicted, "doc_id long, held_out boolean, lang_pred string, score double")


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every row of the ``documents`` table."""
    return predicted_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
