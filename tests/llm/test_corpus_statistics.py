"""N-gram join, source audit and whitening on small rows made up for these tests, against brute-force versions."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from meshwork.llm import ngram_join, source_divergence, whitening

ODD_TEXTS = [None, "", " \n\t ", "one", "ONE", "two words", "é ß", "\x00", "a b\x00 c", "a b c", "word " * 30_000]
#: Columns named like some that the operators use themselves.
EXTRA = "component long, n long, place int, term string"


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()


def joined(texts):
    """Expected rows by comparing every two sets."""
    sets = {i: shingles(t) for i, t in texts}
    group, links = {i: i for i in sets}, Counter()

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                links.update((a, b))
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return sorted((i, len(s), root(i), links[i]) for i, s in sets.items())


def edited_copies(rng, n, words_each, edits):
    """Copies of one random text with up to ``edits`` words replaced in each."""
    base = [f"w{rng.randrange(500)}" for _ in range(words_each)]
    out = []
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(words_each)] = f"n{rng.randrange(50)}"
        out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("per_task, uncut", [(2000, 100), (7, 3)])
def test_ngram_join_equals_brute_force(spark, monkeypatch, per_task, uncut):
    monkeypatch.setattr(ngram_join, "SETS_PER_TASK", per_task)
    monkeypatch.setattr(ngram_join, "BLOCK_ENTRIES", uncut)
    rng = random.Random(per_task)
    texts = list(ODD_TEXTS)
    for n, size, edits in ((40, 150, 6), (25, 60, 3), (30, 12, 1), (20, 400, 25)):
        texts += edited_copies(rng, n, size, edits)
    texts += texts[20:30]
    # a chain: each text drops the first word and adds one, so that its ends differ
    run = [f"c{i}" for i in range(160)]
    texts += [" ".join(run[i:i + 90]) for i in range(0, 60, 3)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1, 2, 3, "x") for i, t in rows], f"doc_id long, text string, {EXTRA}").repartition(3)
    got = ngram_join.ngram_links(docs)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert sorted(map(tuple, got.collect())) == joined(rows)


def test_ngram_join_of_rows_without_or_with_equal_ids(spark):
    text = "one two three four five"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, ngram_join.ngram_links(docs).collect()), key=key) == [
        (1, 3, 1, 1), (2, 3, 1, 1), (None, 0, None, 0), (None, 3, None, 0)]
    both = spark.createDataFrame([(1, text), (1, "another text by far")], "doc_id long, text string")
    assert ngram_join.ngram_links(both).count() == 1
    assert ngram_join.ngram_links(docs.limit(0)).count() == 0


def audited(docs, least, top):
    """Expected rows by going over all terms and pairs of sources."""
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, files, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in term.findall(text or "")]
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        counts[lang, source].update(found)
        files[lang].update(set(found))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in files[lang].items() if n >= least]

        def scaled(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        whole = scaled(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: scaled(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("step", [1 << 18, 5])
def test_source_divergence_equals_brute_force(spark, monkeypatch, step):
    monkeypatch.setattr(source_divergence, "STEP_PAIRS", step)
    monkeypatch.setattr(source_divergence, "PIECE_BYTES", 40)
    rng = random.Random(step)
    lexicon = ["Ähre", "ähre", "the", "THE", "of", "ﬁn", "straße", "don't", "x2y", "𝔘n"] + [f"t{chr(97 + k)}{chr(97 + k % 7)}" for k in range(26)]
    docs = [(" ".join(rng.choice(lexicon[:rng.randint(1, len(lexicon))]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "Z", "é", None, ""])) for _ in range(120)]
    docs += [(t, None, "odd") for t in ODD_TEXTS] + [("once", "rare", "a"), (None, "rare", "b"), ("alone " * 3, "single", "a")]
    frame = spark.createDataFrame([(*d, 1, 2, 3, "x") for d in docs], f"text string, lang string, source string, {EXTRA}").repartition(3)
    got = source_divergence.source_divergence(frame, top_terms=12)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == audited(docs, 3, 12)
    assert source_divergence.source_divergence(frame.limit(0)).count() == 0


def test_whitening_equals_covariance_of_all_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 3 + 1).astype(np.float32)
    bad = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)] + [(1000 + i, v, "x", 1) for i, v in enumerate(bad)]
    rows += [(7, vectors[7].tolist(), "x", 1), (None, vectors[8].tolist(), "x", 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, total string, component int").repartition(3)
    got = whitening.whitened_vectors(frame).toPandas()
    used = [r for r in rows if r[0] is None or r[0] < 1000]
    x = np.array([np.floor(1024 * np.array(v, np.float32).astype(np.float64)) + 100_000 for _, v, *_ in used])
    n = len(x)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == n * 6 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    exact = Counter((v[0], sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0)))) for v, row in zip(used, x))
    first = got[got.component == 1]
    assert Counter(zip(first.vec_id.astype(object).where(first.vec_id.notna(), None), first.deviation)) == exact
    for k in range(1, 7):
        part = got[(got.component == k) & got.vec_id.notna()].drop_duplicates("vec_id").sort_values("vec_id")
        expected = (x[:300] - x.mean(axis=0)) @ directions[:, -k] / np.sqrt(values[-k])
        sign = np.sign(expected[0] * part.whitened.iloc[0])
        assert np.allclose(part.whitened, sign * expected, atol=1e-6)
        assert np.allclose(part.explained, values[-k] / values.sum(), rtol=1e-9)


def test_whitening_of_vectors_without_variance_and_huge_entries(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(4)], "vec_id long, embedding array<double>")
    assert {(r.whitened, r.explained, r.identity_error, r.deviation) for r in whitening.whitened_vectors(same).collect()} == {(0.0, 0.0, 0.0, 0)}
    assert whitening.whitened_vectors(same.limit(0)).count() == 0
    large = spark.createDataFrame([(i, [(-1.0) ** i * 500_000, float(i)]) for i in range(9)], "vec_id long, embedding array<double>")
    got = whitening.whitened_vectors(large).filter("component = 1").toPandas()
    assert got.identity_error.max() < 1e-6 and abs(np.var(got.whitened) - 1) < 1e-9


def test_shingle_sets_take_little_memory_beside_the_texts():
    texts = pa.array([f"w{k} " * 300 + "end" for k in range(6000)])
    tracemalloc.start()
    sizes = [len(shingles) for shingles in ngram_join._sets(texts)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [2] * 6000 and peak < texts.nbytes * 3
