"""Exact Jaccard join of all documents on their word n-grams, by relations between sets.

Two documents link when their sets of distinct three-word shingles have a Jaccard similarity of 0.9
or more, which is when they differ in at most a nineteenth of their summed sizes. The join works on
classes of documents with equal sets and never lists the pairs within a group of copies.

1. Shingles get one global order, seldom ones first, from a table of counts with a fixed size.
   Similar sets share a shingle among the first tenth of each; those go into index lists.
2. Each set is compared with the smallest id of its list, which links most of a group of copies.
3. Index lists whose sets are still apart are cut into blocks by set size and by the position of the
   shingle. The shingles before the first shared one differ, so only blocks whose positions leave
   enough to share meet; all others are skipped. Pairs that a bitmap of the sets' parities can't
   rule out are confirmed on the full sets.
4. The number of links of a set follows from its difference from the smallest id of its component.
   Two sets with small enough differences link whatever these hold. For the rest, the size of the
   differences' intersection decides, which an index over the differences gives for all at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm.word_hashes import distinct, shingle_hashes, word_hashes
from meshwork.operators.graph import connected_components
from meshwork.operators.iterate import Stager
from meshwork.operators.skew import lookup_join

WORDS = 3
#: Sets link when ``LIMIT * (size of their difference) <= sum of their sizes``: a similarity of 0.9.
LIMIT = 19
#: Smaller sets link only with equal ones.
LEAST_SHINGLES = 9
#: Counters of the table that orders the shingles; it is sent to every task, a byte each.
COUNTERS = 1 << 20
PARITY_BITS = 1024
#: Texts whose words are hashed together.
TEXTS_AT_ONCE = 500
#: Entries of an index list that is not cut into blocks.
BLOCK_ENTRIES = 100
#: Blocks that the positions of an index list are cut into, per nineteenth of a set.
POSITION_BLOCKS = 4
#: Sets of one component that a task compares with as many others.
SETS_PER_TASK = 2000


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, ascending; few texts are hashed at a time, to save memory."""
    for start in range(0, len(column), TEXTS_AT_ONCE):
        for shingles in shingle_hashes(*word_hashes(column.slice(start, TEXTS_AT_ONCE)), WORDS):
            yield distinct(shingles)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    """A list column of 64-bit integers."""
    flat = np.concatenate(rows).view(np.int64) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]).astype(np.int32)), pa.array(flat))


def _numbers(values: Iterable[np.uint64]) -> pa.Array:
    return pa.array(np.array(list(values), np.uint64).view(np.int64))


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for shingles in _sets(batch.column(0)):
            np.add.at(counts, _counter(shingles), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def shingle_levels(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are over all texts: four levels per doubling."""
    counted = (texts.select("text").mapInArrow(_count_shingles, "counter long, n long")
               .groupBy("counter").agg(F.sum("n").alias("n")))
    levels = np.zeros(COUNTERS, np.uint8)
    found = counted.select(F.col("counter").cast("int"), F.floor(4 * F.log2(F.col("n") + 1)).cast("int").alias("level")).toArrow()
    levels[found["counter"].to_numpy()] = found["level"].to_numpy()
    return levels


def _index(texts: DataFrame, levels: np.ndarray) -> DataFrame:
    """Size and identity of each document's set, and its first tenth in the global order."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, firsts, parities = [], [], [], []
            for shingles in _sets(batch.column(1)):
                sizes.append(len(shingles))
                sums.append(_identity(shingles))
                parities.append(_parity(shingles))
                if len(shingles) < LEAST_SHINGLES:
                    firsts.append(shingles[:0])
                    continue
                order = (shared.value[_counter(shingles)].astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8))
                firsts.append(shingles[np.argsort(order, kind="stable")[:len(shingles) // 10 + 1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), _numbers(sums), _lists(firsts), _lists(parities)],
                ["doc_id", "n_shingles", "set_sum", "first", "parity"])

    return texts.mapInArrow(index, "doc_id long, n_shingles long, set_sum long, first array<long>, parity array<long>")


def _identity(shingles: np.ndarray) -> np.uint64:
    """A number that tells sets of one size apart."""
    return (shingles * (shingles >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """A bitmap whose bits tell whether an odd number of shingles falls on them."""
    counts = np.bincount((shingles >> np.uint64(20) & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _full_sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Full sets ``id, set_sum, n, shingles`` of the documents named by ``ids (id)``, and perhaps of some more.

    A bitmap of the wanted ids, of a fixed size, goes to every task, so that no text has to move.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(COUNTERS * 4)).cast("int")

    wanted = np.zeros(COUNTERS * 4, np.bool_)
    wanted[ids.select(place("id").alias("place")).distinct().toArrow()["place"].to_numpy()] = True
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_be = np.unpackbits(shared.value).astype(np.bool_)
        for batch in batches:
            batch = batch.filter(pa.array(may_be[batch.column(2).to_numpy()]))
            sets = list(_sets(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _numbers(map(_identity, sets)), pa.array(list(map(len, sets)), pa.int64()), _lists(sets)],
                ["id", "set_sum", "n", "shingles"])

    return (texts.filter("doc_id IS NOT NULL").withColumn("place", place("doc_id"))
            .mapInArrow(read, "id long, set_sum long, n long, shingles array<long>"))


def may_link(a: str, b: str) -> Column:
    """Whether the parities of two sets leave a chance: each shingle in only one set turns one bit."""
    bits = [F.bit_count(F.col(f"{a}parity")[i].bitwiseXOR(F.col(f"{b}parity")[i])) for i in range(PARITY_BITS // 64)]
    while len(bits) > 1:
        bits = [sum(bits[i + 1:i + 4], bits[i]) for i in range(0, len(bits), 4)]
    return bits[0] * LIMIT <= F.col(f"{a}n") + F.col(f"{b}n")


def _prefixed(sets: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return sets.select(*[F.col(c).alias(prefix + c) for c in columns])


def _compared(pairs: DataFrame, sets: DataFrame, classes: DataFrame, stager: Stager, name: str) -> DataFrame:
    """``pairs (a_id, b_id)`` with ``a_n, b_n`` and the shingles that only one of both classes has.

    A pair comes again for each row that repeats one of its documents.
    """
    keys = classes.select("id", "set_sum")
    pairs = stager.stage(pairs.join(_prefixed(keys, "b_", "id", "set_sum"), "b_id"), f"{name}-pairs", pinned=True)
    firsts = stager.stage(pairs.select(F.col("a_id").alias("id")).distinct().join(keys, "id"), f"{name}-firsts", pinned=True)
    columns = ["id", "set_sum", "n", "shingles"]
    members = pairs.join(_prefixed(sets, "b_", *columns), ["b_id", "b_set_sum"]).drop("b_set_sum")
    centres = _prefixed(sets.join(firsts, ["id", "set_sum"], "left_semi"), "a_", "id", "n", "shingles")
    apart = F.concat(F.array_except("a_shingles", "b_shingles"), F.array_except("b_shingles", "a_shingles"))
    return members.join(centres, "a_id").select("a_id", "b_id", "a_n", "b_n", apart.alias("difference"))


def _confirmed(pairs: DataFrame, sets: DataFrame, classes: DataFrame, stager: Stager, name: str) -> DataFrame:
    """The pairs whose sets link, with their difference."""
    compared = _compared(pairs, sets, classes, stager, name)
    return stager.stage(compared.filter(F.size("difference") * LIMIT <= F.col("a_n") + F.col("b_n")), name, pinned=True)


def _blocks(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries of index lists by block ``(shingle, size_block, position_block)``, and each with the blocks it must meet.

    ``lists`` has ``shingle, entries, position, id, n``. A partner has 0.9 to 1 / 0.9 times the size, and
    the positions of a pair's first shared shingle add up to at most a nineteenth of the summed sizes.
    Short lists are one block.
    """
    long = F.col("entries") > BLOCK_ENTRIES
    share = F.col("position") * LIMIT / F.col("n")
    size_block = F.when(long, F.floor(F.log(F.col("n")) / F.log(F.lit(10 / 9)))).otherwise(0).cast("int")
    stored = (lists.withColumn("size_block", size_block)
              .withColumn("position_block", F.when(long, F.floor(share * POSITION_BLOCKS)).otherwise(0).cast("int")))
    left_over = F.floor((1 + 10 / 9 - share) / 0.9 * POSITION_BLOCKS).cast("int")
    sizes = F.when(long, F.array(*[size_block + i for i in (-1, 0, 1)])).otherwise(F.array(F.lit(0)))
    positions = F.when(~long, F.array(F.lit(0))).when(left_over >= 0, F.sequence(F.lit(0), left_over))
    return stored, (lists.withColumn("position_block", F.explode(positions)).withColumn("size_block", F.explode(sizes)))


def _ends(pairs: DataFrame) -> DataFrame:
    """Every id in some pairs, once: ``(id)``."""
    return pairs.select(F.explode(F.array("a_id", "b_id")).alias("id")).distinct()


def _grouped(links: DataFrame, classes: DataFrame, stager: Stager, name: str) -> DataFrame:
    """Smallest id that links lead to from each class: ``(id, component)``."""
    return stager.stage(connected_components(links.select(F.col("a_id").alias("src"), F.col("b_id").alias("dst")), classes.select("id")),
                        name, pinned=True)


def _count_block(left: list, right: list) -> Iterator[int]:
    """Documents of ``right`` that each set of ``left`` links with; sets are ``(weight, copies, difference)``."""
    weights, copies = np.array([r[0] for r in right]), np.array([r[1] for r in right])
    shingles, entry = np.unique(np.concatenate([r[2] for r in right]), return_inverse=True)
    owners = np.repeat(np.arange(len(right)), [len(r[2]) for r in right])[np.argsort(entry, kind="stable")]
    ends = np.append(0, np.cumsum(np.bincount(entry, minlength=len(shingles))))
    heaviest, everyone = weights.max(), int(copies.sum())
    for weight, _, difference in left:
        if weight + heaviest <= 0:
            yield everyone
            continue
        at = np.searchsorted(shingles, difference)
        known = at < len(shingles)
        at = at[known][shingles[at[known]] == difference[known]]
        lists = [owners[ends[i]:ends[i + 1]] for i in at.tolist()]
        shared = np.bincount(np.concatenate(lists), minlength=len(right)) if lists else 0
        yield int(copies[weight + weights <= 2 * LIMIT * shared].sum())


def _count_links(table: pa.Table) -> pa.Table:
    """Links of the sets of some blocks, each with the rows to count for and those to count."""
    sides: dict[tuple, tuple[list, list]] = {}
    ids: dict[tuple, list[int]] = {}
    differences = table["difference"].combine_chunks()
    ends, flat = differences.offsets.to_numpy(), differences.values.to_numpy()
    columns = [table[c].to_pylist() for c in ("component", "row", "column", "is_left", "is_right", "id", "weight", "copies")]
    for k, (component, row, column, is_left, is_right, own, weight, copies) in enumerate(zip(*columns)):
        left, right = sides.setdefault((component, row, column), ([], []))
        entry = (weight, copies, flat[ends[k]:ends[k + 1]])
        if is_left:
            left.append(entry)
            ids.setdefault((component, row, column), []).append(own)
        if is_right:
            right.append(entry)
    found = [(own, n) for key, (left, right) in sides.items() if left for own, n in zip(ids[key], _count_block(left, right))]
    return pa.table({"id": pa.array([f[0] for f in found], pa.int64()), "linked": pa.array([f[1] for f in found], pa.int64())})


def _link_counts(groups: DataFrame, classes: DataFrame, links: DataFrame, sets: DataFrame, stager: Stager) -> DataFrame:
    """``id, linked``: documents that each class of a component links with, its own among them."""
    members = groups.join(classes.select("id", "copies", F.col("n_shingles").alias("n")), "id")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("members"), F.sum("copies").alias("documents"))
    placed = stager.stage(lookup_join(members, sizes, "component", "inner"), "placed", pinned=True)
    # two classes in one component are linked
    few = placed.filter("members <= 2").select("id", F.col("documents").alias("linked"))
    # differences from the component's smallest id: most are known from the links, the others are worked out
    many = placed.filter("members > 2")
    pairs = many.select(F.col("component").alias("a_id"), F.col("id").alias("b_id"))
    known = links.join(pairs, ["a_id", "b_id"], "left_semi").select("b_id", "difference")
    unknown = pairs.join(links, ["a_id", "b_id"], "left_anti").filter("a_id != b_id")
    differences = known.unionByName(_compared(unknown, sets, classes, stager, "centres").select("b_id", "difference"))
    differing = (many.join(differences.withColumnRenamed("b_id", "id"), "id", "left").dropDuplicates(["id"])
                 .select("component", "id", "copies", "n", F.coalesce("difference", F.array().cast("array<long>")).alias("difference"),
                         F.ceil(F.col("members") / SETS_PER_TASK).cast("int").alias("cells"))
                 .withColumn("weight", F.size("difference") * LIMIT - F.col("n"))
                 .withColumn("cell", F.pmod(F.xxhash64("id"), "cells").cast("int")))

    def role(row: Column, column: Column, is_left: bool, is_right: bool) -> Column:
        return F.struct(row.alias("row"), column.alias("column"), F.lit(is_left).alias("is_left"), F.lit(is_right).alias("is_right"))

    own = F.col("cell")
    roles = F.flatten(F.transform(F.sequence(F.lit(0), F.col("cells") - 1), lambda other: F.when(
        other == own, F.array(role(own, own, True, True))).otherwise(
        F.array(role(own, other, True, False), role(other, own, False, True)))))
    dealt = differing.withColumn("role", F.explode(roles)).select("*", "role.*").drop("role")
    # small components share a group; a block of a large one has its own
    bundles = sizes.filter("members > 2").select(F.greatest(F.lit(1), F.ceil(F.sum("members") / SETS_PER_TASK)).alias("bundles"))
    bundle = F.when(F.col("cells") > 1, F.xxhash64("component", "row", "column")).otherwise(
        F.pmod(F.xxhash64("component"), bundles.scalar()))
    counted = (dealt.withColumn("bundle", bundle).groupBy("bundle").applyInArrow(_count_links, "id long, linked long")
            .groupBy("id").agg(F.sum("linked").alias("linked")))
    return few.unionByName(counted)


def ngram_links(docs: DataFrame) -> DataFrame:
    """Links and groups of similar documents among ``docs (doc_id, text)``.

    Returns a row per document: ``doc_id, n_shingles, component_id, n_links``: the size of its set of
    three-word shingles, the smallest id that links lead to, and how many documents it links with. A
    text of one or two words counts as one shingle. Null, empty and wordless texts have none, and
    documents without an id can't be named: both stand alone, without links. Rows that repeat an id
    are one document, whose text is one of theirs, the same in every run. Other columns are ignored.
    """
    stager = Stager(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    indexed = stager.stage(_index(texts, shingle_levels(texts)), "index", pinned=True)
    named = indexed.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("set_sum").alias("set_sum"), F.max_by("n_shingles", "set_sum").alias("n_shingles"))
    classes = stager.stage(named.filter("n_shingles > 0").groupBy("n_shingles", "set_sum")
                           .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")), "classes", pinned=True)

    # Index lists of two or more sets. Of lists with the same sets, only the one of the earliest
    # shingle stays: it comes first in all of them.
    firsts = (indexed.join(classes.select(F.col("id").alias("doc_id"), "set_sum", "n_shingles"), ["doc_id", "set_sum", "n_shingles"])
              .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "first", "parity").dropDuplicates(["id"]))
    firsts = stager.stage(firsts, "firsts", pinned=True)
    entries = firsts.select("id", "n", F.posexplode("first").alias("position", "shingle"))
    common = (entries.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("entries"), F.bit_xor(F.xxhash64("id")).alias("ids"), F.min("id").alias("least"),
        F.sum("position").alias("positions")).filter("entries > 1")
        .groupBy("entries", "ids", "least").agg(F.min_by("shingle", "positions").alias("shingle")).drop("ids"))
    lists = stager.stage(entries.join(common, "shingle"), "lists", pinned=True)
    listed = lists.select("id").distinct()
    parities = firsts.select("id", "n", "parity")

    # each set against the smallest id of its lists that may link
    near = lists.filter("id != least").select(F.col("least").alias("a_id"), F.col("id").alias("b_id")).distinct()
    near = stager.stage(
        near.join(_prefixed(parities, "a_", *parities.columns), "a_id").join(_prefixed(parities, "b_", *parities.columns), "b_id")
        .filter(may_link("a_", "b_")).groupBy("b_id").agg(F.min("a_id").alias("a_id")), "near", pinned=True)
    sets = stager.stage(_full_sets(texts, _ends(near)), "sets", pinned=True)
    links = _confirmed(near, sets, classes, stager, "links")
    groups = _grouped(links, listed, stager, "first-groups")

    # lists that still hold sets of several components, block by block
    placed = lists.drop("least").join(groups, "id")
    apart = (placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low != high").select("shingle"))
    apart = stager.stage(placed.join(apart, "shingle").join(firsts.select("id", "parity"), "id"), "apart", pinned=True)
    stored, meets = _blocks(apart)
    key, sides = ["shingle", "size_block", "position_block"], ["id", "n", "position", "component", "parity"]
    left, right = meets.select(*key, *[F.col(c).alias(f"a_{c}") for c in sides]), stored.select(*key, *[F.col(c).alias(f"b_{c}") for c in sides])
    sizes = F.col("a_n") + F.col("b_n")
    rest = stager.stage(left.join(right, [left[k] == right[k] for k in key] + [
        F.col("a_id") < F.col("b_id"), F.col("a_component") != F.col("b_component"),
        (F.col("a_position") + F.col("b_position")) * LIMIT <= sizes, F.abs(F.col("a_n") - F.col("b_n")) * LIMIT <= sizes,
        may_link("a_", "b_")]).select("a_id", "b_id").distinct(), "rest", pinned=True)
    missing = _ends(rest).join(_ends(near), "id", "left_anti")
    if not missing.isEmpty():
        sets = sets.unionByName(stager.stage(_full_sets(texts, missing), "more-sets", pinned=True))
    more = _confirmed(rest, sets, classes, stager, "more-links")
    if not more.isEmpty():
        links = links.unionByName(more)
        groups = _grouped(links, listed, stager, "groups")

    linked = _link_counts(groups, classes, links, sets, stager)
    found = stager.stage(classes.join(groups, "id", "left").join(linked, "id", "left").select(
        F.struct("n_shingles", "set_sum").alias("set"), F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("linked", "copies") - 1).alias("n_links")), "classes-found", pinned=True)
    alone = indexed.filter("doc_id IS NULL").select("doc_id", "n_shingles", F.lit(None).cast("struct<n_shingles:long,set_sum:long>").alias("set"))
    keyed = named.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.struct("n_shingles", "set_sum")).alias("set"))
    return (lookup_join(keyed.unionByName(alone), found, "set")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def corpus_ngram_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of similar documents in the ``documents`` table."""
    return ngram_links(spark.read.parquet(f"{tables_dir}/documents.parquet"))
