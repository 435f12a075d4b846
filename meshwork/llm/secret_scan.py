"""Secrets in documents: known forms, and strings that a battery of tests finds random.

Known forms are assignments to names such as ``password``, access key ids and long hexadecimal
runs. Keys without a known form still look random, so every run of 20 or more Base64 characters
is tested as well:

* its encoding is inferred (hexadecimal, Base32 or Base64), which gives its alphabet;
* a chi-squared test on the alphabet's uniformity, a runs test around the alphabet's middle and
  a test of the correlation of neighbours must all accept it as random;
* its p-value is the chance that ordinary text looks as random, by the better of two signs and
  doubled for the choice: how rarely its characters repeat, and how much likelier it is as random
  characters than as text, given how often text changes between small letters, capitals, digits and
  separators, and which letters follow each other. The second tells keys of 20 characters from long
  identifiers and paths. The Benjamini-Hochberg procedure over all strings of the corpus sets the
  cutoff, so that about 1% of the strings reported are text.

All of it is Spark expressions. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators.iterate import Stager

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
FALSE_SHARE = 0.01
#: Two-sided normal bound at which a test of the battery rejects randomness (p = 0.001).
REJECT_Z = 3.29
#: Encodings: pattern, alphabet, and how often two and three characters of ordinary text in that
#: alphabet agree (decimal numbers for hexadecimal, letters of running text for the others).
ENCODINGS = (
    ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.1, 0.01),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.07, 0.0065),
    (".", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.07, 0.0065),
)
#: How often a small letter, capital, digit or separator is followed by each of these, in long
#: identifiers and paths of program sources and their documentation.
CHANGES = ((0.858, 0.035, 0.007, 0.101), (0.265, 0.66, 0.003, 0.072), (0.142, 0.026, 0.725, 0.108), (0.677, 0.118, 0.02, 0.185))
#: The same for the letters a to z in words, 26 by 26: a is certain, and each further letter of the
#: alphabet takes a quarter from the natural logarithm.
LETTER_PAIRS = (
    "unlmusovoxrjmjxnxiliqrtspxipoqjqtujowhrskqwmmrkwwwnwjuprjswjowlmrugsxnpjnvvxtyjqqnfptthvwnsslrvomontuusy"
    "mslkpoquryvmnjspshjluqsmtxlrpqkkuugywlttitxlonlwuyqylsrrfsomlyvmpmmqvilpmtvwstgutrguwvixtpqsitxnolowuxqy"
    "oplnnpoywytmngkpxokkwpyryphtpphttumumtsripzrjtjstzvylropfrrpjwumqoopwqjoospxrxjtrngsuwhxukttjrytnnnsvxmx"
    "housgtvwkyupkrkjyunsoswvryktljkoiumwrrsqmqxtkiopvwtxqpnluqpwrwrlmgomyhnmmqotwxiurshtvpmyvktukmxiolouuxny"
    "pvqpvtwwrztkqprssonqcttwxyitoogtqwjyrpopjrxmlmqsvypynvmthsumjyqprsmmttkglttwqyjupshrwlhywqrtkqyjmnpuuwmv"
    "nmoqlqqxnxvkkhrlyjkjwwyvxxftrueuuwizxsotnuzsrswuvqvzhtppjstlhxsprmksxjlqtvtuxynqlqiovskzyontqivsnguovppw"
    "mrnolqsunyvmlmofwojkssrvtrjvutdrxqjywsrumsysostxsyqp")
#: p-values are counted by their logarithm in bins of this width, up to this many bins.
P_BIN, P_BINS = 0.05, 2000
SPAN = "array<struct<start:int,end:int>>"


def match_spans(text: Column, pattern: str) -> Column:
    """Spans of all matches of a pattern that cannot match nothing, as ``array<struct<start, end>>``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # the text is its matches and the gaps before them in turn, so their lengths give positions
    steps = F.zip_with(F.split(text, pattern, -1), found, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), F.length(hit).alias("hit")))
    placed = F.aggregate(
        F.filter(steps, lambda x: x["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["hit"]).alias("at"),
            F.concat(acc["spans"], F.array(F.struct((acc["at"] + x["gap"]).alias("start"),
                                                    (acc["at"] + x["gap"] + x["hit"]).alias("end")))).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(SPAN))


def assignment_spans(text: Column) -> Column:
    """Spans of assignments whose value has 12 characters or more."""
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    marked = F.zip_with(match_spans(text, ASSIGN), values, lambda s, v: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), (F.length(v) >= 12).alias("long")))
    kept = F.transform(F.filter(marked, lambda x: x["long"]), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    return F.when(text.rlike(ASSIGN), kept).otherwise(F.array().cast(SPAN))


def _normal_tail(z: Column) -> Column:
    """Natural logarithm of the standard normal's lower tail at ``z`` (exact to a few percent)."""
    x = F.greatest(-z, F.lit(0.0))
    # Karagiannidis and Lioumpas 2007
    return F.when(z >= 0, F.lit(math.log(0.5))).otherwise(
        -x * x / 2 + F.log((1 - F.exp(-1.98 * x - 1e-9)) / (1.135 * math.sqrt(2 * math.pi) * (x + 1e-9))))


def _pair_logs() -> str:
    """Logarithms of the chance that text goes on from one Base64 character to another, row by row, with commas."""
    alphabet = ENCODINGS[-1][1]
    kinds = [1 if c.isupper() else 0 if c.islower() else 2 if c.isdigit() else 3 for c in alphabet]
    out = []
    for a, kind in zip(alphabet, kinds):
        for b, following in zip(alphabet, kinds):
            if kind < 2 and following < 2 and (kind, following) != (0, 1):
                log = (ord("a") - ord(LETTER_PAIRS[26 * (ord(a.lower()) - ord("a")) + ord(b.lower()) - ord("a")])) / 4
            else:
                # digits, separators and first letters of words are taken as equally frequent
                log = -math.log((26, 26, 10, 2)[following])
            out.append(f"{math.log(CHANGES[kind][following]) + log:.3f}")
    return ",".join(out)


def _text_log(token: Column) -> Column:
    """Natural logarithm of the chance that ordinary text reads like a string of Base64 characters."""
    alphabet = ENCODINGS[-1][1]
    logs = F.split(F.lit(_pair_logs()), ",").cast("array<double>")
    places = F.transform(F.split(F.translate(token, "-_", "+/"), ""), lambda c: F.position(c, F.lit(alphabet)))
    places = F.slice(places, 1, F.length(token))
    pairs = F.zip_with(places, F.slice(places, 2, F.length(token)), lambda a, b: (a - 1) * len(alphabet) + b)
    return F.aggregate(F.filter(pairs, lambda p: p.isNotNull()), F.lit(-math.log(len(alphabet))),
                       lambda total, p: total + F.element_at(logs, p))


def _tested(token: Column, spans: Column) -> Column:
    """``start, end, log_p, accepted`` of one candidate string."""
    parts = []
    for pattern, alphabet, pairs, triples in ENCODINGS:
        size, middle = len(alphabet), (len(alphabet) + 1) / 2
        text = F.lower(token) if size == 16 else F.translate(token, "-_", "+/")
        n = F.length(text).cast("double")
        values = F.transform(F.split(text, ""), lambda c: F.position(c, F.lit(alphabet)).cast("double") - middle)
        values = F.slice(values, 1, F.length(text))
        counts = F.transform(F.array(*map(F.lit, alphabet)), lambda c: (
            F.length(text) - F.length(F.replace(text, c, F.lit("")))).cast("double"))
        squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
        facts = F.struct(n.alias("n"), squares.alias("squares"), values.alias("values"), _text_log(token).alias("text_log"))

        def judged(f: Column) -> Column:
            df = size - 1
            chi = f["squares"] * size / f["n"] - f["n"]
            chi_z = (F.pow(chi / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / math.sqrt(2 / (9 * df))
            steps = F.zip_with(f["values"], F.slice(f["values"], 2, F.size(f["values"])), lambda a, b: F.struct(
                (a * b).alias("product"), F.when(a * b < 0, 1.0).otherwise(0.0).alias("turn")))
            sums = F.aggregate(
                F.filter(steps, lambda s: s["product"].isNotNull()), F.struct(F.lit(0.0).alias("p"), F.lit(0.0).alias("t")),
                lambda a, s: F.struct((a["p"] + s["product"]).alias("p"), (a["t"] + s["turn"]).alias("t")))
            runs_z = (sums["t"] - (f["n"] - 1) / 2) / F.sqrt((f["n"] - 1) / 4)
            serial_z = sums["p"] / ((size * size - 1) / 12) / F.sqrt(f["n"] - 1)
            agreeing = (f["squares"] - f["n"]) / 2
            all_pairs = f["n"] * (f["n"] - 1) / 2
            spread = F.sqrt(all_pairs * pairs * (1 - pairs) + 2 * all_pairs * (f["n"] - 2) * max(triples - pairs * pairs, 0.0))
            return F.struct(
                spans["start"].alias("start"), spans["end"].alias("end"),
                F.least(F.lit(0.0), math.log(2) + F.least(
                    _normal_tail((agreeing - all_pairs * pairs) / spread), f["text_log"] + f["n"] * math.log(size))).alias("log_p"),
                ((chi_z < REJECT_Z) & (F.abs(runs_z) < REJECT_Z) & (F.abs(serial_z) < REJECT_Z)).alias("accepted"))

        parts.append((token.rlike(pattern), F.transform(F.array(facts), judged)[0]))
    out = F.when(*parts[0])
    for part in parts[1:-1]:
        out = out.when(*part)
    return out.otherwise(parts[-1][1])


def with_findings(docs: DataFrame) -> DataFrame:
    """Adds ``_known`` (spans by kind) and ``_candidates`` (tested strings) to documents with ``text``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = F.struct(assignment_spans(text).alias("assign"), match_spans(text, ACCESS).alias("access"),
                     match_spans(text, HEX).alias("hex"))
    strings = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    candidates = F.when(text.rlike(CANDIDATE), F.zip_with(strings, match_spans(text, CANDIDATE), _tested))
    return docs.withColumn("_known", known).withColumn("_candidates", candidates)


def discovery_cutoff(scanned: DataFrame, false_share: float = FALSE_SHARE) -> float:
    """Largest ``log_p`` that the Benjamini-Hochberg procedure accepts over all candidates.

    p-values are counted in bins and every one stands for its bin's upper edge, so the share of
    false reports stays below ``false_share``. Without any discovery the cutoff is minus infinity.
    """
    bins = (scanned.select(F.explode("_candidates").alias("c"))
            .groupBy(F.least(F.floor(-F.col("c.log_p") / P_BIN), F.lit(P_BINS)).alias("bin")).count().collect())
    total, seen, cutoff = sum(r["count"] for r in bins), 0, -math.inf
    for row in sorted(bins, key=lambda r: -r["bin"]):
        seen += row["count"]
        if -row["bin"] * P_BIN <= math.log(false_share * seen / total):
            cutoff = -row["bin"] * P_BIN
    return cutoff


def all_spans(cutoff: float) -> Column:
    """Every span of a scanned document as ``struct<start, place, end>``, in order."""
    def of(spans: Column, place: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end")))

    random = F.filter(F.coalesce("_candidates", F.array().cast("array<struct<start:int,end:int,log_p:double,accepted:boolean>>")),
                      lambda c: c["accepted"] & (c["log_p"] <= F.lit(cutoff)))
    return F.array_sort(F.concat(*[of(F.col(f"_known.{k}"), i) for i, k in enumerate(KINDS[:3])], of(random, 3)))


def joined_spans(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.array(*map(F.lit, KINDS))[s["place"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every document ``(doc_id, text)``.

    Returns ``doc_id, n_assign, n_access, n_hex`` (findings of the known forms), ``base_sha256``
    (a digest of their spans) and ``spans`` (all spans with the random strings, as
    ``kind:start:end`` by start, then kind). A null text counts as empty; each row gets its own
    result, whatever its id. Other columns are ignored.
    """
    scanned = Stager(docs.sparkSession, "secrets").stage(
        with_findings(docs.select(F.col("doc_id").cast("long"), "text")).drop("text"), "findings", pinned=True)
    found = scanned.withColumn("_spans", all_spans(discovery_cutoff(scanned)))
    base = joined_spans(F.filter("_spans", lambda s: s["place"] < 3))
    return found.select("doc_id", *[F.size(f"_known.{k}").cast("long").alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(base, 256).alias("base_sha256"), joined_spans(F.col("_spans")).alias("spans"))


def masked_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Documents with every secret in ``text`` replaced by ``mask``; other columns are unchanged.

    Overlapping secrets get one mask. Documents without secrets, null texts included, stay as
    they are.
    """
    # numbered names can't clash with those used here
    places = ["text" if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)]
    scanned = Stager(docs.sparkSession, "secrets").stage(with_findings(docs.toDF(*places)), "findings", pinned=True)
    spans = all_spans(discovery_cutoff(scanned))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = F.aggregate("_spans", start, lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(F.struct(
        s["end"].alias("at"),
        F.concat(acc["out"], F.when(s["start"] >= acc["at"], F.concat(
            F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))).otherwise(F.lit(""))).alias("out"))))
    rest = F.concat(F.col("_cut.out"), F.expr("substring(text, _cut.at + 1)"))
    return (scanned.withColumn("_spans", spans).withColumn("_cut", F.when(F.size("_spans") > 0, cut))
            .withColumn("text", F.when(F.col("_cut").isNotNull(), rest).otherwise(F.col("text"))).select(*places).toDF(*docs.columns))


def corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every row of the ``documents`` table."""
    return secret_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))
