"""Personal data replaced by surrogates of the same type and format.

Found are e-mail addresses, telephone, card, social security and bank account numbers, IPv4
addresses, names of any length behind a form of address, and all other mentions of such a name's parts
in the same document. Every value is replaced by a keyed permutation of its own letters and
digits (a Feistel network whose halves shift each other, as in format-preserving encryption):

* vowels become vowels, consonants consonants, digits digits, each in its own script and case,
  and punctuation stays, so a surrogate has its value's format;
* a form of address stays, and with it the gender; so do country codes and the card's brand, and a valid
  card number gets a valid one;
* one value gets one surrogate in the whole corpus, however it is punctuated or capitalised, so
  mentions keep referring to each other. The parts of a name are permuted each by itself, so this
  holds for ``Mr. John Smith``, ``Mr. Smith`` and ``Smith``;
* a permutation gives distinct values distinct surrogates. The network runs forward, moves one
  character, and runs back, which leaves no value at its place. ``surrogate_collisions`` checks
  both over a corpus.

Nothing is looked up or shuffled. All of it is Spark expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that may stand for each other.
ALPHABETS = (
    "0123456789", "aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ",
    "àâäáåèêëéìîïíòôöóùûüú", "ÀÂÄÁÅÈÊËÉÌÎÏÍÒÔÖÓÙÛÜÚ", "αεηιουω", "ΑΕΗΙΟΥΩ", "βγδζθκλμνξπρστφχψ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
    "ñçßšžčćřłńśźżđðþ", "ÑÇẞŠŽČĆŘŁŃŚŹŻĐÐÞ", "аеиоуыэюя", "АЕИОУЫЭЮЯ", "бвгджзйклмнпрстфхцчшщ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
)
HEXADECIMAL = ("0123456789abcdef",)
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})*\.[A-Za-z]{2,24}"
ADDRESS = rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?[0-9])"
PHONE = (r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
         r"|\+[0-9]{1,3}(?:[ .-][0-9]{2,8}){1,5}(?![0-9])|\+[0-9]{9,15}(?![0-9])")
CARD = r"(?<![0-9A-Za-z])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9A-Za-z])"
SECURITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
ACCOUNT = r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"
TITLE = (r"(?<!\p{L})(?:(?:Mrs?\.?|Ms\.?|Miss|Dr\.?|Prof\.?|Professor|Doktor|Sir|Lord|Lady|Herrn?|Frau|Mme\.?|Mlle\.?|Sra?\.|Srta\.|Dra\."
         r"|Señora?|Κύριος|Κυρία|Господин|Госпожа) )++")
#: Letters that a form of address can begin with.
TITLE_START = "(?=[DHFLMPSΚГ])"
#: Words inside a name that tell little of the person; they stay.
PARTICLES = ("al", "ben", "bin", "da", "de", "del", "della", "den", "der", "di", "do", "dos", "du", "el", "la", "le", "ten", "ter", "van", "von",
             "y", "zu")
#: An initial, or a part of a name such as O'Brien.
NAME_PART = r"(?:\p{Lu}\.|\p{Lu}['’]?\p{L}++(?:['’]\p{Lu}\p{L}++)?)"
PARTICLE = rf"(?:(?:{'|'.join(PARTICLES)})[ ])"
# possessive, so that long rows of capitalised words need no deep recursion
NAME = TITLE + rf"{PARTICLE}{{0,3}}{NAME_PART}(?:[ -]{PARTICLE}{{0,3}}{NAME_PART})*+"
NUMBERS = "|".join([ADDRESS, PHONE, CARD, SECURITY])
#: The lookaheads only save time: few characters can begin a value.
ENTITY = rf"{EMAIL}|(?=[0-9+(])(?:{NUMBERS})|(?=[A-Z]{{2}}[0-9]){ACCOUNT}|{TITLE_START}{NAME}"
#: What a text must hold to be searched at all.
ANY_SIGN = rf"[0-9@]|{TITLE_START}{TITLE}"
#: Beginnings that stay: a form of address, a country code or a card's first digit.
KEPT_START = TITLE + r"|^\+[0-9]{1,3}(?=[ .-])|^[A-Z]{2}(?=[0-9]{2})|^[3-6](?=[0-9 -]{12})"
ROUNDS = 4


def _shifted(text: Column, other: Column, key: Column, sign: Column, alphabets: tuple[str, ...]) -> Column:
    """``text`` with each character moved in its alphabet by an amount that ``other`` and the key give."""
    stream = F.sha2(F.concat(key, F.lower(other)), 512)

    def moved(c: Column, i: Column) -> Column:
        step = F.conv(F.substring(stream, i % 60 * 2 + 1, F.lit(2)), 16, 10).cast("int") * sign
        out = F.when(F.lit(False), c)
        for alphabet in alphabets:
            at = F.position(c, F.lit(alphabet))
            out = out.when(at > 0, F.substring(F.lit(alphabet), F.pmod(at - 1 + step, F.lit(len(alphabet))) + 1, F.lit(1)))
        return out.otherwise(c)

    return F.array_join(F.transform(F.slice(F.split(text, ""), 1, F.length(text)), moved), "")


def _bumped(text: Column, alphabets: tuple[str, ...]) -> Column:
    """``text`` with its last character moved to the next one of its alphabet."""
    following = "".join(a[1:] + a[0] for a in alphabets)
    return F.concat(F.substring(text, F.lit(1), F.length(text) - 1),
                    F.translate(F.substring(text, F.length(text), F.lit(1)), "".join(alphabets), following))


def permuted(text: Column, key: str, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """A keyed permutation, without fixed points, of the texts made of the alphabets' characters."""
    half = F.floor(F.length(text) / 2).cast("int")
    steps = [(f"{key}/{i}/", 1) for i in range(ROUNDS)] + [("", 0)] + [(f"{key}/{i}/", -1) for i in reversed(range(ROUNDS))]

    def step(acc: Column, s: Column) -> Column:
        a, b = acc["a"], acc["b"]
        forward, back = s["sign"] == 1, s["sign"] == -1
        moved = _shifted(F.when(forward, a).otherwise(b), F.when(forward, b).otherwise(a), s["key"], s["sign"], alphabets)
        return (F.when(forward, F.struct(b.alias("a"), moved.alias("b")))
                .when(back, F.struct(moved.alias("a"), a.alias("b")))
                .otherwise(F.struct(a.alias("a"), _bumped(b, alphabets).alias("b"))))

    return F.aggregate(
        F.array(*[F.struct(F.lit(k).alias("key"), F.lit(s).alias("sign")) for k, s in steps]),
        F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b")),
        step, lambda acc: F.concat(acc["a"], acc["b"]))


def check_digit(digits: Column, front: Column) -> Column:
    """Last digit for ``front`` that keeps the check sum (Luhn's) of ``digits``, whose first digits it replaces."""
    def weights(text: Column) -> Column:
        # every second digit from the right, the last one left out, counts double, less 9 if above 9
        return F.aggregate(F.sequence(F.lit(1), F.length(digits) - 1), F.lit(0), lambda total, i: total + F.when(
            (F.length(digits) - i) % 2 == 0, F.substring(text, i, F.lit(1)).cast("int")).otherwise(
            F.substring(F.lit("0246813579"), F.substring(text, i, F.lit(1)).cast("int") + 1, F.lit(1)).cast("int")))

    last = F.substring(digits, F.length(digits), F.lit(1)).cast("int")
    return F.pmod(last + weights(digits) - weights(front), F.lit(10)).cast("string")


def surrogate(value: Column, key: str) -> Column:
    """The surrogate of one found value."""
    movable = "".join(ALPHABETS)
    octets = F.split(value, r"\.")
    packed = F.array_join(F.transform(octets, lambda o: F.lower(F.lpad(F.hex(o.cast("int")), 2, "0"))), "")
    address = F.transform(F.array(permuted(packed, key, HEXADECIMAL)), lambda p: F.array_join(F.transform(
        F.array(*map(F.lit, (1, 3, 5, 7))), lambda i: F.conv(F.substring(p, i, F.lit(2)), 16, 10)), "."))[0]

    start = F.regexp_extract(value, KEPT_START, 0)
    end = F.when(value.contains("@"), F.regexp_extract(value, r"\.[A-Za-z]+$", 0)).otherwise(F.lit(""))
    body = F.substring(value, F.length(start) + 1, F.length(value) - F.length(start) - F.length(end))

    def refilled(parts: Column) -> Column:
        chars = F.slice(F.split(parts["body"], ""), 1, F.length(parts["body"]))
        return F.aggregate(
            chars, F.struct(F.lit(1).alias("at"), F.lit("").alias("out")),
            lambda acc, c: F.when(F.position(c, F.lit(movable)) > 0, F.struct(
                (acc["at"] + 1).alias("at"), F.concat(acc["out"], F.substring(parts["new"], acc["at"], F.lit(1))).alias("out")))
            .otherwise(F.struct(acc["at"].alias("at"), F.concat(acc["out"], c).alias("out"))),
            lambda acc: acc["out"])

    # a card's last digit is worked out from the others
    is_card, digits = value.rlike(f"^{CARD}$"), F.regexp_replace(body, "[^0-9]", "")
    alone = (F.when(is_card, F.array(F.substring(digits, F.lit(1), F.length(digits) - 1)))
             .when(value.rlike("[0-9@]"), F.array(body)).otherwise(F.split(body, "[ -]")))
    new = F.array_join(F.transform(alone, lambda part: F.when(part.isin(*PARTICLES), part).otherwise(
        permuted(F.regexp_replace(part, f"[^{movable}]", ""), key))), "")
    new = F.when(is_card, F.transform(F.array(new), lambda front: F.concat(front, check_digit(digits, front)))[0]).otherwise(new)
    parts = F.struct(body.alias("body"), new.alias("new"))
    return F.when(value.rlike(f"^{ADDRESS}$"), address).otherwise(
        F.concat(start, F.transform(F.array(parts), refilled)[0], end))


def value_pattern(text: Column) -> Column:
    """The pattern of the values in a text: the general one, and the parts of the names that the text holds."""
    names = F.regexp_extract_all(text, F.lit(TITLE_START + NAME), F.lit(0))
    parts = F.filter(F.flatten(F.transform(names, lambda name: F.split(F.regexp_replace(name, TITLE, ""), "[ -]"))),
                     lambda part: part.rlike(r"^\p{Lu}['’]?\p{L}"))
    mentions = F.array_join(F.array_distinct(F.concat(parts, F.transform(parts, F.upper))), "|")
    return F.when(F.size(parts) > 0, F.concat(
        F.lit(ENTITY + r"|(?<!\p{L})(?:"), mentions, F.lit(r")(?!\p{L})"))).otherwise(F.lit(ENTITY))


def found_values(text: Column) -> Column:
    """Every value found in a text, in order, as ``values``, and the ``gaps`` around them; null if there is none."""
    return F.when(text.rlike(ANY_SIGN), F.transform(F.array(value_pattern(text)), lambda pattern: F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps")))[0])


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """Documents with the personal data in ``text`` replaced by surrogates, and ``n_replaced``.

    ``key`` decides the surrogates; keep it secret or throw it away, since it also undoes them. A
    null text stays null with nothing replaced. All other columns are unchanged, whatever their
    names and values, but for an earlier ``n_replaced``, which gives way to the new one.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    kept = [c for c in docs.columns if c.lower() != "n_replaced"]
    # numbered names can't clash with those used here
    places = ["text" if c.lower() == "text" else f"column_{i}" for i, c in enumerate(kept)]
    text = F.col("text").cast("string")
    found = docs.select(*[F.col(f"`{c}`") for c in kept]).toDF(*places).withColumn("found", found_values(text))
    replaced = F.array_join(F.zip_with("found.gaps", F.transform("found.values", lambda v: surrogate(v, key)),
                                       lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    return (found.withColumn("text", F.when(F.size("found.values") > 0, replaced).otherwise(text))
            .select(*places, F.greatest(F.size("found.values"), F.lit(0)).cast("long")).toDF(*kept, "n_replaced"))


def surrogate_collisions(docs: DataFrame, key: str) -> DataFrame:
    """Surrogates of a corpus that stand for several values or equal their own: none, if all is well.

    Returns ``surrogate, values``. Values that differ only in capitals count as one.
    """
    values = docs.select(F.explode(found_values(F.col("text").cast("string"))["values"]).alias("value")).distinct()
    named = values.withColumn("surrogate", surrogate(F.col("value"), key))
    return (named.groupBy(F.lower("surrogate").alias("surrogate"))
            .agg(F.count_distinct(F.lower("value")).alias("values"), F.max(F.col("value") == F.col("surrogate")).alias("_same"))
            .filter("values > 1 OR _same").drop("_same"))


def corpus_pseudonymised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the ``documents`` table with surrogates for its personal data.

    The key is the session's ``spark.meshwork.surrogates.key``. Without one, each run makes a key and
    throws it away, so that nobody can undo the surrogates, but two runs give different ones.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    key = spark.conf.get("spark.meshwork.surrogates.key", None) or secrets.token_hex(16)
    return pseudonymised(docs.select("doc_id", "text"), key)
