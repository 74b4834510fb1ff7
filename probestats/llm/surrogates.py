"""Replace personal data by surrogates of the same kind.

E-mail addresses, phone, card and account numbers (IBAN), IP addresses,
credentials and titled names are found by pattern, and names that had a title
also where the same document repeats them without one. Each distinct value gets
one surrogate from a keyed hash, so all its mentions in all documents stay alike
(coreference) and the original can't be recovered without the key. Surrogates keep the format; those
of names keep gender and script. A surrogate that equals another one, or a value
from the corpus, is drawn again, so different people stay different.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probestats.llm.staging import staged

MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа")

# Names are put together from syllables of one consonant and one vowel, two for a given name and three for a surname,
# and an ending that shows gender as far as the script's names do: room for 40,000 given names and millions of surnames.
LATIN, CYRILLIC = ("bdfgklmnprstvz", "aeiou"), ("бвгдзклмнпрстф", "аеиоу")
GIVEN_NAME_ENDINGS = {
    "male": ["l", "m", "n", "r", "s", "rd", "rt", "ld"], "female": ["la", "lia", "na", "nia", "ra", "ria", "sa", "tta"],
    "male_cyrillic": ["л", "м", "н", "р", "с", "рд", "рт", "льд"], "female_cyrillic": ["ла", "лия", "на", "ния", "ра", "рия", "са", "тта"],
}
SURNAME_ENDINGS = {
    "male": ["ck", "ld", "nd", "ng", "rg", "rt", "ss", "tz"], "female": ["ck", "ld", "nd", "ng", "rg", "rt", "ss", "tz"],
    "male_cyrillic": ["дов", "ков", "лов", "мов", "нов", "ров", "сов", "тов"],
    "female_cyrillic": ["дова", "кова", "лова", "мова", "нова", "рова", "сова", "това"],
}

_TITLE = rf"(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.? "
# After an initial, as in "Mr K. He left", these begin the next sentence.
_NO_NAME = (r"(?!(?:An?|And|As|At|But|By|For|From|He|Her|His|If|In|It|Its|No|Not|On|She|So|That|The|Then|There|They|This|To|We|When|You|"
            r"Der|Die|Das|Er|Es|Ich|Sie|Und|Wir|Il|Elle|Le|La|Les|El|Он|Она|Они|Мы|Я)(?!\p{L}))")
_NAME = rf"{_NO_NAME}\p{{Lu}}(?:['’]\p{{Lu}})?\p{{L}}++(?:['’-]\p{{Lu}}\p{{L}}++)*+"
_INITIALS = r"(?:\p{Lu}\.[ -]?)*+"
_TITLED = rf"(?<!\p{{L}}){_TITLE}{_INITIALS}{_NAME}(?: {_INITIALS}{_NAME})?"
_MENTION = rf"(?<![\p{{L}}\p{{N}}_]){_INITIALS}{_NAME}(?![\p{{N}}_])"
_LABEL = r"(?i:token|secret|password|api_?key)\s{0,2}[=:]\s{0,2}[\"']?"
_CREDENTIAL = rf"(?<![A-Za-z]){_LABEL}[A-Za-z0-9_/+-]{{8,}}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"(?:{_OCTET}\.){{3}}{_OCTET}"
_HEX = "[0-9A-Fa-f]{1,4}"
_IPV6 = rf"(?:(?:{_HEX}:){{7}}{_HEX}|(?=[A-Fa-f:]*+[0-9])(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}}|(?=[A-Fa-f:]*+[0-9])(?:{_HEX}:){{2,7}}:)"
_CARD = r"(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})"
# After a blank a group needs a digit, so words in capitals behind the number don't count as groups.
_IBAN = r"[A-Z]{2}\d\d ?[A-Z0-9]{4} ?\d{4}(?:(?: (?=[A-Z]{0,3}\d))?[A-Z0-9]{4}){0,6}(?:(?: (?=[A-Z]{0,2}\d))?[A-Z0-9]{1,3})?"
# Without a country code: ten digits in the North American form, or nine and more after a 0, but no date.
_NATIONAL = (r"(?:(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
             r"|(?=\(?0(?:[ ()/.-]{0,2}\d){8})(?!\d\d[ /.-]\d\d[ /.-]\d{4})\(?0\d{1,4}(?:\) ?|[ /.-])\d{2,8}(?:[ .-]\d{2,5}){0,4})")
PATTERN = "|".join((
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)",
    rf"(?<![\d.-]){_CARD}(?!\d)",
    rf"(?<![\d.]){_IPV4}(?!\d|\.\d)",
    rf"(?<![\w:.])(?=[0-9A-Fa-f]{{1,4}}:){_IPV6}(?![\w:])",
    rf"(?<![\w.,:/+-])(?=[(\d]){_NATIONAL}(?![\w-]|[.,:/]\d)",
    rf"(?<![A-Za-z0-9])(?=[A-Z][A-Z]\d){_IBAN}(?![A-Za-z0-9])",
    r"(?<![A-Z0-9])AKIA[0-9A-Z]{16}(?![A-Z0-9])",
    _CREDENTIAL, _TITLED))


def _exchanged_initials(text: Column, key: str) -> Column:
    """Each letter becomes the next one in an order that depends on the key."""
    old = new = ""
    for letters in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"):
        order = "".join(sorted(letters, key=lambda c: hashlib.sha256(f"{key}|{c}".encode()).digest()))
        old, new = old + order, new + order[1:] + order[0]
    return F.translate(text, old, new)


def _names(entity: Column) -> Column:
    """The names after a title, without initials."""
    return F.regexp_extract_all(F.regexp_replace(entity, f"^{_TITLE}", ""), F.lit(_NAME), F.lit(0))


def _parts(entity: Column) -> Column:
    """What is replaced in a found entity: ``kind, value`` of a whole value, or of each name after a title."""
    title, names = F.regexp_extract(entity, r"^(\p{L}+)", 1), _names(entity)
    gender = F.when(title.isin(*FEMALE_TITLES), "female").otherwise("male")

    def named(name: Column, nth: Column) -> Column:
        script = F.when(name.rlike(r"\p{IsCyrillic}"), "_cyrillic").otherwise("")
        return F.struct(F.concat(F.when(nth == F.size(names) - 1, "surname_").otherwise(""), gender, script).alias("kind"), name.alias("value"))

    def whole(kind: str, value: Column = entity) -> Column:
        return F.array(F.struct(F.lit(kind).alias("kind"), value.alias("value")))

    return (F.when(entity.contains("@"), whole("email")).when(entity.rlike(f"^{_IPV4}$"), whole("ip"))
            .when(entity.rlike(f"^{_IPV6}$"), whole("ipv6")).when(entity.rlike(f"^{_CARD}$"), whole("card"))
            .when(entity.rlike(r"^[+(\d]"), whole("phone")).when(entity.rlike(f"^{_IBAN}$"), whole("iban"))
            .when(entity.startswith("AKIA"), whole("access_key"))
            .when(entity.rlike(_CREDENTIAL), whole("credential", F.regexp_extract(entity, r"([A-Za-z0-9_/+-]+)$", 1)))
            .otherwise(F.transform(names, named)))


def _draw(key: str) -> Column:
    """A surrogate for ``kind, value``; each further ``attempt`` draws anew, out of more values: for names at once, for others from the third on."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", "attempt", "value"), 512)

    def byte(nth: Column) -> Column:
        return F.conv(F.substring(digest, (nth % 63) * 2 + 1, F.lit(2)), 16, 10).cast("int")

    def one_of(values: list[str], nth: Column) -> Column:
        return F.get(F.array(*map(F.lit, values)), byte(nth) % len(values))

    def scrambled(value: Column, shift: int = 0) -> Column:
        """The same pattern of digits, small letters and capitals; hexadecimal values stay so."""
        hex_digits = (F.when(value.rlike("^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$"), "0123456789abcdef")
                      .when(value.rlike("^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$"), "0123456789ABCDEF"))
        return F.array_join(F.transform(F.split(value, ""), lambda c, i: (
            F.when(hex_digits.isNotNull(), F.substring(hex_digits, byte(i + shift) % 16 + 1, F.lit(1)))
            .when(c.rlike("[0-9]"), (byte(i + shift) % 10).cast("string"))
            .when(c.rlike("[a-z]"), F.char(byte(i + shift) % 26 + 97)).when(c.rlike("[A-Z]"), F.char(byte(i + shift) % 26 + 65))
            .otherwise(c))), "")

    def name(kind: str, syllables: Column, endings: list[str]) -> Column:
        consonants, vowels = CYRILLIC if kind.endswith("cyrillic") else LATIN
        spoken = F.transform(F.sequence(F.lit(1), syllables), lambda nth: one_of([c + v for c in consonants for v in vowels], nth))
        return F.concat(F.initcap(F.array_join(spoken, "")), one_of(endings, F.lit(0)))

    value, more = F.col("value"), F.floor(F.col("attempt") / 3).cast("int")
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-])|\+\d|\(?0|1(?=[ .-]))", 1)
    phone = F.concat(country, scrambled(F.substring(value, F.length(country) + 1, F.length(value))))
    fictional = F.regexp_replace(phone, r"^(\+1 \(\d{3}\) |(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-]))\d{3}(?=[ .-]\d{4}$)", "$1555")
    issuer = F.regexp_extract(value, r"^(3[47]|\d)", 1)
    digits = F.concat(issuer, F.substring(scrambled(value), F.length(issuer) + 1, F.length(value) - F.length(issuer) - 1))
    doubled = F.transform(F.split(F.reverse(F.regexp_replace(digits, "[^0-9]", "")), ""),
                          lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)).otherwise(d.cast("int")))
    check = F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, b: a + b), F.lit(10))
    account = scrambled(F.substring(value, F.lit(5), F.length(value)))
    remainder = F.aggregate(F.split(F.regexp_replace(F.concat(account, F.substring(value, 1, 2), F.lit("00")), " ", ""), ""), F.lit(0), lambda a, c: (
        F.when(c.rlike("[A-Z]"), a * 100 + F.ascii(c) - 55).otherwise(a * 10 + c.cast("int")) % 97))
    surrogate = (
        F.when(F.col("kind") == "email", F.concat(scrambled(F.substring_index(value, "@", 1)), F.lit("@example."),
                                                  one_of(["com", "net", "org"], F.lit(62)),
                                                  F.when(more > 0, F.concat(F.lit("."), scrambled(F.repeat(F.lit("a"), more), 31))).otherwise("")))
        .when(F.col("kind") == "phone", F.when(more > 0, phone).otherwise(fictional))
        .when(F.col("kind") == "ip", F.concat(F.when(more > 0, 11 + byte(F.lit(0)) % 110).otherwise(10).cast("string"),
                                              *[F.concat(F.lit("."), (byte(F.lit(i)) % 255).cast("string")) for i in (1, 2, 3)]))
        .when(F.col("kind") == "ipv6", F.concat(F.lit("2001:db8"), *[F.concat(F.lit(":"), F.substring(digest, i, 4)) for i in range(1, 25, 4)]))
        .when(F.col("kind") == "iban", F.concat(F.substring(value, 1, 2), F.lpad((98 - remainder).cast("string"), 2, "0"), account))
        .when(F.col("kind") == "card", F.concat(digits, check.cast("string")))
        .when(F.col("kind") == "access_key", F.concat(F.lit("AKIA"), scrambled(F.substring(value, 5, 16))))
        .when(F.col("kind") == "credential", scrambled(value)))
    for kind, endings in GIVEN_NAME_ENDINGS.items():
        surrogate = (surrogate.when(F.col("kind") == kind, name(kind, F.col("attempt") + 2, endings))
                     .when(F.col("kind") == f"surname_{kind}", name(kind, F.col("attempt") + 3, SURNAME_ENDINGS[kind])))
    return F.when(F.col("kind").contains("male") & (value == F.upper(value)), F.upper(surrogate)).otherwise(surrogate)


def _distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``kind, value``; none is shared, and none is itself a value of the corpus."""
    originals = staged(values.distinct(), "private-values")
    left, done = originals.withColumn("attempt", F.lit(0)), None
    while True:
        drawn = left.withColumn("surrogate", _draw(key))
        first = F.row_number().over(Window.partitionBy("surrogate").orderBy("value", "kind")) == 1
        drawn = (drawn.withColumn("_first", first)
                 .join(originals.select(F.col("value").alias("surrogate"), F.lit(True).alias("_real")).distinct(), "surrogate", "left"))
        if done is not None:
            drawn = drawn.join(done.select("surrogate", F.lit(True).alias("_taken")), "surrogate", "left")
        else:
            drawn = drawn.withColumn("_taken", F.lit(None).cast("boolean"))
        drawn = staged(drawn.withColumn("_free", F.col("_first") & F.col("_real").isNull() & F.col("_taken").isNull()), "surrogates")
        good = drawn.where("_free").select("kind", "value", "surrogate")
        done = good if done is None else done.unionByName(good)
        left = drawn.where("not _free").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if left.isEmpty():
            return done


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``; other columns and all rows stay.

    The same ``key`` and corpus give the same surrogates. Null texts stay null. A column named ``n_replaced`` is overwritten.
    """
    # Columns go by their place until the end, so none can clash with those made here.
    docs = docs.drop("n_replaced")
    columns, docs = docs.columns, docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    text = F.col(f"c{columns.index('text')}")
    found = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    # Copies of a text share its replacements, so each distinct text is taken apart once.
    held = (docs.select(F.md5(text).alias("_text"), found.alias("_found")).where(F.size("_found") > 0)
            .groupBy("_text").agg(F.first("_found").alias("_found")))
    parts = staged(held.select("_text", F.explode(F.array_distinct(F.flatten(F.transform("_found", _parts)))).alias("_part"))
                   .select("_text", "_part.*"), "private-parts")
    surrogates = _distinct_surrogates(parts.select("kind", "value"), key)
    by_text = (parts.join(surrogates, ["kind", "value"]).groupBy("_text")
               .agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws("|", "kind", "value"), "surrogate"))).alias("_new")))

    def surrogate_of(part: Column) -> Column:
        return F.element_at("_new", F.concat_ws("|", part["kind"], part["value"]))

    def renewed(entity: Column) -> Column:
        title, label = F.regexp_extract(entity, rf"^{_TITLE}(?=\p{{Lu}})", 0), F.regexp_extract(entity, f"^{_LABEL}", 0)
        new = F.transform(_parts(entity), surrogate_of)
        between = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), _NAME, -1)
        names = F.array_join(F.transform(between, lambda initials, i: F.concat(
            _exchanged_initials(initials, key), F.coalesce(F.get(new, i), F.lit("")))), "")
        return F.when(title != "", F.concat(title, names)).otherwise(F.concat(label, F.array_join(new, " ")))

    # Names by their words; if a man and a woman share one, the first in the text counts.
    titled = F.filter(F.flatten(F.transform("_found", _parts)), lambda p: p["kind"].contains("male"))
    words = F.transform(titled, lambda p: p["value"])
    named = F.when(F.col("_new").isNotNull(), F.map_from_arrays(F.array_distinct(words), F.transform(
        F.array_distinct(words), lambda w: surrogate_of(F.get(titled, F.array_position(words, w).cast("int") - 1)))))

    def name_in(mention: Column) -> Column:
        return F.regexp_extract(mention, f"{_NAME}$", 0)

    def renamed(mention: Column) -> Column:
        initials = _exchanged_initials(F.regexp_extract(mention, f"^{_INITIALS}", 0), key)
        return F.coalesce(F.concat(initials, F.element_at("_named", name_in(mention))), mention, F.lit(""))

    def untitled(gap: Column) -> Column:
        """``text`` with surrogates for names without a title, and ``n``, their number."""
        mentions = F.regexp_extract_all(gap, F.lit(_MENTION), F.lit(0))
        renewed_gap = F.zip_with(F.split(gap, _MENTION, -1), mentions, lambda other, m: F.concat(other, renamed(m)))
        return F.struct(F.array_join(renewed_gap, "").alias("text"),
                        F.size(F.filter(mentions, lambda m: F.map_contains_key("_named", name_in(m)))).alias("n"))

    gaps = F.transform(F.split(text, PATTERN, -1), lambda gap: F.when(F.size("_named") > 0, untitled(gap)).otherwise(
        F.struct(gap.alias("text"), F.lit(0).alias("n"))))
    rebuilt = F.array_join(F.transform("_gaps", lambda gap, i: F.concat(
        gap["text"], F.when(i < F.size("_found"), renewed(F.get(F.col("_found"), i))).otherwise(""))), "")
    joined = (docs.select("*", F.md5(text).alias("_text")).join(by_text, "_text", "left")
              .withColumn("_found", F.when(F.col("_new").isNotNull(), found)).withColumn("_named", named)
              .withColumn("_gaps", F.when(F.col("_new").isNotNull(), gaps)))
    number = F.size("_found") + F.aggregate("_gaps", F.lit(0), lambda n, gap: n + gap["n"])
    unchanged = F.col("_new").isNull()
    renewed_text = F.when(unchanged, text).otherwise(rebuilt)
    return joined.select(*[renewed_text if n == "text" else F.col(f"c{i}") for i, n in enumerate(columns)],
                         F.when(unchanged, 0).otherwise(number)).toDF(*columns, "n_replaced")


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with surrogates for personal data; a published corpus needs a secret ``key``."""
    return replace_private_data(spark.read.parquet(f"{data_dir}/documents.parquet"), key).select("doc_id", "text", "n_replaced")
