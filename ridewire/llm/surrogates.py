"""Personal data replaced by consistent stand-ins.

E-mail and network addresses, phone, card and social security numbers, names
behind a title, and credentials are found by pattern.  Each distinct entity
gets a stand-in derived from a secret key: of the same kind, script and (for
given names) gender.  A number in two spellings or a person under two titles
is one entity, and its stand-in is written in the form found.  Given and
family names have stand-ins of their own, so relatives keep a common name.
All stand-ins are checked against each other and against the entities found,
so two people never merge and nobody is renamed to someone in the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewire.llm.common import stored

MALE_TITLES = "Mr|Herr|Monsieur|Señor|Господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа"
GIVEN_NAMES = {
    ("male", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leon", "Martin", "Oscar"],
    ("female", "latin"): ["Alice", "Berta", "Clara", "Diana", "Emma", "Flora", "Helena", "Ida", "Julia", "Laura", "Maria", "Olga"],
    ("male", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Захар", "Илья", "Кирилл", "Лев", "Максим", "Олег"],
    ("female", "cyrillic"): ["Анна", "Белла", "Вера", "Галина", "Дарья", "Ева", "Зоя", "Инна", "Кира", "Лидия", "Мария", "Ольга"],
}

LISTED_DRAWS = 3  # draws from the given names above before one is made up
FORM_DRAWS = 12  # draws in an entity's own form before its stand-in gets longer

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
ADDRESS = rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\w)"
PHONE = "|".join([
    r"(?:(?<!\w)\+\d{1,3}[ .-]?)?(?<!\d)\(\d{2,4}\)[ .-]?\d{3,4}[ .-]\d{3,4}(?!\d)",  # area code in brackets
    r"(?<!\w)\+\d{1,3}(?: ?\(0\))?(?:[ .-]?\d){6,13}(?!\d)",  # international
    # North American: 212-555-0100, with or without 1 in front
    *(rf"(?<![\w+]|\d[ .,:/-])(?:1{gap})?[2-9]\d\d{gap}[2-9]\d\d{gap}\d{{4}}(?!\w|[ .,:/-]\d)" for gap in ("-", r"\.", " ")),
    # with a leading zero: 030 1234567, 020 7946 0958, 01 23 45 67 89
    r"(?<![\w+]|[\w][.,:/-])0\d{1,4}(?:[ /-]\d{5,8}|(?:[ -]\d{3,4}){2}|(?<=\b0\d)(?:[ .-]\d{2}){4})(?!\w|[.,:/-]\d)",
])
COUNTRY = r"\A\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"  # calling codes
CARD = r"(?<![\w.-])[3-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
ACCESS_KEY = r"(?<!\w)AKIA[A-Z0-9]{16}(?!\w)"
SECRET = r"""(?<=(?i:password|passwd|token|secret|api_key)\s{0,2}[=:]\s{0,2}["']{0,1})(?=[_+/.-]*[A-Za-z0-9])[\w+/.-]{8,}"""
NAME = rf"(?<!\w)(?:{MALE_TITLES}|{FEMALE_TITLES})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?"
# an entity has a digit or @, or stands behind one of these
CUES = [*MALE_TITLES.split("|"), *FEMALE_TITLES.split("|"), "AKIA"]
SECRET_CUES = ["password", "passwd", "token", "secret", "api_key"]  # in any case
ENTITY = "|".join([EMAIL, ADDRESS, PHONE, CARD.replace(r"\1", "[ -]?"), SOCIAL, ACCESS_KEY, SECRET, NAME])


def _kind(value: Column) -> Column:
    """Kind of an entity, from its form."""
    kind = F.when(value.rlike(rf"\A(?:{EMAIL})\z"), "email").when(value.rlike(rf"\A(?:{NAME})\z"), "name")
    for name, pattern in (("address", ADDRESS), ("card", CARD), ("social", SOCIAL), ("phone", PHONE), ("access key", ACCESS_KEY)):
        kind = kind.when(value.rlike(rf"\A(?:{pattern})\z"), name)
    return kind.otherwise("secret")


def _draw(digest: Column, place: Column, most: int) -> Column:
    """The number from 0 to ``most`` - 1 that a hex digest holds at a place."""
    return (F.conv(F.substring(digest, (place * 3) % 125 + 1, F.lit(4)), 16, 10).cast("int") + place) % most


def _respell(value: Column, digest: Column) -> Column:
    """``value`` with other digits and letters in place of its own; hexadecimal text stays hexadecimal."""
    letters = F.when(value.rlike(r"\A[0-9a-f]+\z"), 6).otherwise(26)

    def other(c: Column, i: Column) -> Column:
        drawn = _draw(digest, i, 7800)  # a multiple of 6, 10 and 26
        return (F.when(c.rlike("[0-9]"), (drawn % 10).cast("string"))
                .when(c.rlike("[a-z]"), F.char(F.lit(97) + drawn % letters))
                .when(c.rlike("[A-Z]"), F.char(F.lit(65) + drawn % letters)).otherwise(c))

    return F.concat_ws("", F.transform(F.split(value, ""), other))


def _other_card(number: Column, digest: Column) -> Column:
    """A card number of the same issuer digit with a right check digit."""
    body = F.transform(F.sequence(F.lit(0), F.lit(14)), lambda i: F.when(i == 0, F.substring(number, 1, 1).cast("int")).otherwise(_draw(digest, i, 10)))
    doubled = F.transform(body, lambda d, i: F.when(i % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return F.concat(F.concat_ws("", F.transform(body, lambda d: d.cast("string"))), ((10 - total % 10) % 10).cast("string"))


def _made_up_name(name: Column, digest: Column, syllables: int) -> Column:
    """A name of open syllables in the script of ``name``."""
    def spelled(consonants: str, vowels: str) -> Column:
        return F.concat_ws("", F.transform(F.sequence(F.lit(0), F.lit(syllables - 1)), lambda i: F.concat(
            F.substring(F.lit(consonants), _draw(digest, i * 2, len(consonants)) + 1, F.lit(1)),
            F.substring(F.lit(vowels), _draw(digest, i * 2 + 1, len(vowels)) + 1, F.lit(1)))))

    return F.initcap(F.when(name.rlike(r"\p{IsCyrillic}"), spelled("бвгдклмнрст", "аеиоу")).otherwise(spelled("bdfgklmnrstv", "aeiou")))


def _other_given_name(name: Column, digest: Column, male: Column, attempt: Column) -> Column:
    """A given name of the same gender and script: a listed one at first, then one with a fitting ending."""
    cyrillic = name.rlike(r"\p{IsCyrillic}")
    ending = F.when(cyrillic, F.when(male, "н").otherwise("на")).otherwise(F.when(male, "n").otherwise("na"))
    given = F.concat(_made_up_name(name, digest, 3), ending)
    for (gender, script), names in GIVEN_NAMES.items():
        fits = (male == F.lit(gender == "male")) & (cyrillic == F.lit(script == "cyrillic")) & (attempt < LISTED_DRAWS)
        given = F.when(fits, F.element_at(F.array(*map(F.lit, names)), _draw(digest, F.lit(9), len(names)) + 1)).otherwise(given)
    return given


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _phone_number(value: Column) -> Column:
    """Calling code, if known, and digits of a phone number; North American numbers always have theirs."""
    country = F.regexp_extract(value, COUNTRY, 0)
    national = _digits(F.regexp_replace(value, rf"{COUNTRY}|\(0\)", ""))
    american = (country == "") & national.rlike(r"\A1?[2-9]\d{9}\z")
    return F.when(american, F.concat(F.lit("+1"), F.substring(national, -10, 10))).otherwise(F.concat(country, national))


def _mentions(values: DataFrame) -> DataFrame:
    """Each ``value`` with the ``entity`` it stands for; names also with ``given`` and its kind, if they have one."""
    value, kind, words = F.col("value"), F.col("kind"), F.split("value", " ")
    entity = (F.when(kind == "name", F.element_at(words, -1)).when(kind == "phone", _phone_number(value))
              .when(kind == "card", _digits(value)).when(kind == "email", F.lower(value)).otherwise(value))
    gender = F.when(value.rlike(rf"\A(?:{MALE_TITLES})\b"), "given, male").otherwise("given, female")
    return values.select("value", _kind(value).alias("kind")).select(
        "value", "kind", entity.alias("entity"), F.when((kind == "name") & (F.size(words) > 2), words[1]).alias("given"), gender.alias("given_kind"))


def _stand_in(key: str) -> Column:
    """The stand-in of ``entity``, of kind ``kind``, at its ``attempt``."""
    entity, kind, attempt = F.col("entity"), F.col("kind"), F.col("attempt")
    own = F.sha2(F.concat_ws("|", F.lit(key), kind, entity, attempt.cast("string")), 512)
    host = F.substring_index(entity, "@", -1)
    email = F.concat(_respell(F.substring_index(entity, "@", 1), own), F.lit("@"),
                     _respell(F.substring_index(host, ".", 1), F.sha2(F.concat(F.lit(key), host), 512)), F.lit(".example.com"))
    address = F.concat_ws(".", *((_draw(own, F.lit(i), 254) + 1).cast("string") for i in range(4)))
    country = F.regexp_extract(entity, COUNTRY, 0)
    national = F.substring(entity, F.length(country) + 1, F.length(entity))
    first = F.when(national.startswith("0"), "0").otherwise((_draw(own, F.lit(40), 8) + 2).cast("string"))
    phone = F.concat(country, first, _respell(F.substring(national, F.lit(2), F.length(national)), own))
    access = F.concat(F.lit("AKIA"), _respell(F.substring(entity, 5, 16), own))
    drawn = (F.when(kind == "email", email).when(kind == "address", address).when(kind == "phone", phone)
             .when(kind == "card", _other_card(entity, own)).when(kind == "name", _made_up_name(entity, own, 4))
             .when(kind.startswith("given"), _other_given_name(entity, own, kind == "given, male", attempt))
             .when(kind == "access key", access).otherwise(_respell(entity, own)))
    # forms with few members may run out; from then on the stand-in grows
    longer = F.greatest(attempt - FORM_DRAWS, F.lit(0))
    return F.concat(drawn, F.substring(own, F.lit(1), longer))


def stand_ins(entities: DataFrame, key: str) -> DataFrame:
    """A stand-in for each distinct ``kind`` and ``entity``, none of them shared or itself an entity.

    A stand-in that clashes is drawn again; of several entities with one
    stand-in, the first in order keeps it.  Only given names may become names
    that others have, as their family names differ.

    Returns ``kind``, ``entity`` and ``stand_in``.
    """
    drawn = entities.select("kind", "entity").distinct().withColumn("attempt", F.lit(0))
    drawn = stored(drawn.withColumn("stand_in", _stand_in(key)), "stand-ins")
    taken = drawn.where(~F.col("kind").startswith("given")).select(F.col("entity").alias("stand_in"), F.lit(True).alias("real")).distinct()
    while True:
        owners = drawn.groupBy("stand_in").agg(F.min("entity").alias("owner"))
        checked = drawn.join(owners, "stand_in").join(taken, "stand_in", "left")
        real = F.col("real").isNotNull() & ~F.col("kind").startswith("given")
        clash = (F.col("owner") != F.col("entity")) | (F.col("stand_in") == F.col("entity")) | real
        checked = stored(checked.select("kind", "entity", "attempt", "stand_in", clash.alias("clash")), "stand-ins")
        if checked.where("clash").isEmpty():
            return checked.select("kind", "entity", "stand_in")
        again = F.when(F.col("clash"), F.col("attempt") + 1).otherwise(F.col("attempt"))
        redrawn = checked.withColumn("attempt", again).withColumn(
            "stand_in", F.when(F.col("clash"), _stand_in(key)).otherwise(F.col("stand_in")))
        drawn = stored(redrawn.drop("clash"), "stand-ins")


def _written(value: Column, entity: Column, stand_in: Column, given: Column) -> Column:
    """A stand-in in the form of ``value``: its title, spacing of digits, or capitals."""
    start = F.length(F.regexp_extract(entity, COUNTRY, 0))
    digits = F.substring(stand_in, start + 1, F.length(entity) - start)

    def other(c: Column, i: Column) -> Column:
        place = F.length(digits) - F.length(_digits(F.substring(value, i + 2, F.length(value))))
        return F.when(c.rlike("[0-9]") & (place > 0), F.substring(digits, place, F.lit(1))).otherwise(c)

    number = F.concat(F.concat_ws("", F.transform(F.split(value, ""), other)), F.substring(stand_in, F.length(entity) + 1, F.length(stand_in)))
    return (F.when(F.col("kind") == "name", F.concat_ws(" ", F.substring_index(value, " ", 1), given, stand_in))
            .when(F.col("kind").isin("phone", "card"), number)
            .when((F.col("kind") == "email") & (value == F.upper(value)), F.upper(stand_in)).otherwise(stand_in))


def replacements(values: DataFrame, key: str) -> DataFrame:
    """``value`` and its ``replacement`` for each distinct value found in the texts."""
    mentions = stored(_mentions(values.select("value").distinct()), "mentions")
    given = mentions.where("given IS NOT NULL").select(F.col("given_kind").alias("kind"), F.col("given").alias("entity"))
    found = stand_ins(mentions.select("kind", "entity").unionByName(given), key)
    names = found.select(F.col("kind").alias("given_kind"), F.col("entity").alias("given"), F.col("stand_in").alias("other_given"))
    both = mentions.join(found, ["kind", "entity"]).join(names, ["given_kind", "given"], "left")
    return both.select("value", _written(F.col("value"), F.col("entity"), F.col("stand_in"), F.col("other_given")).alias("replacement"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Every document with its personal data replaced.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Null text stays
    null, repeated rows are treated alike and an empty table gives an empty
    result.  Keep ``key`` secret: with it, anyone can test a guess.

    Returns ``doc_id``, ``text`` and ``n_entities``, the number of places replaced.
    """
    likely = F.col("text").rlike("[0-9@]")
    for cue in CUES:
        likely |= F.col("text").contains(cue)
    for cue in SECRET_CUES:
        likely |= F.lower("text").contains(cue)
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    # equal texts share one look-up table, so a text copied often is looked up once
    inside = texts.select("content", F.explode(F.when(likely, found)).alias("value")).distinct()
    inside = stored(inside, "entities")
    tables = inside.join(replacements(inside, key), "value").groupBy("content").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "replacement"))).alias("table"))
    pieces = F.zip_with(F.split("text", ENTITY, -1), found, lambda part, value: F.concat(
        part, F.coalesce(F.try_element_at(F.col("table"), value), F.lit(""))))
    # the same plan at any size: the tables grow with the corpus
    joined = texts.join(stored(tables, "entity-tables").hint("merge"), "content", "left")
    return joined.select(
        "doc_id", F.when(F.col("table").isNull(), F.col("text")).otherwise(F.concat_ws("", pieces)).alias("text"),
        F.when(F.col("table").isNull(), 0).otherwise(F.regexp_count("text", F.lit(ENTITY))).alias("n_entities"))
