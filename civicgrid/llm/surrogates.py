"""Replacement of personal data by keyed surrogates of the same kind.

E-mail addresses, IP addresses (v4 and v6), card, account, social security and
phone numbers, access keys, secret tokens and titled names are detected by pattern. All spellings of one entity get the
same surrogate everywhere, drawn by a keyed hash. Given and family names have
surrogates of their own, so "Mr John Reed", "Dr Reed" and "John Reed" stay one
person; names found with a title are replaced without one too in that text.
Phone numbers are told apart by their national digits. Names keep gender and
script, numbers their punctuation, card numbers a valid check digit if they
had one. Surrogates that two entities would share, or that are real entities
of the corpus, are drawn again until none is left.

Everything is a DataFrame expression. Only distinct entities are compared,
and only documents that hold personal data are joined with their surrogates.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.session import write_table

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora", "Г-жа", "Госпожа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Sr", "Señor", "Г-н", "Господин")
OTHER_TITLES = ("Dr", "Prof")
GIVEN_NAMES = {
    "latin female": ("Alice", "Clara", "Elena", "Irene", "Julia", "Laura", "Maria", "Nora"),
    "latin male": ("Adam", "Carl", "David", "Felix", "Hugo", "Leo", "Oscar", "Simon"),
    "latin other": ("Alex", "Charlie", "Kim", "Noa", "Robin", "Sam", "Sascha", "Toni"),
    "cyrillic female": ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"),
    "cyrillic male": ("Антон", "Борис", "Иван", "Кирилл", "Максим", "Олег", "Павел", "Роман"),
    "cyrillic other": ("Валя", "Женя", "Мика", "Паша", "Саша", "Слава", "Тоша", "Шура"),
}
NAME_SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "ve", "wi", "ma", "ru"),
    "cyrillic": ("ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ве", "ви", "ма", "ру"),
}

# Titles in capitals only count before names in capitals; "MS" and "SR" mean too much else.
CAPITAL_TITLES = ("MRS", "MR", "MISS", "FRAU", "HERR", "DR", "PROF")
ONE_TITLE = rf"(?:{'|'.join(FEMALE_TITLES + MALE_TITLES + OTHER_TITLES)})\.? "
CAPITAL_TITLE = rf"(?:{'|'.join(CAPITAL_TITLES)})\.? "
TITLE = rf"(?:(?:{ONE_TITLE})+|(?:{CAPITAL_TITLE})+)"
# A final "'s" is not part of the name.
NAME = r"\p{Lu}(?:\p{L}|(?!['’]s(?!\p{L}))['’-](?=\p{L}))+"
INITIALS = r"(?:\p{Lu}\.-?)+"
PARTICLES = r"(?:(?:van|von|vom|zu|zur|de|del|della|der|den|di|da|do|dos|du|la|le|ten|ter|af|al|el|bin|ibn) ){1,3}"
CAPITAL_NAME = r"\p{Lu}(?:\p{Lu}|['’-](?=\p{Lu}))+(?!\p{L})"
# The country code, as set apart or else as assigned, and a trunk zero: what a surrogate keeps of a phone number.
PHONE_START = r"^(?:\+(?:\d{1,3}(?=[ .()/-])|1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}))?\D*0?"
HEX = "[0-9A-Fa-f]{1,4}"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    # All eight groups, or fewer around "::" with a digit or a third colon, unlike names in program code.
    "ipv6": rf"(?<![\w:.])(?:(?:{HEX}:){{7}}{HEX}|(?=[A-Fa-f:]{{0,39}}\d|(?:(?:{HEX})?:){{3}})(?:{HEX}(?::{HEX}){{0,6}})?::(?:{HEX}(?::{HEX}){{0,6}})?)(?![\w:]|\.\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2}(?:(?: ?[0-9A-Z]{4}){1,5}(?: ?[0-9A-Z]{1,3})?| ?[0-9A-Z]{3})(?!\w)",
    "key": r"(?<!\w)(?:A(?:KIA|SIA)[0-9A-Z]{16}|gh[opsur]_[0-9A-Za-z]{30,251}|github_pat_\w{22,255}|sk-[0-9A-Za-z_-]{20,200}|xox[abprs]-[0-9A-Za-z-]{10,200}|AIza[\w-]{35})(?![\w-])",
    "number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w+-])(?:\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{5})(?![\w-])",
    "phone": r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}|\+\d(?:[ .()/-]{0,3}\d){7,14})(?!\w)",
    "secret": r"(?<!\w)(?=[A-Fa-f]{0,63}\d)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?!\w)",
    "name": rf"(?<!\w)(?:(?:{ONE_TITLE})+(?!{ONE_TITLE})(?:(?:{NAME}|{INITIALS}) )?(?:{PARTICLES})?{NAME}|(?:{CAPITAL_TITLE})+{CAPITAL_NAME}(?: {CAPITAL_NAME})?)",
}
ANY = "|".join(PATTERNS.values())
# A quick look at each text: nothing is found without a digit, an @, a colon before a letter or colon, a title, or the start of a key.
HINT = rf"[0-9@]|:[:A-Fa-f]|{'|'.join(FEMALE_TITLES + MALE_TITLES + OTHER_TITLES + CAPITAL_TITLES)}|gh[opsur]_|github_pat|sk-|xox|AKIA|ASIA|AIza"


def _kind(entity: Column) -> Column:
    kinds = [F.when(entity.rlike(rf"^(?:{p})$"), k) for k, p in PATTERNS.items()]
    return F.coalesce(*kinds, F.lit("name"))


def _all_groups(address: Column) -> Column:
    """An IPv6 address with all eight groups, without leading zeros."""
    halves = F.split(F.lower(address), "::")
    head, tail = (F.filter(F.split(F.coalesce(F.get(halves, F.lit(i)), F.lit("")), ":"), lambda g: g != "") for i in range(2))
    zeros = F.array_repeat(F.lit("0"), F.lit(8) - F.size(head) - F.size(tail))
    return F.concat_ws(":", F.transform(F.concat(head, zeros, tail), lambda g: F.regexp_replace(g, "^0+(?=.)", "")))


def _names(entity: Column) -> Column:
    """The family name without particles like "van der", after the given name or initials if there are any."""
    return F.split(F.regexp_replace(_untitled(entity), rf"(?<!\S){PARTICLES}", ""), " ")


def _untitled(entity: Column) -> Column:
    return F.regexp_replace(entity, f"^{TITLE}", "")


def _script(entity: Column) -> Column:
    return F.when(entity.rlike(r"\p{IsCyrillic}+$"), "cyrillic").otherwise("latin")


def _given_names(spelled: DataFrame) -> DataFrame:
    """The given names in ``spelled`` by ``script`` and ``name``, with an ``identity`` that holds the gender their titles agree on."""
    entity = F.col("entity")
    title = F.initcap(F.regexp_extract(entity, r"^([^ .]+)", 1))
    gender = F.when(title.isin(*FEMALE_TITLES), "female").when(title.isin(*MALE_TITLES), "male")
    names = spelled.where((F.col("kind") == "name") & (F.size(_names(entity)) == 2))
    given = names.select(_script(entity).alias("script"), F.lower(_names(entity)[0]).alias("name"), gender.alias("gender"))
    agreed = F.when(F.min("gender") == F.max("gender"), F.min("gender")).otherwise("other")
    return given.groupBy("script", "name").agg(agreed.alias("gender")).select("script", "name", F.concat_ws(" ", "script", "gender", "name").alias("identity"))


def _identity(kind: Column, entity: Column) -> Column:
    """What all spellings of an entity have in common."""
    digits = F.regexp_replace(entity, r"\D", "")
    family = F.lower(F.element_at(_names(entity), -1))
    return (
        F.when(kind.isin("card", "number"), digits)
        .when(kind == "iban", F.regexp_replace(entity, " ", ""))
        .when(kind == "key", entity)
        .when(kind == "ipv6", _all_groups(entity))
        .when(kind == "phone", F.regexp_replace(F.regexp_replace(entity, PHONE_START, ""), r"\D", ""))
        .when(kind == "name", F.concat_ws(" ", _script(entity), F.lit("other"), family))
        .otherwise(F.lower(entity))
    )


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a digit string; a valid number's is a multiple of 10."""
    places = F.sequence(F.lit(1), F.length(digits))

    def value(place: Column) -> Column:
        digit = digits.substr(place, F.lit(1)).cast("int")
        doubled = (F.length(digits) - place) % 2 == 1
        return F.when(doubled, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b)


def _draw(kind: Column, identity: Column, attempt: Column, key: str) -> Column:
    """A surrogate identity; each attempt gives another."""
    noise = F.sha2(F.concat_ws("|", F.lit(key), kind, identity, attempt.cast("string")), 512)

    def byte(place: Column) -> Column:
        return F.conv(noise.substr(F.pmod(place, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")

    def run(length: Column, one) -> Column:
        return F.concat_ws("", F.transform(F.sequence(F.lit(1), length), one))

    def letter(place: Column) -> Column:
        return F.char(F.lit(97) + byte(place) % 26)

    def like(text: Column, place: Column) -> Column:
        was = text.substr(place, F.lit(1))
        return F.when(was.rlike(r"\d"), (byte(place) % 10).cast("string")).when(was.rlike(r"\p{Lu}"), F.upper(letter(place))).when(was.rlike(r"\p{L}"), letter(place)).otherwise(was)

    def after(start: int) -> Column:
        return F.concat(identity.substr(1, start), run(F.length(identity) - start, lambda i: like(identity, i + start)))

    def digits(length: Column) -> Column:
        return run(length, lambda i: F.when(i == 1, 2 + byte(i) % 8).otherwise(byte(i) % 10).cast("string"))

    body = F.concat(identity.substr(1, 1), digits(F.length(identity) - 2))
    check = F.when(_luhn_sum(identity) % 10 == 0, F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10))).otherwise(byte(F.lit(0)) % 10)
    local = F.substring_index(identity, "@", 1)

    words = F.split(identity, " ")
    script = F.get(words, F.lit(0))
    given, family = F.lit(None).cast("string"), F.lit(None).cast("string")
    for group, names in GIVEN_NAMES.items():
        given = F.when(F.concat_ws(" ", script, F.get(words, F.lit(1))) == group, F.get(F.array(*map(F.lit, names)), byte(F.lit(0)) % len(names))).otherwise(given)
    for group, syllables in NAME_SYLLABLES.items():
        parts = F.array(*map(F.lit, syllables))
        family = F.when(script == group, run(attempt + 3, lambda i: F.get(parts, byte(i) % len(syllables)))).otherwise(family)
    start = F.concat_ws(" ", script, F.get(words, F.lit(1)))

    return (
        F.when(kind == "card", F.concat(body, check.cast("string")))
        .when(kind.isin("phone", "number"), digits(F.length(identity)))
        .when(kind == "iban", after(2))  # the country stays
        .when(kind == "key", after(4))  # and what tells the kind of key
        .when(kind == "email", F.concat(run(F.length(local), lambda i: like(local, i)), F.lit("@"), run(F.lit(8), lambda i: letter(i + 50)), F.lit(".example.com")))
        .when(kind == "ip", F.concat_ws(".", *[(1 + byte(F.lit(i)) % 254).cast("string") for i in range(4)]))
        .when(kind == "ipv6", F.concat_ws(":", F.lit("2001:db8"), *[F.concat(F.lit("a"), noise.substr(3 * i + 1, 3)) for i in range(6)]))
        .when(kind == "secret", noise.substr(F.lit(1), F.length(identity)))
        # Once the listed names are likely to be taken, a second name tells them apart.
        .when(kind == "given", F.concat_ws(" ", start, F.lower(given), F.when(attempt > 3, family)))
        .otherwise(F.concat_ws(" ", start, family))
    )


def _render(kind: Column, entity: Column, surrogate: Column, given: Column) -> Column:
    """The surrogate in the spelling of ``entity``: its punctuation, capitals and title."""
    kept = F.when(kind == "phone", F.regexp_extract(entity, PHONE_START, 0)).otherwise("")
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("text"))
    spelled = F.aggregate(
        F.split(entity.substr(F.length(kept) + 1, F.length(entity)), ""),
        start,
        lambda done, c: F.when(c.rlike(r"[\dA-Z]"), F.struct((done["at"] + 1).alias("at"), F.concat(done["text"], surrogate.substr(done["at"], F.lit(1))).alias("text")))
        .otherwise(F.struct(done["at"].alias("at"), F.concat(done["text"], c).alias("text"))),
        lambda done: done["text"],
    )
    names = F.concat_ws(" ", *[F.initcap(F.regexp_replace(n, r"^\S+ \S+ ", "")) for n in (given, surrogate)])
    capitals = (entity == F.upper(entity)) & (entity != F.lower(entity))
    titled = F.concat(F.regexp_extract(entity, f"^{TITLE}", 0), F.when(capitals, F.upper(names)).otherwise(names))
    return F.when(kind.isin("card", "phone", "number", "iban"), F.concat(kept, spelled)).when(kind == "name", titled).when(capitals, F.upper(surrogate)).otherwise(surrogate)


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entities`` (distinct ``kind`` and ``identity``) with a ``surrogate`` identity each.

    No two share one, and none is itself among the entities. Of those that
    clash, all but the first are drawn again.
    """
    kind, identity, surrogate = F.col("kind"), F.col("identity"), F.col("surrogate")
    state = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = write_table(state.withColumn("surrogate", _draw(kind, identity, F.col("attempt"), key)), "surrogates")
        shared = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("first"), F.count("*").alias("n")).where("n > 1")
        real = drawn.select("kind", identity.alias("surrogate"), F.lit(True).alias("real"))
        checked = drawn.join(shared, ["kind", "surrogate"], "left").join(real, ["kind", "surrogate"], "left")
        again = F.coalesce(F.col("real"), F.lit(False)) | F.coalesce(identity != F.col("first"), F.lit(False))
        state = write_table(checked.select("kind", "identity", (F.col("attempt") + again.cast("int")).alias("attempt"), again.alias("again")), "surrogates")
        if not state.where("again").limit(1).count():
            return drawn.select("kind", "identity", "surrogate")
        state = state.drop("again")


FEW_PLACES = 1 << 18


def session_key(spark: SparkSession) -> str:
    """The setting ``spark.civicgrid.surrogateKey``; without it a new secret, so that runs can't be linked."""
    return spark.conf.get("spark.civicgrid.surrogateKey", None) or secrets.token_hex(32)


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; null texts stay null.

    ``key`` decides the surrogates: keep it secret, and use the same one for
    tables that belong together. ``count_col`` names a column to add, the
    number of places replaced. All other columns are kept.
    """
    text = F.col(text_col)
    same = F.xxhash64(text)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    hits = docs.where(text.rlike(HINT)).select(same.alias("__text"), found.alias("entities")).where(F.size("entities") > 0)
    hits = write_table(hits, "personal-data")
    entity = F.col("entity")
    # A titled name is looked for without its title as well, whole and by family name.
    titled = F.col("entity").rlike(f"^{TITLE}")
    untitled = F.array_distinct(F.array(_untitled(entity), F.array_join(_names(entity), " "), F.element_at(_names(entity), -1)))
    inside = hits.select("__text", F.explode("entities").alias("entity"))
    inside = inside.select("__text", F.explode(F.when(titled, F.concat(F.array(entity), untitled)).otherwise(F.array(entity))).alias("entity")).distinct()
    spelled = inside.select("entity").distinct().withColumn("kind", _kind(entity))
    spelled = write_table(spelled.withColumn("identity", _identity(F.col("kind"), entity)), "personal-data-spellings")
    given = write_table(_given_names(spelled), "personal-data-given-names")
    entities = spelled.select("kind", "identity").distinct().union(given.select(F.lit("given"), "identity"))
    drawn = distinct_surrogates(entities, key)
    given = given.join(drawn.where("kind = 'given'"), "identity").select("script", "name", F.col("surrogate").alias("given"))
    has_given = (F.col("kind") == "name") & (F.size(_names(entity)) == 2)
    named = spelled.withColumn("script", F.when(has_given, _script(entity))).withColumn("name", F.when(has_given, F.lower(_names(entity)[0])))
    rendered = named.join(drawn, ["kind", "identity"]).join(given, ["script", "name"], "left")
    rendered = rendered.select("entity", "kind", _render(F.col("kind"), entity, F.col("surrogate"), F.col("given")).alias("surrogate"))
    bare = F.sort_array(F.collect_set(F.when((F.col("kind") == "name") & ~titled, entity)), asc=False)
    # Whole names come first, as they may begin with a family name.
    bare = F.concat(F.filter(bare, lambda n: n.contains(" ")), F.filter(bare, lambda n: ~n.contains(" ")))
    lookup = F.when(F.size(bare) > 0, F.concat(F.lit(rf"{ANY}|(?<![\p{{L}}\d_-])(?:"), F.replace(F.array_join(bare, "|"), F.lit("."), F.lit(r"\.")), F.lit(r")(?![\p{L}\d_@-])")))
    by_text = inside.join(rendered, "entity").groupBy("__text").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("__surrogates"), lookup.alias("__lookup")
    )
    by_text = write_table(by_text, "personal-data-texts")
    if (by_text.agg(F.sum(F.size("__surrogates"))).first()[0] or 0) <= FEW_PLACES:
        by_text = F.broadcast(by_text)

    pattern = F.coalesce(F.col("__lookup"), F.lit(ANY))
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    new = F.transform(found, lambda e: F.coalesce(F.element_at(F.col("__surrogates"), e), e))
    rebuilt = F.concat_ws("", F.flatten(F.zip_with(between, new, lambda part, one: F.array(part, F.coalesce(one, F.lit(""))))))
    joined = docs.withColumn("__text", same).join(by_text, "__text", "left")
    if count_col:
        joined = joined.withColumn(count_col, F.when(F.col("__surrogates").isNull(), 0).otherwise(F.size(found)))
    return joined.withColumn(text_col, F.when(F.col("__surrogates").isNull(), text).otherwise(rebuilt)).drop("__text", "__surrogates", "__lookup")
