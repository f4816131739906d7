"""Replacing personal data and secrets with surrogates of the same kind.

Every distinct entity gets one surrogate, made from a secret key: letters
stand for letters and digits for digits, in the same format, with check digits
that fit; names follow a title's gender and the script they are written in.
People are known by a title or by the words around their full name.  An entity written in
several ways is one: numbers count by their digits, secrets without their
label, and people by given and family name.  Surrogates are checked
against each other and against all entities found, and made anew until all
differ, so who is the same and who is different stays visible.  All steps
are built-in column functions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.storage import stored

TITLES = {"neutral": ("Dr", "Prof", "Doctor", "Professor"),
          "male": ("Mr", "Herr", "Sr", "Señor", "Monsieur", "Господин"),
          "female": ("Mrs", "Ms", "Miss", "Frau", "Sra", "Señora", "Mme", "Madame", "Госпожа")}
_TITLE = "(?:" + "|".join(t for group in TITLES.values() for t in group) + r")\.?"
_NAMES = r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}+(?!\p{L})"
#: Words before or after a full name that tell a person; so does a titled person followed by "and".
INTRODUCED = ("name is", "named", "Dear", "Hello", "Hi", "signed", "regards,", "Sincerely,", "heiße", "namens", "appelle", "nommé",
              "nommée", "llamo", "llamado", "llamada", "зовут")
ACTING = ("said", "says", "wrote", "writes", "told", "asked", "replied", "answered", "explained", "lives", "works", "sagte", "schrieb",
          "wohnt", "fragte", "écrit", "habite", "répond", "dijo", "escribió", "vive", "сказал", "сказала", "написал", "написала")
_ACTING = f"(?:{'|'.join(ACTING)})(?!\\p{{L}})"
#: Kind and pattern of each entity; the first that fits decides.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}(?![\w-])",
    "secret": r"(?i:password|passwd|secret|token|api[_-]?key)\s?[=:]\s?[\"']?(?=[+/_-]*+[A-Za-z0-9])[A-Za-z0-9+/_-]{12,}+",
    "key": r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[0-9A-Z]{16}(?![A-Za-z0-9])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\d|\.\d)",
    "phone": r"\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{3,4}[ -]?\d{3,4}(?!\d)",
    "card": r"(?<![\d+])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}[A-Z0-9]{4}\d{7}[A-Z0-9]{0,16}(?![A-Za-z0-9])",
    "person": rf"(?<!\p{{L}})(?:{_TITLE} \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?|{_NAMES})",
}
#: In a text, a full name without a title needs one of these beside it.
IN_TEXT = PATTERNS | {"person": rf"(?<!\p{{L}})(?:{_TITLE} \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?|"
                      rf"(?={_NAMES})(?:(?<=(?:{'|'.join(INTRODUCED)}) )|(?<={_TITLE} \p{{Lu}}\p{{Ll}}{{1,20}}(?: \p{{Lu}}\p{{Ll}}{{1,20}})? and )"
                      rf"|(?={_NAMES} {_ACTING})){_NAMES})"}
ANY = "|".join(f"(?:{p})" for p in IN_TEXT.values()).replace(r"([ -]?)\d{4}\1\d{4}\1", r"(?<gap>[ -]?)\d{4}\k<gap>\d{4}\k<gap>")
#: Every entity holds one of these characters, a key's beginning, or a title or another word that tells a person; most texts do
#: not, and are searched no further.
HINT = rf"[0-9@=:]|AKIA|ASIA|(?<!\p{{L}})(?:(?:{'|'.join(INTRODUCED)}|{_TITLE}) \p{{Lu}}|(?<=\p{{Ll}} ){_ACTING})"
#: A secret's label and value; a person's title, given name if there is one, and family name.
LABELLED = r"^([A-Za-z_-]+\s?[=:]\s?[\"']?)(.*)$"
TITLED = rf"^({_TITLE} )?(?:(\p{{L}}+) )?(\p{{L}}+)$"
#: Names that are also months, colours or other common words; on their own they are names only where the words around them say so.
COMMON = ("April", "May", "June", "August", "Brown", "White", "Black", "Green", "Gray", "Grey", "Gold", "Silver", "Young", "Long", "Short",
          "Small", "Little", "Rich", "Wise", "Strong", "Sharp", "Price", "Bush", "Wood", "Woods", "Stone", "Hill", "Rivers", "Lake", "Snow",
          "Winter", "Summer", "King", "Church", "Bishop", "Pope", "Page", "Cook", "Baker", "Mark", "Grace", "Hope", "Faith", "Joy", "Rose",
          "Will", "Bill", "Art", "Klein", "Lang", "Weiß", "Schwarz", "König", "Sommer", "Petit", "Blanc", "Blanco", "Rico", "Rey")
#: A word that may repeat a name without its title.
NAME = (rf"(?<!\p{{L}})(?:(?!(?:{'|'.join(COMMON)})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}+(?!\p{{L}})|(?<!(?:in|on|since|until|from|last|next|im|en) )"
        rf"(?:{'|'.join(COMMON)})(?!\p{{L}})(?=$|['’]s|[.,;:!?)\n]| (?:and|or) | \p{{Lu}}| {_ACTING}))")
#: The country code at the beginning of a phone number's digits.
COUNTRY = r"^(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
GIVEN = {("latin", "neutral"): ("Alex", "Chris", "Jamie", "Kim", "Robin", "Sam", "Toni", "Jordan"),
         ("cyrillic", "neutral"): ("Саша", "Женя", "Валя", "Слава"),
         ("latin", "male"): ("Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Simon"),
         ("latin", "female"): ("Alice", "Clara", "Emma", "Helena", "Irene", "Julia", "Laura", "Nora", "Olivia", "Sofia"),
         ("cyrillic", "male"): ("Антон", "Борис", "Денис", "Иван", "Максим", "Олег", "Павел", "Роман"),
         ("cyrillic", "female"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Юлия")}
#: Beginnings and endings that make up family names.
FAMILY = {"latin": (("Al", "Bar", "Cal", "Dor", "Fen", "Gar", "Hal", "Kel", "Lan", "Mor", "Nor", "Sel", "Tor", "Wes"),
                    ("berg", "den", "der", "feld", "ler", "man", "mer", "ner", "sen", "ton", "vin", "well")),
          "cyrillic": (("Бел", "Вол", "Гор", "Дан", "Ком", "Лар", "Мор", "Ник", "Сор", "Тар"),
                       ("анко", "ейко", "енко", "ивко", "овко", "унко"))}


def _number(digest: Column, at: Column | int, below: int) -> Column:
    """A number drawn from the ``at``-th bytes of a hex digest."""
    place = F.lit(at) if isinstance(at, int) else at
    return (F.conv(F.substring(digest, place % 60 * 2 + 1, F.lit(4)), 16, 10).cast("int") % below).cast("int")


def _pick(items: tuple[str, ...], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, items)), number + 1)


def _same_format(value: Column, digest: Column) -> Column:
    """``value`` with other digits and letters; hexadecimal text stays hexadecimal."""
    hexadecimal = value.rlike("^[0-9a-f]+$")

    def other(char: Column, at: Column) -> Column:
        drawn = _number(digest, at, 2600)
        lower = F.when(hexadecimal, F.chr(drawn % 6 + 97)).otherwise(F.chr(drawn % 26 + 97))
        return (F.when(char.rlike("[0-9]"), (drawn % 10).cast("string")).when(char.rlike("[A-Z]"), F.chr(drawn % 26 + 65))
                .when(char.rlike("[\\p{Ll}]"), lower).when(char.rlike("[\\p{Lu}]"), F.upper(lower)).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _part(value: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(value, pattern, group)


def _script(name: Column) -> Column:
    return F.when(name.rlike(r"\p{IsCyrillic}$"), F.lit("cyrillic")).otherwise(F.lit("latin"))


def _family(value: Column, digest: Column, attempt: int) -> Column:
    """A made-up family name, longer in later attempts."""
    def made(first: tuple[str, ...], last: tuple[str, ...]) -> Column:
        return F.concat_ws("-", *[F.concat(_pick(first, _number(digest, 4 * n, len(first))), _pick(last, _number(digest, 4 * n + 2, len(last))))
                                  for n in range(attempt // 3 + 1)])

    return F.when(_script(value) == "cyrillic", made(*FAMILY["cyrillic"])).otherwise(made(*FAMILY["latin"]))


def _given(kind: Column, value: Column, digest: Column, attempt: int) -> Column:
    """A given name of the same gender and script, or several in later attempts."""
    out = F.lit(None).cast("string")
    for (script, gender), names in GIVEN.items():
        made = F.concat_ws("-", *[_pick(names, _number(digest, 2 * n, len(names))) for n in range(attempt + 1)])
        out = F.when((kind == gender) & (_script(value) == script), made).otherwise(out)
    return out


def _mod97(code: Column) -> Column:
    """The remainder by 97 of an account code read as a number, with A as 10 and so on."""
    def add(sum_: Column, char: Column) -> Column:
        return F.when(char.rlike("[0-9]"), sum_ * 10 + F.ascii(char) - 48).otherwise(sum_ * 100 + F.ascii(char) - 55) % 97

    return F.aggregate(F.split(code, ""), F.lit(0), add)


def _genuine(entity: Column) -> Column:
    """Whether the check digits of a card or account number fit; true for everything else."""
    return (F.when(entity.rlike(f"^(?:{PATTERNS['card']})$"), F.call_function("luhn_check", F.regexp_replace(entity, "[^0-9]", "")))
            .when(entity.rlike(f"^(?:{PATTERNS['account']})$"), _mod97(F.concat(F.substring(entity, 5, 30), F.substring(entity, 1, 4))) == 1)
            .otherwise(F.lit(True)))


def _with_check_digit(number: Column) -> Column:
    """A card number from all its digits but the last."""
    return F.concat(number, F.filter(F.array(*map(F.lit, "0123456789")), lambda digit: F.call_function("luhn_check", F.concat(number, digit)))[0])


def _surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """A made-up value of the same kind; later attempts make short ones longer, so there are always enough."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(attempt), kind, value), 512)
    # As the only item of an array, the digest is worked out once and not for every character.
    return F.transform(F.array(digest), lambda drawn: _drawn_from(drawn, kind, value, attempt))[0]


def _drawn_from(digest: Column, kind: Column, value: Column, attempt: int) -> Column:
    masked = _same_format(value, digest)
    longer = F.translate(F.substring(digest, 60, min(attempt // 3 * 2, 60)), "0123456789", "ghijklmnop")
    host = r"^.*@(.*\.)?[^.@]+\.[^.@]+$"
    email = F.concat(_part(masked, "^([^@]*)@", 1), longer, F.lit("@"), _part(masked, host, 1), F.lit("example."),
                     _pick(("com", "net", "org"), _number(digest, 50, 3)))
    octets = [_number(digest, at, 256).cast("string") for at in (0, 2, 4)]
    first = F.lit("10") if attempt < 4 else (_number(digest, 6, 14) + 240).cast("string")
    country = _part(value, COUNTRY, 1)
    phone = F.concat(country, F.substring(masked, F.length(country) + 1, F.lit(30)))
    if attempt < 4:
        phone = F.when(value.rlike(r"^1\d{10}$"), F.regexp_replace(phone, r"^(1\d{3})\d{3}", "$1555")).otherwise(phone)
    country_code, account = F.substring(value, 1, 2), F.substring(masked, 5, 40)
    return (F.when(kind == "email", email)
            .when(kind == "key", F.concat(F.substring(value, 1, 4), F.substring(masked, 5, 16)))
            .when(kind == "address", F.concat_ws(".", first, *octets)).when(kind == "phone", phone)
            .when(kind == "card", _with_check_digit(F.concat(F.substring(value, 1, 1), F.substring(masked, 2, 14))))
            .when(kind == "account", F.concat(country_code, F.lpad((98 - _mod97(F.concat(account, country_code, F.lit("00")))).cast("string"), 2, "0"), account))
            .when(kind == "person", _family(value, digest, attempt))
            .when(kind.isin(*TITLES), _given(kind, value, digest, attempt))
            .when(kind == "secret", F.concat(masked, longer)).otherwise(masked))


def _written_like(entity: Column, digits: Column) -> Column:
    """``digits`` with the blanks and signs that ``entity`` has between its own."""
    return F.array_join(F.zip_with(F.split(entity, "[0-9]", -1), F.concat(F.split(digits, ""), F.array(F.lit(""))),
                                   lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")


def _found(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ANY), F.lit(0))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(entity, surrogate, names)`` for the distinct values of the column ``entity``.

    No two entities share a surrogate, and none is itself an entity.  Entities
    that differ only in how they are written are the same and share one, each
    in its own format.  ``names`` has a person's names with their surrogates.
    """
    entity, kind = F.col("entity"), F.col("kind")
    found = F.coalesce(*[F.when(entity.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()], F.lit("other"))
    value = (F.when(kind == "email", F.lower(entity)).when(kind == "secret", _part(entity, LABELLED, 2))
             .when(kind.isin("phone", "card", "social"), F.regexp_replace(entity, "[^0-9]", ""))
             .when(kind == "person", _part(entity, TITLED, 3)).otherwise(entity))
    gender = F.lit("neutral")
    for sex in ("male", "female"):
        usual = F.col("given").isin(*[name for (_, of), names in GIVEN.items() if of == sex for name in names])
        gender = F.when(entity.rlike(f"^(?:{'|'.join(TITLES[sex])})\\.? ") | (usual & (gender == "neutral")), F.lit(sex)).otherwise(gender)
    named = (entities.distinct().withColumn("kind", found).withColumn("value", value)
             .withColumn("label", F.when(kind == "secret", _part(entity, LABELLED, 1)).when(kind == "person", _part(entity, TITLED, 1)))
             .withColumn("given", F.when(kind == "person", F.nullif(_part(entity, TITLED, 2), F.lit(""))))
             .withColumn("gender", F.when(F.col("given").isNotNull(), gender))
             .withColumn("kind", F.when((kind == "secret") & F.col("value").rlike(f"^{PATTERNS['key']}$"), F.lit("key")).otherwise(kind)))
    named = stored(named, "entities")
    given = named.where("given IS NOT NULL").select(F.col("gender").alias("kind"), F.col("given").alias("value"))
    waiting, done = named.select("kind", "value").union(given).distinct(), None
    known = named.select(entity.alias("surrogate")).union(waiting.select("value")).distinct()
    for attempt in count():
        made = waiting.withColumn("surrogate", _surrogate(kind, F.col("value"), key, attempt))
        free = made.join(known, "surrogate", "left_anti")
        free = free if done is None else free.join(done, "surrogate", "left_anti")
        won = stored(free.groupBy("surrogate").agg(F.min(F.struct("value", "kind")).alias("by"))
                     .select("by.kind", "by.value", "surrogate"), "surrogates")
        done = won if done is None else done.union(won)
        waiting = stored(waiting.join(won, ["kind", "value"], "left_anti"), "entities-left")
        if waiting.isEmpty():
            break
    firsts = done.where(kind.isin(*TITLES)).select(kind.alias("gender"), F.col("value").alias("given"), F.col("surrogate").alias("first"))
    new = F.col("surrogate")
    written = (F.when(kind.isin("phone", "card", "social"), _written_like(entity, new))
               .when(kind == "person", F.concat("label", F.coalesce(F.concat("first", F.lit(" ")), F.lit("")), new))
               .otherwise(F.concat(F.coalesce("label", F.lit("")), new)))
    names = F.when(kind == "person", F.filter(F.array(F.struct(F.col("value").alias("name"), new.alias("new")),
                                                      F.struct(F.col("given").alias("name"), F.col("first").alias("new"))),
                                              lambda n: n["name"].isNotNull())).otherwise(F.array())
    return (named.join(done, ["kind", "value"]).join(firsts, ["gender", "given"], "left")
            .select("entity", written.alias("surrogate"), names.alias("names")))


def _without_names(gap: Column) -> Column:
    """Text between entities with the names of the column ``names`` replaced."""
    words = F.concat(F.regexp_extract_all(gap, F.lit(NAME), F.lit(0)), F.array(F.lit("")))
    return F.array_join(F.zip_with(F.split(gap, NAME, -1), words, lambda rest, word: F.concat(
        rest, F.coalesce(F.element_at("names", word), word))), "")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced by its surrogate; other columns stay as they are.

    Whole texts are searched.  Names found with a title are also replaced where
    the same text repeats them without one.  Null and empty texts, and texts without an
    entity, are returned unchanged and are not shuffled.  The same entity has
    the same surrogate in all rows, and with the same ``key`` in later runs
    unless a new entity competes for it.
    """
    text = F.col("text")
    has = F.when(text.rlike(HINT), text.rlike(ANY)).otherwise(F.lit(False))
    rows = docs.where(has).select(F.struct(*docs.columns).alias("row"))
    rows = rows.withColumn("sha", F.sha2("row.text", 256))
    in_text = rows.select("sha", F.explode(F.array_distinct(_found(F.col("row.text")))).alias("entity")).distinct().where(_genuine(F.col("entity")))
    in_text = stored(in_text, "entities-by-text")
    pairs = in_text.join(surrogates(in_text.select("entity"), key), "entity")
    tables = pairs.groupBy("sha").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("table"),
                                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("all"))
    once = F.transform(F.array_distinct(F.col("all.name")), lambda name: F.element_at(F.filter("all", lambda n: n["name"] == name), 1))
    tables = tables.select("sha", "table", F.map_from_entries(once).alias("names"))
    gaps = F.split("row.text", ANY, -1)
    gaps = F.when(F.size("names") > 0, F.transform(gaps, _without_names)).otherwise(gaps)
    filled = F.zip_with(gaps, F.concat(_found(F.col("row.text")), F.array(F.lit(""))),
                        lambda gap, entity: F.concat(gap, F.coalesce(F.element_at("table", entity), entity)))
    changed = rows.join(tables, "sha", "left").select("row", F.array_join(filled, "").alias("new"))
    changed = changed.select(*[F.col("new").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
    return docs.where(~has).union(changed)
