"""Replace personal data by surrogates that keep its type, script, gender and format.

Each detected entity gets a replacement drawn from a keyed hash: a card number
becomes another number written alike, a name another name of the same gender and
script. Spellings that mean one entity, such as a phone number with other
punctuation, share a surrogate, so texts still refer to the same things. No two
entities share one and none equals an entity of the texts: candidates that clash
are drawn again.

Persons are found by a title or a common given name before their name. Given names
and surnames get surrogates of their own, which then replace these words throughout
the text: "Mr. John Smith", "John Smith" and "Smith" stay one person. Digits count
as a payment card only if their check digit is right, and so is their surrogate's.

Everything is built-in functions, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.streams import stored

#: Titles that announce a name, with the gender they tell.
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Sra", "Señora", "Госпожа")
MALE_TITLES = ("Mr", "Herr", "Sr", "Señor", "Monsieur", "Господин")
NEUTRAL_TITLES = ("Dr", "Prof")

#: Common given names that announce a surname; names that are also frequent words, such as Grace or Mark, aren't among them.
COMMON_NAMES = {
    "female": (
        "Alice", "Anna", "Anne", "Barbara", "Carla", "Carmen", "Caroline", "Catherine", "Claire", "Elena", "Elizabeth", "Emily",
        "Emma", "Eva", "Hannah", "Helen", "Isabel", "Jane", "Jennifer", "Julia", "Karen", "Laura", "Linda", "Lisa", "Lucy",
        "Margaret", "Maria", "Marie", "Mary", "Monika", "Nancy", "Nicole", "Olivia", "Patricia", "Sandra", "Sarah", "Sofia",
        "Sophie", "Susan", "Ursula", "Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"),
    "male": (
        "Alexander", "Andrew", "Anthony", "Antonio", "Benjamin", "Carlos", "Charles", "Christian", "Daniel", "David", "Edward",
        "Eric", "George", "Hans", "Henry", "James", "Jan", "Jean", "John", "Jorge", "Joseph", "Juan", "Kevin", "Klaus", "Louis",
        "Luis", "Martin", "Matthew", "Michael", "Miguel", "Nicolas", "Pablo", "Paul", "Pedro", "Peter", "Pierre", "Richard",
        "Robert", "Stefan", "Stephen", "Thomas", "Walter", "William", "Алексей", "Андрей", "Владимир", "Дмитрий", "Иван",
        "Михаил", "Николай", "Сергей"),
}

#: Parts from which surrogate names are built: a start, any number of middles, an ending.
NAME_STARTS = {
    "given latin": ("Al", "Ber", "Car", "Dan", "El", "Fel", "Gar", "Hel", "Jan", "Kar", "Lor", "Mar", "Nor", "Ros", "Sam", "Tor", "Val", "Wil"),
    "surname latin": (
        "Ad", "Al", "Bar", "Berg", "Brand", "Carl", "Dorn", "Eber", "Falk", "Gar", "Grim", "Hal", "Hart", "Holm", "Kel", "Lang",
        "Lind", "Mar", "Nor", "Oster", "Pal", "Ram", "Rosen", "Sand", "Stein", "Thorn", "Ul", "Var", "Wal", "West", "Wil", "Winter"),
    "given cyrillic": ("Ал", "Вал", "Вер", "Дар", "Зар", "Кар", "Лар", "Мар", "Рад", "Рем", "Сав", "Тим"),
    "surname cyrillic": ("Бел", "Вол", "Гор", "Дем", "Зар", "Кор", "Лаз", "Мак", "Нов", "Рад", "Сав", "Тар", "Фед", "Чер"),
}
NAME_MIDDLES = {
    "latin": ("al", "an", "ar", "el", "en", "er", "il", "in", "ir", "ol", "on", "or", "ul", "un", "ur"),
    "cyrillic": ("ав", "ал", "ар", "ен", "ер", "ил", "ин", "ов", "он", "ор", "ун"),
}
NAME_ENDS = {
    "female latin": ("a", "ella", "ena", "ia", "ina", "ine"),
    "male latin": ("ard", "ek", "in", "io", "ius", "on"),
    "neutral latin": ("ey", "is", "y"),
    "surname latin": (
        "beck", "berg", "by", "dale", "feld", "field", "ford", "gard", "hardt", "holt", "ley", "man", "mann", "mont", "ner", "sen",
        "shaw", "son", "stad", "stone", "ton", "wick", "wood", "worth"),
    "female cyrillic": ("а", "ена", "ина", "ия"),
    "male cyrillic": ("ан", "ей", "ий", "ин"),
    "neutral cyrillic": ("и", "ня", "ша"),
    "surname cyrillic": ("ев", "енко", "ин", "ов", "ский", "ук"),
    "female surname cyrillic": ("ева", "ина", "ова", "ская"),
}

_TITLES = "|".join((*FEMALE_TITLES, *MALE_TITLES, *NEUTRAL_TITLES))
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:\p{Lu}\p{Ll}+)?"
_WORDS = rf"{_WORD}(?:-{_WORD})*"
#: What counts as an entity, the first that fits: address, network address, secret, telephone, card or account, person.
EMAIL = r"[A-Za-z0-9._%+\-]{1,64}@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+"
IP = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\d.]*\d)"
SECRET = r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{32}|[0-9A-Fa-f]{64})(?![A-Za-z0-9])"
HEXADECIMAL = "^[0-9A-Fa-f]+$"
PHONE = r"\+\d{1,3}[ .\-]?\(?\d{2,4}\)?(?:[ .\-]?\d{2,4}){2,4}(?!\d)"
NUMBER = r"(?<!\d)(?:\d{3}-\d{2}-\d{4}|\d{4}(?:[ \-]?\d{4}){3}|\d{13,19})(?!\d)"
PERSON = (
    rf"(?<!\p{{L}})(?=\p{{Lu}})(?:(?:{_TITLES})\.? {_WORDS}(?: {_WORDS})?"
    rf"|(?:{'|'.join(name for names in COMMON_NAMES.values() for name in names)})(?:-{_WORD})* {_WORDS})(?!\p{{L}})")
_THINGS = "|".join((EMAIL, IP, SECRET, PHONE, NUMBER))
ENTITY = f"{_THINGS}|{PERSON}"
#: A single word that may be part of a name; one that runs into an address isn't.
NAME = rf"(?<!\p{{L}}){_WORD}(?![\p{{L}}\d])(?![\p{{L}}\d._%+\-]*+@)"
#: Every place where a replacement may stand, once the names in a text are known.
PLACE = f"{_THINGS}|{NAME}"

MAX_DRAWS = 40


def _kind(entity: Column) -> Column:
    return (
        F.when(entity.contains("@"), "email").when(entity.rlike(f"^(?:{IP})$"), "ip").when(entity.rlike(f"^(?:{SECRET})$"), "secret")
        .when(entity.startswith("+"), "phone").when(entity.rlike(r"^\d{3}-"), "number").when(entity.rlike(r"^\d"), "card")
        .otherwise("person")
    )


def _identity(kind: Column, entity: Column) -> Column:
    """What all spellings of an entity share: digits of numbers, lower case of addresses and hexadecimal secrets."""
    return (
        F.when(kind.isin("phone", "number", "card"), F.regexp_replace(entity, r"\D", "")).when(
            (kind == "email") | ((kind == "secret") & entity.rlike(HEXADECIMAL)), F.lower(entity)).otherwise(entity)
    )


def _check_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10, which is 0 for the numbers of payment cards."""
    worth = F.transform(
        F.split(F.reverse(digits), ""), lambda digit, place: F.coalesce(digit.try_cast("int"), F.lit(0)) * (place % 2 + 1))
    return F.aggregate(worth, F.lit(0), lambda total, value: total + F.when(value > 9, value - 9).otherwise(value)) % 10


def _entities(found: Column) -> Column:
    """``entity, kind, gender`` of what ``found`` stands for: a thing, or the words of a person's name."""
    kind = _kind(found)
    titled = [F.when(found.rlike(rf"^(?:{'|'.join(titles)})\b"), gender)
              for titles, gender in ((FEMALE_TITLES, "female"), (MALE_TITLES, "male"))]
    names = F.split(F.regexp_replace(found, rf"^(?:{_TITLES})\.? ", ""), " ")

    def words(part: Column, role: str) -> Column:
        return F.transform(F.split(part, "-"), lambda word: F.struct(
            word.alias("entity"), F.lit(role).alias("kind"),
            F.coalesce(*titled, *(F.when(word.isin(*known), gender) for gender, known in COMMON_NAMES.items())).alias("gender")))

    surname = words(F.element_at(names, -1), "surname")
    thing = F.array(F.struct(found.alias("entity"), kind.alias("kind"), F.lit(None).cast("string").alias("gender")))
    return F.when(kind != "person", thing).when(F.size(names) > 1, F.concat(words(names[0], "given"), surname)).otherwise(surname)


def _agreed(gender: str) -> Column:
    """The gender that all rows of a group tell, or NULL."""
    return F.when(F.min(gender) == F.max(gender), F.min(gender)).alias("gender")


def _name(seed: Column, draw: int) -> Column:
    """A name for ``identity``, of its script, role and gender; later draws build longer ones, of which there are more."""
    def pick(parts: tuple[str, ...], place: int) -> Column:
        number = F.conv(F.substring(seed, place, 4), 16, 10).cast("int")
        return F.element_at(F.array(*map(F.lit, parts)), number % len(parts) + 1)

    def built(start: str, end: str) -> Column:
        middles = NAME_MIDDLES[start.split()[-1]]
        longer = F.when(F.substring(seed, 1, 1) < "8", pick(middles, 2)).otherwise("")
        more = [pick(middles, 14 + 4 * k % 48) for k in range(draw // 2)]
        return F.concat(pick(NAME_STARTS[start], 6), longer, *more, pick(NAME_ENDS[end], 10))

    surname, cyrillic = F.col("kind") == "surname", F.col("identity").rlike(r"\p{IsCyrillic}")
    gender = F.coalesce("gender", F.lit("neutral"))
    return (
        F.when(surname & cyrillic & F.col("identity").rlike("(?:ва|на|ая)$"), built("surname cyrillic", "female surname cyrillic"))
        .when(surname & cyrillic, built("surname cyrillic", "surname cyrillic")).when(surname, built("surname latin", "surname latin"))
        .otherwise(F.coalesce(*(
            F.when((gender == told) & (cyrillic == (script == "cyrillic")), built(f"given {script}", f"{told} {script}"))
            for told in ("female", "male", "neutral") for script in ("latin", "cyrillic"))))
    )


def _draw(key: str, draw: int) -> Column:
    """A surrogate for ``identity``, in a plain form that ``_written`` fits to each spelling."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(draw)), "kind", "identity"), 256)
    digits = F.translate(seed, "abcdef", "172839")
    letters = F.translate(seed, "0123456789", "ghijklmnop")
    octets = [F.conv(F.substring(seed, 2 * k + 1, 2), 16, 10).cast("int") % 254 + 1 for k in range(4)]
    country = F.length(F.regexp_extract("entity", r"^\+(\d+)", 1))
    size = F.length("identity")
    kept = F.when(F.col("kind") == "phone", country).otherwise(F.lit(0))
    card = F.concat(F.substring("identity", 1, 1), F.substring(digits, F.lit(1), size - 2))
    top = F.regexp_extract("identity", r"(\.[^.]+)$", 1)
    prefix = F.regexp_extract("identity", "^(AKIA|gh[pousr]_)", 1)
    secret = F.when(prefix == "", F.substring(F.concat(seed, seed), 1, 64)).otherwise(
        F.when(prefix == "AKIA", F.upper(letters)).otherwise(letters))
    return (
        F.when(F.col("kind").isin("phone", "number"),
               F.concat(F.substring("identity", F.lit(1), kept), F.substring(digits, F.lit(1), size - kept)))
        .when(F.col("kind") == "card", F.concat(card, ((10 - _check_sum(F.concat(card, F.lit("0")))) % 10).cast("string")))
        .when(F.col("kind") == "email", F.concat(F.substring(letters, 1, 10), F.lit("@"), F.substring(letters, 11, 8), top))
        .when(F.col("kind") == "ip", F.concat_ws(".", *octets))
        .when(F.col("kind") == "secret", F.concat(prefix, F.substring(secret, F.lit(1), size - F.length(prefix))))
        .otherwise(_name(seed, draw))
    )


def _written(entity: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate as ``entity`` was written: digits in the same places, hexadecimal letters in its case."""
    places = F.regexp_replace(entity, r"\d", "%s")
    digits = [F.substring(surrogate, k, 1) for k in range(1, 25)]
    # Where a token mixes cases, its capitals keep their places.
    mixed = F.array_join(F.zip_with(
        F.split(surrogate, ""), F.split(entity, ""), lambda new, old: F.when(old.rlike("[A-F]"), F.upper(new)).otherwise(new)), "")
    hexadecimal = F.when(entity == F.lower(entity), surrogate).when(entity == F.upper(entity), F.upper(surrogate)).otherwise(mixed)
    return (
        F.when(kind.isin("phone", "number", "card"), F.call_function("format_string", places, *digits))
        .when((kind == "secret") & entity.rlike(HEXADECIMAL), hexadecimal).otherwise(surrogate)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity, kind, replacement`` for ``entities (entity, kind, gender)``; spellings of one entity share a surrogate.

    ``kind`` is ``email``, ``ip``, ``secret``, ``phone``, ``number``, ``card``, ``given`` or ``surname``.
    """
    known = stored(entities.groupBy("entity", "kind").agg(_agreed("gender")).withColumn(
        "identity", _identity(F.col("kind"), F.col("entity"))), "entities")
    waiting = known.groupBy("kind", "identity").agg(F.min("entity").alias("entity"), _agreed("gender"))
    taken = known.select("kind", F.col("identity").alias("surrogate")).distinct()
    settled = None
    for draw in range(MAX_DRAWS):
        # Of those that draw one surrogate the first keeps it, unless it is taken; the others draw again.
        drawn = stored(waiting.withColumn("surrogate", _draw(key, draw)), "drawn")
        winners = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity")).join(
            taken, ["kind", "surrogate"], "left_anti")
        won = stored(winners.select("kind", "identity", "surrogate"), "settled")
        settled = won if settled is None else settled.unionByName(won)
        waiting = drawn.drop("surrogate").join(won.select("kind", "identity"), ["kind", "identity"], "left_anti")
        if waiting.isEmpty():
            break
        taken = taken.unionByName(won.select("kind", "surrogate"))
    else:
        raise ValueError("too many entities of one format to give each a surrogate of its own")
    return known.join(settled, ["kind", "identity"]).select(
        "entity", "kind", _written(F.col("entity"), F.col("kind"), F.col("surrogate")).alias("replacement"))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and ``n_entities``, how many places were.

    ``key`` decides the surrogates: the same key and texts give the same ones.
    NULL texts stay NULL; empty texts and texts without entities stay as they are.
    Repeated rows are treated alike, a NULL ``doc_id`` doesn't matter, and other
    columns are kept, save for one named ``n_entities``, which is overwritten.
    A name written in several words counts as one place.
    """
    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    found = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ENTITY), 0))).alias("found")
    held = documents.select(row_key, found).select("row_key", F.inline(_entities(F.col("found")))).where(
        (F.col("kind") != "card") | (_check_sum(F.regexp_replace("entity", r"\D", "")) == 0))
    # A word that is a given name somewhere in a text is one throughout it.
    held = stored(held.groupBy("row_key", "entity").agg(F.min("kind").alias("kind"), _agreed("gender")), "occurrences")
    replacements = assign_surrogates(held, key)
    by_row = held.join(replacements, ["entity", "kind"]).groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "replacement"))).alias("new"))

    # Packed into one column, the columns of documents can't clash with those used here.
    packed = documents.select(row_key, F.struct("*").alias("row")).join(by_row.hint("merge"), "row_key", "left")
    old = F.col("row").getField("text")
    places, between = F.regexp_extract_all(old, F.lit(PLACE), 0), F.split(old, PLACE, -1)
    parts = F.arrays_zip(between.alias("before"), F.transform(
        places, lambda place: F.struct(place.alias("old"), F.element_at("new", place).alias("new"))).alias("place"))
    changed = packed.select("row", F.when(F.col("new").isNotNull(), parts).alias("parts"))
    text = F.array_join(F.transform("parts", lambda part: F.concat(
        part["before"], F.coalesce(part["place"]["new"], part["place"]["old"], F.lit("")))), "")

    def begins(part: Column, position: Column) -> Column:
        """Whether a replaced place begins here, not a further word of the name before it."""
        last = F.get("parts", position - 1)["place"]
        further = part["before"].isin(" ", "-") & last["new"].isNotNull() & last["old"].rlike(f"^{_WORD}$")
        return part["place"]["new"].isNotNull() & ~(part["place"]["old"].rlike(f"^{_WORD}$") & F.coalesce(further, F.lit(False)))

    count = F.when(F.col("parts").isNull(), 0).otherwise(F.size(F.filter("parts", begins)))
    columns = [F.coalesce(text, old).alias(c) if c == "text" else F.col("row").getField(c).alias(c)
               for c in documents.columns if c != "n_entities"]
    return changed.select(*columns, count.cast("int").alias("n_entities"))
