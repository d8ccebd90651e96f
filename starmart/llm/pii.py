"""Replace personal data and secrets in texts by surrogates.

E-mail addresses, phone numbers in international and national form, card, account (IBAN), social
security and passport numbers, birth dates, street addresses, IP addresses of both versions, access
tokens and names that follow a title or start with a common given name are found by pattern. Each gets
a surrogate of its own type, drawn from a keyed hash:
digits stay digits and letters stay letters of their script and case, punctuation stays in place, a
card or account number that passes its checksum still does, and a given name keeps its gender. One
value gets one surrogate wherever it occurs and however it is spaced, so references stay intact; two
values never share one, and no surrogate is another value found in the texts: what collides is drawn
again. Given and family names have surrogates of their own, so "John Smith" and "Mr Smith" stay one
family; a given name's surrogate may be the given name of somebody else. Birth dates all move by the same
number of days. All steps are DataFrame expressions; only the distinct values are ever compared.

A family name that stands alone, without title or given name, is not found.

Defined results: a text without findings, NULL or empty, is returned as it is, with 0 replacements;
other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmart.llm.batches import packed, stored

MALE, FEMALE = "Mr|Herr|Señor|Monsieur|Signor|г-н", "Mrs|Ms|Miss|Frau|Señora|Madame|Signora|г-жа"
TITLE = rf"(?:{MALE}|{FEMALE}|Dr|Doctor|Prof|Professor)\b\.? "
#: Common given names that are hardly ever other words.
MEN = ("Alexander|Andrew|Anthony|Antonio|Benjamin|Brian|Carlos|Charles|Christopher|Daniel|David|Donald|Edward|Eric|Francisco|Gary|George|"
       "Gregory|Hans|Henry|Jacob|James|Jason|Jeffrey|John|Jonathan|Joseph|Joshua|José|Juan|Kenneth|Kevin|Klaus|Larry|Luis|Matthew|Michael|"
       "Nicholas|Patrick|Paul|Peter|Pierre|Raymond|Richard|Robert|Ronald|Ryan|Samuel|Scott|Stephen|Steven|Thomas|Timothy|William|Wolfgang")
WOMEN = ("Alice|Amanda|Amy|Andrea|Angela|Anna|Barbara|Betty|Brenda|Carmen|Carol|Catherine|Christine|Cynthia|Deborah|Diane|Donna|Dorothy|"
         "Elizabeth|Emily|Emma|Helen|Isabel|Jane|Janet|Jennifer|Jessica|Julie|Karen|Katherine|Kathleen|Kimberly|Laura|Linda|Lisa|Margaret|"
         "Maria|Marie|Martha|Mary|Melissa|Michelle|Monika|Nancy|Nicole|Olivia|Pamela|Patricia|Rachel|Rebecca|Ruth|Sandra|Sarah|Sharon|Stephanie|Susan|Ursula")
ROADS = "Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd"
WORD = r"(?:Mc|Mac|\p{Lu}['’])?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
NAME = (rf"(?:{TITLE}{WORD}(?: {WORD})?|(?=\p{{Lu}}\p{{Ll}}+ \p{{Lu}})(?:{MEN}|{WOMEN}) "
        rf"(?!(?:{ROADS}|Bay|Church|College|County|Hospital|Island|Park|River|School|Square|University)\b){WORD})")
EMAIL = r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}])(?!\.\d)"
HEXTET = "[0-9A-Fa-f]{1,4}"
ADDRESS6 = rf"(?=[A-Fa-f:]*\d)(?:(?:{HEXTET}:){{7}}{HEXTET}|(?:{HEXTET}:){{1,7}}(?::{HEXTET}){{1,6}}|(?:{HEXTET}:){{1,7}}:)(?![\p{{L}}\p{{N}}])(?![:.][\p{{L}}\p{{N}}])"
TOKEN = r"(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:sk|ghp|xox[bp])[-_][A-Za-z0-9_-]{20,}|AKIA[0-9A-Z]{16})(?![\p{L}\p{N}])"
#: In one piece, or in groups of four; only the first groups may be letters alone, as words can follow.
ACCOUNT = r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=(?:[A-Z]{4} )?[A-Z]*\d)[A-Z0-9]{4}){1,6}(?: (?=[A-Z]*\d)[A-Z0-9]{1,3})?)(?![\p{L}\p{N}])"
CARD = r"\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])"
PHONE = r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\p{L}\p{N}])"
SOCIAL = r"\d{3}(?:-\d{2}-| \d{2} )\d{4}(?![\p{L}\p{N}])(?!-\d)"
#: With a trunk code of 0 and nine digits or more; dates are left alone.
NATIONAL = (r"(?!\d\d[./-]\d\d[./-]\d{4}(?!\d))(?=\(?0(?:[ ./)-]{0,2}\d){8})"
            r"(?:\(0\d{1,4}\) ?\d{2,8}|0\d{1,4}[ ./-]\d{2,8}|0\d{8,10})(?:[ ./-]\d{2,8}){0,4}(?![\p{L}\p{N}])")
STREET = rf"\d{{1,5}} (?:\p{{Lu}}\p{{Ll}}+ ){{1,3}}(?:{ROADS})(?![\p{{L}}\p{{N}}])"
#: What only the words before it tell from other numbers.
BIRTH = r"(?=\d)(?<=(?:[Bb]orn|[Bb]orn on|[Bb]irth|[Bb]irthday|DOB):? )(?:\d{4}-\d\d-\d\d|\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4})(?![\p{L}\p{N}])"
LOCAL = r"(?=\d)(?<=(?:[Tt]el|[Tt]elephone|[Pp]hone|[Mm]obile|[Ff]ax|[Cc]all)[.:]{0,2} )\d{3,4}[ -]?\d{3,4}(?![\p{L}\p{N}])"
PASSPORT = r"(?=[A-Z]{0,2}\d)(?<=[Pp]assport(?: no| number| nr)?[.:]{0,2} )[A-Z]{0,2}\d{6,9}(?![\p{L}\p{N}])"
#: Everything that is replaced. A find starts a word, so long runs of letters are tried once each.
FOUND = rf"(?<![\p{{L}}\p{{N}}._%+-])(?:{EMAIL}|{ADDRESS}|{ADDRESS6}|{TOKEN}|{ACCOUNT}|{CARD}|{SOCIAL}|{PHONE}|{NATIONAL}|{BIRTH}|{LOCAL}|{PASSPORT}|{STREET}|{NAME})"

#: Characters that replace one another.
CLASSES = [
    "0123456789", "aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâãäåæçèéêëìíîïðñòóôõö", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖ", "αβγδεζηθικλμνξοπρ", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
]
CAPITALS = ["0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
#: Given names by gender and script.
GIVEN = {
    ("male", False): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Karim", "Louis", "Marco", "Nils", "Oscar", "Pablo"],
    ("female", False): ["Anna", "Berta", "Clara", "Diana", "Elena", "Flora", "Greta", "Helen", "Irene", "Julia", "Karla", "Laura", "Maria", "Nina", "Olga", "Paula"],
    ("male", True): ["Андрей", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл"],
    ("female", True): ["Анна", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Мария", "Ольга"],
}


def _stream(*key: Column) -> Column:
    """256 hexadecimal digits drawn from a key."""
    return F.concat(*[F.sha2(F.concat_ws("\x1f", *key, F.lit(n)), 256) for n in range(4)])


def _draw(stream: Column, at: Column) -> Column:
    """Number ``at`` of the stream, 0 to 255."""
    return F.conv(F.substring(stream, (at % 128 * 2 + 1).cast("int"), F.lit(2)), 16, 10).cast("int")


def _pick(choices: Column, n: int, stream: Column, at: Column) -> Column:
    return F.substring(choices, (_draw(stream, at) % n + 1).cast("int"), F.lit(1))


def _scrambled(value: Column, stream: Column, classes: list[str] = CLASSES) -> Column:
    """``value`` with each character replaced by one of its class."""
    def one(c: Column, at: Column) -> Column:
        out = F.when(F.lit(False), c)
        for letters in classes:
            out = out.when(F.lit(letters).contains(c), _pick(F.lit(letters), len(letters), stream, at))
        return out.otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _luhn(digits: Column) -> Column:
    """Checksum of a card number: every second digit from the right doubled, the sum modulo 10."""
    def one(total: Column, d: Column) -> Column:
        n = d["d"].cast("int") * F.when(d["i"] % 2 == 1, 2).otherwise(1)
        return total + F.when(n > 9, n - 9).otherwise(n)

    numbered = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.alias("d"), i.alias("i")))
    return F.aggregate(numbered, F.lit(0), one) % 10


def _rest97(account: Column) -> Column:
    """A number modulo 97, its letters read as 10 to 35."""
    def one(rest: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(account, ""), F.lit(0), one)


def _kinds(found: DataFrame) -> DataFrame:
    """The parts of each ``value`` that get surrogates: given and family names apart, all else whole.

    A part has its number ``at``, the text before it ``lead``, its spelling ``said``, its type ``kind``
    and a ``canonical`` form, equal for all its spellings.
    """
    v = F.col("value")
    kind = (F.when(v.contains("@"), "email").when(v.rlike(f"^(?:{STREET})$"), "street").when(v.rlike(f"^(?:{NAME})$"), "name")
            .when(v.rlike(f"^(?:{ADDRESS})$"), "address").when(v.rlike(f"^(?:{ADDRESS6})$"), "address6").when(v.rlike(f"^(?:{TOKEN})$"), "token")
            .when(v.rlike(f"^(?:{ACCOUNT})$"), "account").when(v.rlike(f"^(?:{CARD})$"), "card").when(v.rlike(f"^(?:{SOCIAL})$"), "social")
            .when(v.rlike(r"^(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})$"), "birth").when(v.rlike(r"^[A-Z]{0,2}\d{6,9}$"), "passport").otherwise("phone"))
    title = F.regexp_extract(v, f"^({TITLE})", 1)
    names = F.split(F.expr("substring(value, length(title) + 1)"), " ")
    given = names[0]
    female = F.when(title.rlike(rf"^(?:{FEMALE})\b"), True).when(title.rlike(rf"^(?:{MALE})\b"), False).when(
        given.rlike(f"^(?:{WOMEN})$"), True).when(given.rlike(f"^(?:{MEN})$"), False).otherwise(given.rlike("[aа]$"))
    parts = F.transform(names, lambda n, i: F.struct(n.alias("said"), F.when(i == F.size(names) - 1, "family").when(female, "female").otherwise("male").alias("kind")))
    found = found.withColumn("kind", kind).withColumn("title", F.when(F.col("kind") == "name", title).otherwise(""))
    found = found.select("value", "title", F.posexplode(F.when(F.col("kind") == "name", parts).otherwise(F.array(F.struct(v.alias("said"), "kind")))).alias("at", "part"))
    said = F.col("part.said")
    canonical = (F.when(F.col("part.kind").isin("email", "address6"), F.lower(said))
                 .when(F.col("part.kind").isin("card", "phone", "social"), F.regexp_replace(said, "[^0-9]", ""))
                 .when(F.col("part.kind") == "account", F.replace(said, F.lit(" "), F.lit(""))).otherwise(said))
    return found.select("value", "at", F.when(F.col("at") == 0, F.col("title")).otherwise(" ").alias("lead"), "part.*", canonical.alias("canonical"))


def _given(stream: Column) -> Column:
    """A given name of the gender and script of ``canonical``: a known one at first, later one made of syllables."""
    out = F.when(F.lit(False), "")
    for (gender, cyrillic), names in GIVEN.items():
        consonants, vowels, end = ("бвгдзклмнпрст", "аеиоу", "н") if cyrillic else ("bdfgklmnprstv", "aeiou", "n")
        made = [_pick(F.lit(letters), len(letters), stream, F.lit(i)) for i, letters in enumerate([consonants, vowels, consonants, vowels, consonants, vowels])]
        made = F.concat(F.upper(made[0]), *made[1:], F.lit(end + ("аa"[not cyrillic] if gender == "female" else "")))
        right = (F.col("kind") == gender) & (F.col("canonical").rlike("^[А-Яа-я]") == F.lit(cyrillic))
        known = F.element_at(F.array(*map(F.lit, names)), _draw(stream, F.lit(0)) % len(names) + 1)
        out = out.when(right, F.when(F.col("attempt") < 3, known).otherwise(made))
    return out


def _drawn(values: DataFrame, key: str) -> DataFrame:
    """``values`` with a surrogate ``new`` for ``canonical`` of type ``kind``; another one for each ``attempt``."""
    secret, value, again = F.lit(key), F.col("canonical"), F.col("attempt").cast("string")
    label = F.regexp_replace(F.substring_index(value, "@", -1), r"\.[^.]*$", "")
    # columns of their own, as every character draws from them
    values = values.withColumns({"stream": _stream(secret, F.col("kind"), value, again), "label": label})
    values = values.withColumn("host", F.when(F.col("kind") == "email", _stream(secret, F.lit("host"), F.col("label"))))
    return values.withColumn("new", _surrogate(secret)).drop("stream", "label", "host")


def _surrogate(secret: Column) -> Column:
    value, again, stream = F.col("canonical"), F.col("attempt").cast("string"), F.col("stream")
    host = F.substring_index(value, "@", -1)  # one host stays one host
    email = F.concat(_scrambled(F.substring_index(value, "@", 1), stream), F.lit("@"), _scrambled(F.col("label"), F.col("host")),
                     F.regexp_extract(host, r"(\.[^.]*)$", 1))
    address = F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (_draw(stream, i) % F.when(i == 0, 223).otherwise(256) + F.when(i == 0, 1).otherwise(0)).cast("string")), ".")
    digits = _scrambled(value, stream)
    body = F.expr("left(canonical, length(canonical) - 1)")
    body = _scrambled(body, stream)
    checked = F.concat(body, ((10 - _luhn(F.concat(body, F.lit("0")))) % 10).cast("string"))
    card = F.when(_luhn(value) == 0, checked).otherwise(digits)
    phone = F.concat(F.substring(value, 1, 1), _scrambled(F.expr("substring(canonical, 2)"), stream))  # a country or trunk code stays
    country, own = F.substring(value, 1, 2), _scrambled(F.expr("substring(canonical, 5)"), stream, CAPITALS)
    check = F.lpad((98 - _rest97(F.concat(own, country, F.lit("00")))).cast("string"), 2, "0")
    account = F.concat(country, check, own)
    address6 = _scrambled(value, stream, ["0123456789", "abcdef"])
    street = F.concat(_scrambled(F.regexp_extract(value, r"^(.*) \S+$", 1), stream), F.lit(" "), F.substring_index(value, " ", -1))
    # one shift for all dates keeps them apart and in order
    days = (F.conv(F.substring(F.sha2(F.concat(secret, F.lit("birth")), 256), 1, 4), 16, 10).cast("int") % 3000 + 30)
    birth = F.lit(None).cast("string")
    for form in ("yyyy-MM-dd", "d.M.yyyy", "d/M/yyyy", "M/d/yyyy"):
        birth = F.coalesce(birth, F.date_format(F.date_sub(F.try_to_timestamp(value, F.lit(form)).cast("date"), days), form.replace("d.M", "dd.MM").replace("d/M", "dd/MM").replace("M/d", "MM/dd")))
    birth = F.coalesce(birth, digits)
    token = (F.when(value.rlike("^[0-9a-f]+$"), _scrambled(value, stream, ["0123456789abcdef"]))
             .when(value.rlike("^[0-9A-F]+$"), _scrambled(value, stream, ["0123456789ABCDEF"])).otherwise(digits))
    kind = F.col("kind")
    made = (F.when(kind == "email", email).when(kind == "address", address).when(kind == "card", card).when(kind == "phone", phone)
            .when(kind == "account", account).when(kind == "address6", address6).when(kind == "social", digits)
            .when(kind == "family", digits).when(kind.isin("male", "female"), _given(stream)).when(kind == "street", street)
            .when(kind == "birth", birth).when(kind == "passport", _scrambled(value, stream, CAPITALS)).otherwise(token))
    # where nearly all values of a form are taken, later attempts are longer
    more = F.when(kind.isin("family", "male", "female"), F.translate(again, "0123456789", "aeioulnrst")).otherwise(again)
    return F.concat(made, F.when((F.col("attempt") > 8) & (kind != "birth"), more).otherwise(""))


def surrogates(found: DataFrame, key: str) -> DataFrame:
    """``value`` and its ``surrogate`` for each distinct ``value`` of ``found``."""
    spark = found.sparkSession
    forms = stored(spark, _kinds(found.select("value").distinct()), "pii-forms")
    values = forms.select("kind", "canonical").distinct()
    drawn = stored(spark, _drawn(values.withColumn("attempt", F.lit(0)), key), "pii-drawn")
    same = W.partitionBy("kind", "new").orderBy("attempt", "canonical")
    given = F.col("kind").isin("male", "female", "birth")
    while True:
        real = values.where(~given).select("kind", F.col("canonical").alias("new"), F.lit(True).alias("real"))
        checked = drawn.withColumn("taken", F.row_number().over(same) > 1).join(real, ["kind", "new"], "left")
        again = F.when(F.col("kind") == "birth", False).otherwise(F.col("taken") | F.col("real").isNotNull() | (F.col("new") == F.col("canonical")))
        checked = stored(spark, checked.withColumn("again", again), "pii-checked")
        latest = checked.agg(F.max("attempt"), F.max("again")).first()
        if not latest[1]:
            break
        # only what collided is drawn again
        more = _drawn(checked.where("again").select("kind", "canonical", F.lit(latest[0] + 1).alias("attempt")), key)
        drawn = stored(spark, checked.where("NOT again").select("kind", "canonical", "attempt", "new").unionByName(more), "pii-drawn")
    # back into the spelling found: digits go where digits were, letters take the case of what they replace
    v, new = F.col("said"), F.col("new")
    digits = F.transform(F.split(v, ""), lambda c, i: F.when(c.rlike("[0-9A-Z]"), F.substring(new, F.length(F.regexp_replace(F.substring(v, F.lit(1), i + 1), "[^0-9A-Z]", "")), F.lit(1))).otherwise(c))
    cased = F.transform(F.split(v, ""), lambda c, i: F.when(c != F.lower(c), F.upper(F.substring(new, i + 1, F.lit(1)))).otherwise(F.substring(new, i + 1, F.lit(1))))
    whole = F.col("kind").isin("token", "address", "family", "male", "female", "street", "birth", "passport")
    spelt = F.when((F.col("attempt") > 8) | whole, new).when(F.col("kind").isin("email", "address6"), F.array_join(cased, "")).otherwise(F.array_join(digits, ""))
    parts = forms.join(drawn, ["kind", "canonical"]).groupBy("value").agg(F.sort_array(F.collect_list(F.struct("at", F.concat("lead", spelt).alias("new")))).alias("parts"))
    return parts.select("value", F.array_join("parts.new", "").alias("surrogate"))


def anonymized(docs: DataFrame, *, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """``docs`` with every find in ``text`` replaced, and their number in the column ``count``.

    ``key`` is the secret that surrogates are drawn from; the same key gives the same surrogates.
    """
    spark = docs.sparkSession
    said = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = docs.select(F.xxhash64(said, F.length(said)).alias("a"), F.hash(said).alias("b"),
                        F.regexp_extract_all(said, F.lit(f"({FOUND})"), F.lit(1)).alias("values")).where(F.size("values") > 0)
    # the finds of equal texts are equal, so a text is known by its hashes
    found = stored(spark, found.dropDuplicates(["a", "b"]), "pii-found")
    one = found.select("a", "b", F.posexplode("values").alias("at", "value"))
    new = one.join(surrogates(one, key), "value").groupBy("a", "b").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", "surrogate"))), lambda x: x["surrogate"]).alias("new"))
    kept = docs.drop(count)
    rows = packed(kept, a=F.xxhash64(said, F.length(said)), b=F.hash(said)).join(new, ["a", "b"], "left")
    pieces = F.split(F.col("row")[text].cast("string"), FOUND)
    rebuilt = F.array_join(F.transform(pieces, lambda p, i: F.concat(p, F.coalesce(F.get("new", i), F.lit("")))), "")
    changed = F.when(F.col("new").isNull(), F.col("row")[text]).otherwise(rebuilt)
    return rows.select(*[changed.alias(c) if c == text else F.col("row")[c].alias(c) for c in kept.columns],
                       F.when(F.col("new").isNull(), 0).otherwise(F.size("new")).cast("long").alias(count))
