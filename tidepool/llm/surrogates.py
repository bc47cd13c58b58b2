"""Personal data replaced by surrogates, with built-in SQL functions only.

Every detected value gets a replacement derived from a secret key: the same value always gets the same surrogate, so a
text still speaks of one person in two places, and two values never share one. A surrogate keeps the kind and format of
its value: phone numbers keep their country code and punctuation, card numbers their issuer digit and a valid check
digit, names the gender of their title, their script and their number of words. Candidates that collide with another
surrogate, or with a value that stands in the corpus, are drawn again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import staged

# Titles that show a person's gender, in the languages that the detector knows.
MALE_TITLES = ("Mr", "Mister", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Господин", "Κύριος")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία")
# Titles that leave it open.
OPEN_TITLES = ("Dr", "Doctor", "Prof", "Professor", "Доктор")

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
# Eight groups, or fewer around a double colon; a digit must be among them.
ADDRESS_6 = (r"(?<![0-9A-Za-z:])(?=[A-Fa-f:]*+[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
             r"|(?:[0-9A-Fa-f]{1,4}:){1,6}:(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![0-9A-Za-z:])")
PHONE = (r"\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
         r"|\+(?=(?:[ .()-]{0,2}[0-9]){7})[0-9]{1,3}[ .-]?(?:\(0\) ?)?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
         r"|\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])|(?<![0-9A-Za-z.-])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![0-9])"
         r"|(?<![0-9A-Za-z.+-])0[0-9](?:(?:[ .-][0-9]{2}){4}|[0-9]{1,3}[ /-][0-9]{5,8})(?![0-9])")
COUNTRY_CODE = r"^\+[0-9]{1,3}(?:[ .-]|(?=\())(?:\(0\))?"
CARD = r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|(?:[0-9]{4}[ -]){3}[0-9]{4})(?![0-9A-Za-z])"
SECRET_HEAD = r"(?:token|secret|password|api[_-]?key) ?[=:] ?[\"']?"
SECRET = r"(?<![A-Za-z])" + SECRET_HEAD + r"[A-Za-z0-9_-]{16,}"
TITLE = r"(?:(?:" + "|".join(sorted(MALE_TITLES + FEMALE_TITLES + OPEN_TITLES, key=len, reverse=True)) + r")\.?|M\.) "
# A word of a name, and what can stand before one: initials and words like "van der".
NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:['’]\p{Lu}\p{L}+|-\p{Lu}\p{L}+)*"
BEFORE_WORD = (r"(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|ten|ter|zu|al|bin|y) |[dl]['’]"
               r"|\p{Lu}\.(?:-\p{Lu}\.)* ?|\p{Lu} )*")
NAME = rf"(?<!\p{{L}}){TITLE}{BEFORE_WORD}{NAME_WORD}(?: (?!{TITLE}){BEFORE_WORD}{NAME_WORD})*"
MENTION = r"(?<!\p{L})" + NAME_WORD
PERSONAL = "|".join([EMAIL, SECRET, PHONE, ADDRESS, ADDRESS_6, CARD, NAME])

# Draws after which values of a fixed format may take a longer one: so many may stand in the corpus that none is free.
PATIENCE = 8

# Syllables of invented names by script, and the endings that mark their gender.
SYLLABLES = {
    "latin": "ba ca da fe ga he ji ka le ma ne po ra si ta vo".split(),
    "cyrillic": "ба ва да ге жи за ки ле ма не по ра си та фо ше".split(),
    "greek": "βα γα δε ζη θα κι λε μα νε πο ρα σι τα φο χε ψι".split(),
}
ENDINGS = {"latin": ("na", "ro"), "cyrillic": ("на", "р"), "greek": ("να", "ρος")}


def hash_number(digest: Column, place: Column, below: Column) -> Column:
    """A number under ``below`` from the two hex digits of a 512-bit digest that belong to ``place``."""
    pair = F.substr(digest, F.pmod(place * 2, F.lit(126)) + 1, F.lit(4))
    return F.pmod(F.conv(pair, 16, 10).cast("int"), below)


def same_classes(value: Column, digest: Column) -> Column:
    """``value`` with each digit and letter replaced by one of its class (hexadecimal ones too); the rest stays."""

    def other(char: Column, place: Column) -> Column:
        def pick(letters: str) -> Column:
            return F.substr(F.lit(letters), hash_number(digest, place, F.lit(len(letters))) + 1, F.lit(1))

        return (F.when(char.rlike("[0-9]"), pick("0123456789")).when(value.rlike("^[0-9a-f]+$"), pick("abcdef"))
                .when(char.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz"))
                .when(char.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def luhn_sum(digits: Column) -> Column:
    """The checksum of card numbers: 0 modulo 10 if the last digit is right."""

    def worth(char: Column, place: Column) -> Column:
        digit = char.cast("int")
        return F.when(place % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b) % 10


def invented_name(kind: Column, attempt: int, digest: Column) -> Column:
    def syllable(place: int) -> Column:
        index = hash_number(digest, F.lit(place), F.lit(16)) + 1
        return reduce(lambda rest, script: F.when(kind.contains(script), F.element_at(
            F.array(*map(F.lit, SYLLABLES[script])), index)).otherwise(rest), SYLLABLES, F.lit(""))

    ending = F.lit("")
    for script, (female, male) in ENDINGS.items():
        ending = (F.when(kind == f"given female {script}", female).when(kind == f"given male {script}", male)
                  .otherwise(ending))
    return F.initcap(F.concat(*[syllable(k) for k in range(3 + attempt)], ending))


def candidate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The surrogate that ``key`` gives a value at this attempt.

    Later attempts draw from ever more candidates, so that values whose format allows few surrogates get one too.
    """
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, F.lit(str(attempt))), 512)
    changed = same_classes(value, digest)
    more = F.left(digest, F.lit(attempt))
    email = F.concat(more, F.regexp_replace(changed, r"\.[^.@]*$", ""), F.lit(".example"))
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda k: (
        hash_number(digest, k, F.lit(254)) + 1).cast("string")), ".")
    groups = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(5)), lambda k: F.substr(digest, 4 * k + 1, F.lit(4))), ":")
    address_6 = F.concat(F.lit("2001:db8:"), groups)
    if attempt >= PATIENCE:
        octets = address_6
    leading = [(hash_number(digest, F.lit(k), F.lit(8)) + 2).cast("string") for k in (40, 41)]
    phone = F.when(F.length(value) == 10, F.concat(leading[0], F.substring(changed, 2, 2), leading[1],
                                                   F.substring(changed, 5, 6))).otherwise(changed)
    if attempt >= PATIENCE:
        phone = F.concat(phone, F.left(F.translate(digest, "abcdef", ""), F.lit(attempt - PATIENCE + 1)))
    body = F.concat(F.left(value, F.lit(1)), F.substr(changed, F.lit(2), F.length(value) - 2))
    check = F.pmod(10 - luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    card = F.concat(body, F.when(luhn_sum(value) == 0, check).otherwise(F.right(changed, F.lit(1))))
    return (F.when(kind == "email", email).when(kind == "address", octets).when(kind == "address 6", address_6)
            .when(kind == "phone", phone).when(kind == "card", card).when(kind == "secret", F.concat(changed, more)).otherwise(invented_name(kind, attempt, digest)))


def value_parts(surface: Column) -> Column:
    """What a detected string names: an array of kind and value, in the form that all its spellings share.

    A name has a part for each word, so a full name and the family name alone get matching surrogates.
    """
    digits = F.regexp_replace(surface, "[^0-9]", "")
    national = F.regexp_replace(F.regexp_replace(surface, COUNTRY_CODE, ""), "[^0-9]", "")
    words = F.regexp_extract_all(F.regexp_replace(surface, "^" + TITLE, ""), F.lit(NAME_WORD), F.lit(0))
    script = (F.when(words[0].rlike(r"^\p{IsCyrillic}"), "cyrillic").when(words[0].rlike(r"^\p{IsGreek}"), "greek")
              .otherwise("latin"))
    gender = (F.when(surface.rlike("^(?:" + "|".join(FEMALE_TITLES) + r")\.? "), "female")
              .when(surface.rlike("^(?:" + "|".join(OPEN_TITLES) + r")\.? "), "open").otherwise("male"))
    given, family = F.concat_ws(" ", F.lit("given"), gender, script), F.concat_ws(" ", F.lit("family"), script)

    def part(kind: Column | str, value: Column) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), value.alias("value"))

    return (F.when(surface.contains("@"), F.array(part("email", F.lower(surface))))
            .when(surface.rlike("^" + SECRET_HEAD), F.array(part("secret", F.regexp_replace(surface, "^" + SECRET_HEAD, ""))))
            .when(surface.rlike("^" + ADDRESS + "$"), F.array(part("address", surface)))
            .when(surface.rlike("^" + ADDRESS_6 + "$"), F.array(part("address 6", F.lower(surface))))
            .when(surface.rlike("^(?:" + CARD + ")$"), F.array(part("card", digits)))
            .when(surface.rlike("^[+(0-9]"), F.array(part("phone", F.right(national, F.lit(10)))))
            .otherwise(F.transform(words, lambda word, at: part(
                F.when((at == 0) & (F.size(words) > 1), given).otherwise(family), word))))


def written_like(surface: Column, values: Column) -> Column:
    """The surrogates in the format of the string that they replace."""
    digits = F.regexp_replace(surface, "[^0-9]", "")
    # The country code stays; digits that a longer surrogate adds come last.
    national = F.length(F.regexp_replace(F.regexp_replace(surface, COUNTRY_CODE, ""), "[^0-9]", ""))
    kept = F.when(surface.rlike("^(?:" + CARD + ")$"), 0).otherwise(F.length(digits) - F.least(national, F.lit(10)))
    filled = F.concat(F.left(digits, kept), values[0])
    place = F.transform(F.split(surface, ""), lambda char, at: F.when(
        char.rlike("[0-9]"), F.substr(filled, F.length(F.regexp_replace(F.left(surface, at + 1), "[^0-9]", "")), F.lit(1)))
        .otherwise(char))
    secret, title = (F.regexp_extract(surface, "^" + head, 0) for head in (SECRET_HEAD, TITLE))
    # Initials take letters of the new family name.
    gaps = F.transform(F.split(F.regexp_replace(surface, "^" + TITLE, ""), NAME_WORD, -1), lambda gap: F.regexp_replace(
        gap, F.lit(r"\p{Lu}"), F.upper(F.substring(F.element_at(values, -1), 3, 1))))
    name = F.array_join(F.zip_with(gaps, values, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    plain = surface.contains("@") | surface.rlike("^" + ADDRESS + "$|^" + ADDRESS_6 + "$")
    number = F.concat(F.array_join(place, ""), F.substr(filled, F.length(digits) + 1, F.length(filled)))
    return (F.when(plain, values[0]).when(surface.rlike("^[+(0-9]"), number)
            .when(secret != "", F.concat(secret, values[0])).otherwise(F.concat(title, name)))


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each row of ``values`` (kind, value), none used twice and none equal to a given value.

    Of values that draw the same candidate the first keeps it; the others draw again until all have one.
    """
    values = values.distinct().checkpoint()
    taken = values.select("kind", F.col("value").alias("surrogate"))
    done, waiting, attempt = None, values, 0
    while not waiting.isEmpty():
        drawn = waiting.withColumn("surrogate", candidate(F.col("kind"), F.col("value"), key, attempt))
        fair = (drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
                .join(taken, ["kind", "surrogate"], "left_anti").select("kind", "value", "surrogate").checkpoint())
        done = fair if done is None else done.unionByName(fair).checkpoint()
        taken = taken.unionByName(fair.select("kind", "surrogate"))
        waiting = waiting.join(fair, ["kind", "value"], "left_anti").checkpoint()
        attempt += 1
    return values.withColumn("surrogate", F.lit("")) if done is None else done


def replaced(text: Column, pattern: str, hits: Column, new: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``new(gap, hit)`` for each match of ``pattern`` and the gap before it; the last gap has a null hit."""
    return F.array_join(F.zip_with(F.split(text, pattern, -1), hits, new), "")


def replace_personal(documents: DataFrame, key: str) -> DataFrame:
    """The documents with all personal data in ``text`` replaced, every other column unchanged.

    ``documents`` needs a column text. Detected are e-mail and IP addresses, phone and card numbers, secrets after a
    word like ``token =``, and names after a title; the words of such a name are also replaced where they stand alone in
    the same document. Texts without any, null and empty ones included, stay as they are.
    Repeated rows and rows without an id are treated alike; an empty table gives no rows. Surrogates depend on the
    key and on which values the documents hold.
    """
    # One pass finds all values. Rows are numbered, so ids may repeat or be missing, and no column name can clash.
    rows = staged(documents.select(F.monotonically_increasing_id().alias("at"), F.struct("*").alias("row"), F.coalesce(
        F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)), F.array().cast("array<string>")).alias("hits")), "personal")
    found = rows.select("at", F.explode(F.array_distinct("hits")).alias("surface"))
    parts = found.select("surface").distinct().select("surface", F.posexplode(value_parts(F.col("surface")))).select(
        "surface", "pos", "col.*")
    drawn = parts.join(distinct_surrogates(parts.select("kind", "value"), key), ["kind", "value"])
    written = drawn.groupBy("surface").agg(F.array_sort(F.collect_list(F.struct("pos", "surrogate", "kind", "value"))).alias("new"))
    words = F.transform(F.filter("new", lambda part: part["kind"].rlike("^(?:given|family) ")),
                        lambda part: F.struct(part["value"].alias("surface"), part["surrogate"].alias("new")))
    whole = F.struct("surface", written_like(F.col("surface"), F.col("new.surrogate")).alias("new"))
    written = written.select("surface", F.concat(F.array(whole), words).alias("new"))
    changes = (found.join(written, "surface").select("at", F.inline("new")).groupBy("at", "surface").agg(F.min("new").alias("new"))
               .groupBy("at").agg(F.map_from_entries(F.collect_list(F.struct("surface", "new"))).alias("changes")))
    new, none = F.col("changes"), F.lit("")
    named = F.exists(F.map_keys(new), lambda key: key.rlike("^" + NAME_WORD + "$"))

    def mentions(gap: Column) -> Column:
        hits = F.regexp_extract_all(gap, F.lit(MENTION), F.lit(0))
        return F.when(named, replaced(gap, MENTION, hits, lambda rest, hit: F.concat(
            rest, F.coalesce(new[hit], hit, none)))).otherwise(gap)

    rewritten = replaced(F.col("row.text"), PERSONAL, F.col("hits"), lambda gap, hit: F.concat(
        mentions(gap), F.coalesce(new[hit], none)))
    changed = rows.filter(F.size("hits") > 0).join(changes, "at").withColumn("row", F.col("row").withField("text", rewritten))
    return rows.filter(F.size("hits") == 0).select("row.*").unionByName(changed.select("row.*"))
