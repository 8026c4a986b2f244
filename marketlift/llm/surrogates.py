"""Replace personal data by surrogates that keep its type, format and identity.

An entity gets the same surrogate wherever it occurs and however it is written, so texts
that speak of the same person still do. A person is known by a title; from then on each
word of the name stands for itself, so "Mrs Anna Smith", "Mrs. Smith" and a plain "Smith"
in the same text stay one person. Two entities never share a surrogate, and none equals an
entity of the corpus: the distinct entities are drawn anew until this holds. Surrogates
come from a keyed hash; without the key they cannot be traced back. Everything runs on
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlift.llm.quality_rules import STOP_WORDS
from marketlift.sources.store import Workspace

TITLES = {"f": "Mrs|Ms|Miss|Lady|Frau|Fräulein|Madame|Mademoiselle|Mme|Mlle|Señora|Señorita|Sra|Srta|Doña|Dra|Госпожа",
          "m": "Mr|Sir|Lord|Herrn?|Monsieur|Señor|Sr|Don|Господин",
          "": "Mx|Dr|Prof|Professor|Professorin|Doctor|Doktor|Docteur|Doctora|Profesora?|Rev|Доктор"}
# A word of a name, and initials before one.
NAME = r"\p{Lu}(?:[\p{L}\p{M}]|['’-](?=\p{Lu}))+"
INITIALS = r"(?:\p{Lu}\.[ \u00a0]?)*"
PARTICLES = r"(?:(?:van|von|vom|zu|zum|de|del|della|der|den|di|da|dos|du|la|le|las|los|ter|ten|bin|y|d['’]|l['’])[ \u00a0]?)*"
TITLE = rf"(?:(?:{'|'.join(TITLES.values())})\.?[ \u00a0]|M\.[ \u00a0])+"
PERSON = rf"(?<![\p{{L}}\p{{N}}]){TITLE}{PARTICLES}{INITIALS}{NAME}(?:[ \u00a0]{PARTICLES}{INITIALS}{NAME})*"
MENTION = rf"(?<![\p{{L}}\p{{N}}]){INITIALS}{NAME}"

# What may stand between two digits of a phone number, and what may not follow one.
GAP = r"(?:[ \u00a0]?\(|\)[ \u00a0-]?|[ \u00a0./-])?"
END = r"(?![\p{L}\p{N}]|-[\p{L}\p{N}])"
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
HEX = "[0-9A-Fa-f]{1,4}"
# All patterns begin where no letter or digit precedes.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "address": r"(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "long address": rf"(?=[A-Fa-f:]*\d)(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}}|(?:{HEX}:){{2,7}}:)(?![\p{{L}}\p{{N}}:])",
    # With a country code; North American; with a leading 0, but no date; Spanish.
    "phone": rf"\+1(?:{GAP}\d){{10}}(?!\d)|(?:\+|00)[1-9](?:{GAP}\d){{6,14}}(?!\d)"
             r"|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
             rf"|[2-9]\d{{2}}[2-9]\d{{6}}{END}"
             rf"|(?<![.,:/-])(?!\d\d?[./-]\d\d?[./-]\d{{4}})\(?0[1-9](?:{GAP}\d){{7,10}}{END}"
             rf"|[6-9]\d{{2}}(?: \d{{2}}){{3}}{END}|[67]\d{{2}} \d{{3}} \d{{3}}(?![ .,]?\d){END}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "secret": r"(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z0-9]{32,}(?![\p{L}\p{N}])",
    "number": r"(?:\d{4}[ -]){3}\d{4}(?!\d)|\d{4}[ -]\d{6}[ -]\d{5}(?!\d)|\d{3}-\d{2}-\d{4}(?!\d)|\d{13,19}(?!\d)",
}
ENTITY = r"(?<![\p{L}\p{N}])(?:" + "|".join(PATTERNS.values()) + ")"
# The start of a number that surrogates keep: country code and leading zeros.
KEPT = rf"^(?:(?:\+|00(?=.{{10}})){COUNTRY}|1(?=[ .-]\(?\d{{3}}\)?[ .-]))?[^\p{{L}}\p{{N}}]*0*"
SEPARATORS = " \u00a0.-()/"
# Names for surrogate persons, by script and gender; family names are built from syllables.
GIVEN = {
    ("latin", "f"): "Anna Clara Elena Emma Ines Julia Laura Lea Lina Maria Nora Paula Rosa Sara Sofia Vera",
    ("latin", "m"): "Adam Bruno David Emil Felix Hugo Jan Leo Luis Martin Max Noah Oscar Paul Simon Victor",
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга",
    ("cyrillic", "m"): "Антон Борис Виктор Егор Иван Максим Павел Юрий",
}
SYLLABLES = {"latin": "ba del fen gor hal kin lam mer nol par ros sen tam vel wes zor",
             "cyrillic": "бар вел гор дан кин лам мер нов пар рос сен там фед хар чер шел"}


def _number(digest: Column, at, below: int) -> Column:
    """A number below `below` from four hexadecimal digits of a digest, from place `at` on, cyclically."""
    start = (F.lit(at) * 4) % 128 + 1 if isinstance(at, int) else (at * 4) % 128 + 1
    return (F.conv(F.substr(digest, start, F.lit(4)), 16, 10).cast("int") % below).cast("int")


def _scrambled(text: Column, digest: Column) -> Column:
    """Every digit and letter replaced by another of its kind; other characters stay.

    Signs are counted from the end without separators, so the grouping makes no difference.
    """
    def sign(c: Column, i: Column) -> Column:
        at = F.length(F.translate(F.substr(text, i + 2), SEPARATORS, ""))
        letter = F.char(_number(digest, at, 26) + 97)
        return (F.when(c.rlike(r"\d"), _number(digest, at, 10).cast("string"))
                .when(c.rlike(r"\p{Lu}"), F.upper(letter)).when(c.rlike(r"\p{L}"), letter).otherwise(c))
    return F.array_join(F.transform(F.split(text, ""), sign), "")


def _is(entity: Column, kind: str) -> Column:
    return entity.rlike(f"^(?:{PATTERNS[kind]})$")


def identity(entity: Column) -> Column:
    """What all ways to write an entity have in common; its own identity is the same.

    Mail addresses in lower case, long network addresses in full, numbers without
    separators, country code and leading zeros.
    """
    groups = F.size(F.array_remove(F.split(entity, ":"), ""))
    full = F.rtrim(F.replace(F.lower(entity), F.lit("::"), F.concat(F.lit(":"), F.repeat(F.lit("0:"), 8 - groups))), F.lit(":"))
    return (F.when(entity.contains("@"), F.lower(entity)).when(entity.contains(":"), F.regexp_replace(full, r"\b0+(?=[0-9a-f])", ""))
            .when(_is(entity, "address"), entity)
            .otherwise(F.regexp_replace(F.regexp_replace(entity, KEPT, ""), r"[^\p{L}\p{N}]", "")))


def surrogate(entity: Column, key: str, draw) -> Column:
    """The surrogate of an entity other than a name for one draw of the keyed hash.

    Mail domains end in .example and network addresses begin with 240 to 255 or 2001:db8,
    so that none is in use. Phone numbers keep their country code.
    """
    kept = F.regexp_extract(entity, KEPT, 0)

    def of(digest: Column) -> Column:
        mail = F.concat(_scrambled(F.regexp_extract(entity, r"^[^@]+@[^.]+", 0), digest), F.lit(".example"))
        address = F.concat_ws(".", _number(digest, 0, 16) + 240, *[_number(digest, k, 256) for k in (1, 2, 3)])
        long = F.concat_ws(":", F.lit("2001:db8"), *[F.lower(F.hex(_number(digest, k, 65536))) for k in range(6)])
        return (F.when(entity.contains("@"), mail).when(entity.contains(":"), long).when(_is(entity, "address"), address)
                .otherwise(F.concat(kept, _scrambled(F.substr(entity, F.length(kept) + 1), digest))))

    # Passing the digest through a one-element array computes it once, not for every letter.
    digest = F.sha2(F.concat_ws("\0", F.lit(key), draw.cast("string"), identity(entity)), 512)
    return F.get(F.transform(F.array(digest), of), 0)


def _names(text: Column) -> Column:
    """The words of all titled names in a text, each once, as "<kind><tab><word in lower case>".

    The first of several words is a given name of kind f, m or g (either); others are family names, kind s.
    Function words count only where a name has no other.
    """
    def words(person: Column) -> Column:
        title = F.regexp_extract(person, f"^{TITLE}", 0)
        found = F.transform(F.regexp_extract_all(F.substr(person, F.length(title) + 1), F.lit(rf"(?<![\p{{L}}\p{{N}}]){NAME}"), F.lit(0)), F.lower)
        telling = F.filter(found, lambda w: ~w.isin(*dict.fromkeys(STOP_WORDS.split())))
        gender = (F.when(title.rlike(rf"(?:^| )(?:{TITLES['f']})\b"), "f")
                  .when(title.rlike(rf"(?:^| )(?:{TITLES['m']}|M\.)(?![\p{{L}}])"), "m").otherwise("g"))
        return F.get(F.transform(F.array(F.when(F.size(telling) > 0, telling).otherwise(found)), lambda all_: F.transform(
            all_, lambda w, i: F.concat(F.when((i == 0) & (F.size(all_) > 1), gender).otherwise("s"), F.lit("\t"), w))), 0)
    return F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), words)))


def _word(name: Column) -> Column:
    return F.substring_index(name, "\t", -1)


def _new_name(name: Column, key: str, draw: Column) -> Column:
    """A word for one from `_names`, fitting its kind and script; each further draw makes it a syllable longer."""
    cyrillic, kind = name.rlike(r"\p{IsCyrillic}"), F.substring(name, 1, 1)

    def of(digest: Column) -> Column:
        feminine = (kind == "f") | ((kind == "g") & (_number(digest, 31, 2) == 0))
        given = F.split(F.when(cyrillic & feminine, GIVEN["cyrillic", "f"]).when(cyrillic, GIVEN["cyrillic", "m"])
                        .when(feminine, GIVEN["latin", "f"]).otherwise(GIVEN["latin", "m"]), " ")
        syllables = F.split(F.when(cyrillic, SYLLABLES["cyrillic"]).otherwise(SYLLABLES["latin"]), " ")
        places = F.slice(F.sequence(F.lit(1), draw + 4), 1, F.when(kind == "s", draw + 4).otherwise(draw))
        start = F.array_join(F.transform(places, lambda k: F.get(syllables, _number(digest, k, 16))), "")
        return F.initcap(F.concat(start, F.when(kind == "s", "").otherwise(F.get(given, _number(digest, 0, 8)))))

    digest = F.sha2(F.concat_ws("\0", F.lit(key), draw.cast("string"), name), 512)
    return F.get(F.transform(F.array(digest), of), 0)


def _renamed(text: Column, names: Column, key: str) -> Column:
    """The text with every word that is a key of the map `names` replaced, and the initials before it."""
    def mention(found: Column) -> Column:
        initials = F.regexp_extract(found, f"^{INITIALS}(?={NAME}$)", 0)
        word = F.substr(found, F.length(initials) + 1)
        new = F.element_at(names, F.lower(word))

        def initial(c: Column) -> Column:
            # That of the given name if the text has it.
            known = F.get(F.filter(F.map_keys(names), lambda k: k.startswith(F.lower(c)) & (k != F.lower(word))), 0)
            drawn = F.char(_number(F.sha2(F.concat_ws("\0", F.lit(key), c), 512), 0, 26) + 65)
            return F.when(c.rlike(r"\p{Lu}"), F.coalesce(F.substring(F.element_at(names, known), 1, 1), drawn)).otherwise(c)

        return F.when(new.isNull(), found).otherwise(F.concat(
            F.array_join(F.transform(F.split(initials, ""), initial), ""),
            F.when(word == F.upper(word), F.upper(new)).otherwise(new)))

    return F.array_join(F.zip_with(F.split(text, MENTION), F.regexp_extract_all(text, F.lit(MENTION), F.lit(0)),
                                   lambda plain, found: F.concat(plain, F.when(found.isNull(), "").otherwise(mention(found)))), "")


def _entities(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def _identities(text: Column) -> Column:
    """All entities and names of a text by what draws are made for."""
    return F.array_distinct(F.concat(F.transform(_entities(text), identity), _names(text)))


def _redrawn(docs: DataFrame, text_col: str, key: str) -> DataFrame:
    """Entities whose first surrogate was taken, each with the draw that gave a free one."""
    work = Workspace(docs.sparkSession, "surrogates")
    known = work.write("entities", docs.select(F.explode(_identities(F.col(text_col))).alias("entity")).distinct())
    drawn, entity, draw = known.withColumn("draw", F.lit(0)), F.col("entity"), F.col("draw")
    new = F.when(entity.contains("\t"), F.lower(_new_name(entity, key, draw))).otherwise(surrogate(entity, key, draw))
    while True:
        given = work.write("drawn", drawn.withColumn("surrogate", new))
        # An entity of the corpus holds its own text; otherwise the first of several keeps the surrogate.
        claims = given.select("surrogate", "entity").union(known.select(_word(entity), F.lit("")).distinct())
        taken = (claims.groupBy("surrogate").agg(F.min("entity").alias("holder"), F.count("*").alias("n"))
                 .where("n > 1").select("surrogate", "holder"))
        losers = given.join(taken, "surrogate").where("entity <> holder").select("entity", F.lit(1).alias("again"))
        if losers.isEmpty():
            return given.where("draw > 0").select("entity", "draw")
        drawn = given.join(losers, "entity", "left").select(
            "entity", (F.col("draw") + F.coalesce("again", F.lit(0))).alias("draw"))


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The rows of docs with every entity in text_col replaced; all other columns stay.

    Entities are mail and network addresses, phone, card, account and social security
    numbers, keys of 32 or more letters and digits, and names that follow a title
    anywhere in the text, with or without it. Null and empty texts stay as they are,
    repeated rows too.
    """
    redrawn = _redrawn(docs, text_col, key)
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    if redrawn.isEmpty():
        rows = rows.withColumn("draws", F.lit(None).cast("map<string,int>"))
    else:
        # Rows with the same text need the same draws, so texts are the key, by their digest.
        rows = rows.withColumn("digest", F.sha2("text", 256))
        found = (rows.select("digest", F.explode(_identities(F.col("text"))).alias("entity")).distinct()
                 .join(redrawn, "entity").groupBy("digest")
                 .agg(F.map_from_entries(F.collect_list(F.struct("entity", "draw"))).alias("draws")))
        rows = rows.join(found, "digest", "left")

    def draw(entity: Column) -> Column:
        return F.coalesce(F.element_at("draws", entity), F.lit(0))

    # A word that is both a given and a family name in one text counts as what it was first.
    rows = rows.withColumn("names", _names(F.col("text"))).withColumn("words", F.transform("names", _word))
    rows = rows.withColumn("names", F.filter("names", lambda n, i: F.array_position("words", _word(n)) == i + 1))
    rows = rows.withColumn("names", F.map_from_arrays(
        F.transform("names", _word), F.transform("names", lambda n: _new_name(n, key, draw(n)))))
    text, names = F.col("text"), F.col("names")
    replaced = F.array_join(F.zip_with(F.split(text, ENTITY), _entities(text), lambda plain, entity: F.concat(
        F.when(F.size(names) > 0, _renamed(plain, names, key)).otherwise(plain),
        F.when(entity.isNull(), "").otherwise(surrogate(entity, key, draw(identity(entity)))))), "")
    changed = text.rlike(ENTITY) | (F.size(names) > 0)
    return rows.select("row", F.when(changed, replaced).otherwise(text).alias("text")).select(
        *[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
