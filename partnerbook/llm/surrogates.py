"""Replace personal data by invented data of the same kind and form.

Found are e-mail addresses, phone numbers, network addresses, card numbers, hexadecimal
secrets and names of up to four words after a form of address, with all other mentions of these names in the
same document. Each distinct entity gets one surrogate for
the whole corpus, drawn with a secret key: the same person or number stays recognisable
as the same, in any of its written forms, and no two share a surrogate. Surrogates keep
the punctuation, length and letter case of what they replace, network addresses only their
notation; names keep gender and script.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from partnerbook.llm.columns import ROW, bound, packed, unpacked
from partnerbook.llm.components import stored

#: Forms of address by gender; those of professions tell none.
TITLES = {
    "man": "Mr Sir Herr Monsieur Señor Sr Господин".split(),
    "woman": "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа".split(),
    "person": "Dr Prof".split(),
}
#: A word of a name, with inner capitals, hyphens and apostrophes.
NAME = r"\p{Lu}[\p{L}\p{M}]*+(?:-\p{L}[\p{L}\p{M}]*+|['’]\p{Lu}[\p{L}\p{M}]*+)*+"


def _named(gender: str) -> str:
    """A form of address, as written or in capitals, and up to four words of a name."""
    titles = "|".join(t for title in TITLES[gender] for t in (title, title.upper()))
    return rf"(?<!\w)(?:{titles})\.? {NAME}(?: {NAME}){{0,3}}"


#: Kinds in the order in which they are told apart; each pattern starts only where no
#: longer run of the same characters could have started, so long texts take linear time.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+)+",
    "card": r"(?<![\w-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\w-]?\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
    r"|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
    # Without a country code: 555-123-4567, then numbers that start with a zero.
    r"|(?<![\w.+-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])"
    r"|(?<![\w.+-])(?:\(0\d{1,4}\) ?|0\d{1,4}[ -])\d{3,4}[ -]\d{3,4}(?![\w-])"
    r"|(?<![\w.+-])(?:\(0\d{2,4}\) ?|0\d{2,4}[ /-])\d{5,8}(?![\w-])"
    r"|(?<![\w.+-])0\d(?:[ .-]\d{2}){4}(?![\w-])",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "address6": r"(?<![\w:.])(?=[A-Fa-f:]{0,39}\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6}|(?:[0-9A-Fa-f]{1,4}:){1,7}:)(?!:?\w|\.\d)",
    "secret": r"(?<!\w)[0-9A-Fa-f]{32,64}+(?!\w)",
    "man": _named("man"),
    "woman": _named("woman"),
    "person": _named("person"),
}
#: Between a word and what is no word.
WORD_EDGE = r"(?<=[\p{L}\p{M}])(?![\p{L}\p{M}])|(?<![\p{L}\p{M}])(?=[\p{L}\p{M}])"
ANY = "(?U)(?:" + "|".join(PATTERNS.values()) + ")"
#: Syllables for invented names, by script, and endings by gender.
SYLLABLES = {
    "latin": "ba be da de fa fe ga ka ke la le ma me mi na ne no pa ra re ri ro sa se so ta te ti va ve vi za".split(),
    "cyrillic": "ба бе да де фа фе га ка ке ла ле ма ме ми на не но па ра ре ри ро са се со та те ти ва ве ви за".split(),
}
ENDINGS = {
    ("latin", "man"): "n",
    ("latin", "woman"): "lia",
    ("latin", "person"): "s",
    ("cyrillic", "man"): "н",
    ("cyrillic", "woman"): "лия",
    ("cyrillic", "person"): "с",
}
#: Draws after which a surrogate gets longer by one character or syllable, so that free ones never run out.
PATIENCE = 3


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``.

    Texts without personal data, empty and null ones included, stay as they are. The same
    ``key`` gives the same surrogates; without it they cannot be traced back. Repeated
    rows are treated alike. A column named ``n_replaced`` is replaced.
    """
    rows = packed(docs).select(
        ROW, F.xxhash64(ROW).alias("id"), F.xxhash64(F.lit(1), ROW).alias("id2")
    )
    text = F.col(ROW)["text"]
    entities = rows.select(
        "id", "id2", F.posexplode(F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("place", "entity")
    )
    entities = stored(entities.distinct().withColumn("kind", _kind(F.col("entity"))), "entities")
    parts = entities.select("entity", "kind", F.posexplode(_parts()).alias("part", "written"))
    parts = parts.distinct().withColumn("plain", _plain(F.col("kind"), F.col("written")))
    known = distinct_surrogates(parts.select("kind", "plain").distinct(), key)
    renamed = (
        parts.join(known, ["kind", "plain"])
        .groupBy("entity", "kind")
        .agg(F.sort_array(F.collect_list(F.struct("part", "written", "surrogate"))).alias("parts"))
        .select(
            "entity",
            _rewritten(F.col("entity"), F.col("parts")).alias("new"),
            F.when(F.col("kind").isin(*TITLES), F.col("parts")).alias("name"),
        )
    )
    changes = (
        entities.join(renamed, "entity")
        .groupBy("id", "id2")
        .agg(F.sort_array(F.collect_list(F.struct("place", "new", "name"))).alias("found"))
        .select("id", "id2", F.col("found")["new"].alias("new"), _names(F.col("found")).alias("names"))
    )
    named = F.size("names") > 0
    between = F.split(text, ANY, -1)
    renamed_between = F.when(named, F.transform(between, lambda piece: _with_names(piece, F.col("names")))).otherwise(between)
    changed = F.array_join(F.zip_with(renamed_between, F.concat("new", F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    mentions = F.when(named, F.aggregate(between, F.lit(0), lambda n, piece: n + _mentions(piece, F.col("names"))))
    fields = [
        F.when(F.col("new").isNotNull(), changed).otherwise(text).alias(name) if name == "text" else F.col(ROW)[name].alias(name)
        for name in docs.columns
    ]
    return unpacked(
        rows.join(changes, ["id", "id2"], "left").select(
            F.struct(*fields).alias(ROW), (F.coalesce(F.size("new"), F.lit(0)) + F.coalesce(mentions, F.lit(0))).alias("n_replaced")
        ),
        "n_replaced",
    )


def distinct_surrogates(known: DataFrame, key: str) -> DataFrame:
    """A surrogate for each (kind, plain), different from all others and from all originals.

    Where surrogates meet, all but one are drawn again until none do.
    """
    tried = known.withColumn("attempt", F.lit(0))
    originals = known.select("kind", F.col("plain").alias("surrogate"), F.lit(True).alias("taken"))
    while True:
        drawn = tried.withColumn("surrogate", _surrogate(key))
        rank = F.row_number().over(W.partitionBy("kind", "surrogate").orderBy("attempt", "plain"))
        checked = drawn.withColumn("rank", rank).join(originals, ["kind", "surrogate"], "left")
        again = (F.col("rank") > 1) | F.col("taken").isNotNull()
        checked = stored(
            checked.select("kind", "plain", "surrogate", "attempt", again.alias("again")), "surrogates"
        )
        if checked.where("again").isEmpty():
            return checked.select("kind", "plain", "surrogate")
        tried = checked.select("kind", "plain", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def _kind(entity: Column) -> Column:
    kind = F.lit("person")
    for name in reversed(list(PATTERNS)[:-1]):
        kind = F.when(entity.rlike(f"(?U)^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _parts() -> Column:
    """What of an entity gets a surrogate of its own: each run of letters in a name, else all of it.

    Initials stay, unless there is nothing else.
    """
    runs = F.regexp_extract_all(_name(F.col("entity")), F.lit(r"([\p{L}\p{M}]+)"), F.lit(1))
    longer = F.filter(runs, lambda run: F.length(run) > 1)
    words = F.when(F.size(longer) > 0, longer).otherwise(runs)
    return F.when(F.col("kind").isin(*TITLES), words).otherwise(F.array("entity"))


def _name(entity: Column) -> Column:
    """What follows the form of address."""
    return F.regexp_replace(entity, r"^[^ ]+ ", "")


def _names(found: Column) -> Column:
    """Surrogates by lower-case name; of a man and a woman with one name, the first counts."""
    parts = F.flatten(
        F.transform(
            F.filter(found, lambda e: e["name"].isNotNull()),
            # An initial is no mention wherever else the letter stands.
            lambda e: F.transform(
                F.filter(e["name"], lambda p: F.length(p["written"]) > 1), lambda p: F.struct(F.lower(p["written"]).alias("name"), e["place"].alias("place"), p["surrogate"].alias("surrogate"))
            ),
        )
    )
    firsts = bound(
        F.sort_array(parts),
        lambda all_: F.filter(all_, lambda p, i: (i == 0) | (F.get(all_, i - 1)["name"] != p["name"])),
    )
    return F.map_from_entries(F.transform(firsts, lambda p: F.struct(p["name"], p["surrogate"])))


def _is_name(word: Column, names: Column) -> Column:
    return word.rlike(r"^\p{Lu}") & F.map_contains_key(names, F.lower(word))


def _with_names(text: Column, names: Column) -> Column:
    """``text`` with the surrogates of all capitalised words that are among ``names``."""
    words = F.split(text, WORD_EDGE, -1)
    new = lambda word: F.when(_is_name(word, names), _cased(word, names[F.lower(word)])).otherwise(word)
    return F.array_join(F.transform(words, new), "")


def _mentions(text: Column, names: Column) -> Column:
    return F.size(F.filter(F.split(text, WORD_EDGE, -1), lambda word: _is_name(word, names)))


def _plain(kind: Column, written: Column) -> Column:
    """One form for all ways to write an entity: digits only, all groups, or lower case."""
    return (
        F.when(kind.isin("phone", "card"), F.regexp_replace(written, r"\D", ""))
        .when(kind == "address6", _all_groups(F.lower(written)))
        .otherwise(F.lower(written))
    )


def _all_groups(address: Column) -> Column:
    """An IPv6 address with its eight groups written out, without leading zeros."""

    def groups(side: int) -> Column:
        written = F.filter(F.split(F.coalesce(F.get(F.split(address, "::"), F.lit(side)), F.lit("")), ":"), lambda g: g != "")
        return F.transform(written, lambda g: F.regexp_replace(g, "^0+(?=.)", ""))

    left_out = F.greatest(8 - F.size(groups(0)) - F.size(groups(1)), F.lit(0))
    return F.array_join(F.concat(groups(0), F.array_repeat(F.lit("0"), left_out), groups(1)), ":")


def _surrogate(key: str) -> Column:
    """An invented plain form, drawn by the key, the entity and the number of attempts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", "plain", "attempt"), 512)

    def number(i: Column) -> Column:
        return F.conv(F.substring(digest, i % 63 * 2 + 1, F.lit(3)), 16, 10).cast("int")

    def drawn(letters: str) -> Column:
        return F.array_join(
            F.transform(
                F.split("plain", ""),
                lambda c, i: F.when(c.rlike("[0-9]"), F.substring(F.lit(letters[:10]), number(i) % 10 + 1, F.lit(1)))
                .when(c.rlike(r"\p{L}"), F.substring(F.lit(letters[10:]), number(i) % len(letters[10:]) + 1, F.lit(1)))
                .otherwise(c),
            ),
            "",
        )

    kind, digits, letters = F.col("kind"), "0123456789", "abcdefghijklmnopqrstuvwxyz"
    growth = F.floor(F.col("attempt") / PATIENCE).cast("int")
    more = lambda wanted: F.substring(F.translate(digest, digits + "abcdef", wanted), F.lit(90), growth)
    # The last label of a domain and the first digit of a number tell country and type.
    email = F.concat(more("abcdefghijklmnop"), F.regexp_replace(drawn(digits + letters), r"\.[^.]*$", ""), F.regexp_extract("plain", r"\.[^.]*$", 0))
    address = F.concat_ws(".", number(F.lit(0)) % 223 + 1, *[number(F.lit(i)) % 256 for i in (3, 6, 9)])
    # Groups of zeros stay, so that the address can be shortened where it was before.
    address6 = F.array_join(
        F.transform(
            F.split("plain", ":"),
            lambda group, i: F.when((group == "0") & (growth == 0), group).otherwise(
                F.concat(F.translate(F.substring(digest, i * 4 + 1, F.lit(1)), "0", "2"), F.substring(digest, i * 4 + 2, F.lit(3)))
            ),
        ),
        ":",
    )
    numeric = F.concat(
        F.substring("plain", 1, 1), F.substring(drawn(digits + letters), F.lit(2), F.length("plain")), more("0123456789012345")
    )
    script = F.when(F.col("plain").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    name = F.lit(None).cast("string")
    for (written_in, gender), ending in ENDINGS.items():
        table = F.array(*[F.lit(s) for s in SYLLABLES[written_in]])
        syllables = [F.get(table, number(F.lit(3 * i)) % len(SYLLABLES[written_in])) for i in range(16)]
        drawn_name = F.concat(F.array_join(F.slice(F.array(*syllables), F.lit(1), 4 + growth), ""), F.lit(ending))
        name = F.when((script == written_in) & (kind == gender), drawn_name).otherwise(name)
    return (
        F.when(kind == "email", email)
        .when(kind == "address", address)
        .when(kind == "address6", address6)
        .when(kind.isin("phone", "card"), numeric)
        .when(kind == "secret", F.concat(drawn(digits + "abcdef"), more(digits + "abcdef")))
        .otherwise(name)
    )


def _cased(written: Column, new: Column) -> Column:
    """``new`` in the letter case of ``written``."""
    return (
        F.when((written == F.upper(written)) & (written != F.lower(written)), F.upper(new))
        .when(written.rlike(r"^\p{Lu}[\p{L}\p{M}]*$"), F.initcap(new))
        .otherwise(new)
    )


def _rewritten(entity: Column, parts: Column) -> Column:
    """The entity with its parts' surrogates, written the way the parts were."""

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("digits"))

    def refilled(written: Column, new: Column) -> Column:
        return F.aggregate(
            F.split(written, ""),
            start,
            lambda s, c: F.when(
                c.rlike("[0-9]"),
                F.struct(
                    F.concat(s["text"], F.substring(new, s["digits"] + 1, F.lit(1))).alias("text"),
                    (s["digits"] + 1).alias("digits"),
                ),
            ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["digits"].alias("digits"))),
            # A longer surrogate ends with the digits left.
            lambda s: F.concat(s["text"], F.substring(new, s["digits"] + 1, F.length(new))),
        )

    def renamed(piece: Column) -> Column:
        own = F.get(F.filter(parts, lambda p: p["written"] == piece), F.lit(0))
        return F.coalesce(_cased(piece, own["surrogate"]), piece)

    whole = parts[0]
    numeric = whole["surrogate"].rlike("^[0-9]+$") & (F.size(parts) == 1)
    titles = "|".join(t for known in TITLES.values() for title in known for t in (title, title.upper()))
    name = F.array_join(F.transform(F.split(_name(entity), WORD_EDGE, -1), renamed), "")
    return (
        F.when(entity.rlike(rf"^(?:{titles})\.? "), F.concat(F.regexp_extract(entity, "^[^ ]+ ", 0), name))
        .when(numeric, refilled(whole["written"], whole["surrogate"]))
        .when(
            entity.contains("::"),
            _cased(entity, F.regexp_replace(whole["surrogate"], "^((?:[1-9a-f][0-9a-f]*:)*?)0(?::0)*(?::|$)", "$1:")),
        )
        .otherwise(_cased(whole["written"], whole["surrogate"]))
    )
