"""Replacing personal data and secrets by keyed surrogates.

Patterns find e-mail addresses, telephone, card, account and social-security
numbers, network addresses, long hexadecimal or prefixed secrets, and names
after a form of address.  A name known from one place of a document is replaced
wherever that document uses it.  Each distinct entity of the corpus gets one surrogate
from a keyed digest, so the same entity reads the same in every document.  A
surrogate keeps what the original shows: digits stay digits, letters stay
letters of their script and case, punctuation stays in place, network addresses
stay valid, and a name keeps its form of address and an ending of its gender.

Two entities that drew the same surrogate, or an entity that drew another's
original, draw again until all differ; later draws may be longer, so that even
short addresses never run out of surrogates.

Null and empty texts pass through; rows without a ``doc_id`` are replaced too.
Input columns pass through; one named ``n_entities`` is replaced.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage
from quarry.sources.tables import load

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа"
MALE = "Mr|Herr|Monsieur|Señor|Sr|г-н"
EITHER = "Dr|Prof"
WORD = r"\p{Lu}\p{L}+"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"\b[0-9a-fA-F]{32,}\b|\b(?:AKIA|ghp_|sk-)[A-Za-z0-9]{16,}\b",
    "network": r"\b(?:\d{1,3}\.){3}\d{1,3}\b|(?<![\w:])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![\w:])"
               r"|(?<![\w:])(?=[a-fA-F:]*\d)(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6}(?![\w:])",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "number": r"\b\d{13,19}\b|\b\d{4}(?:[ -]\d{4}){3}\b|\b\d{4}[ -]\d{6}[ -]\d{5}\b|\b\d{3}-\d{2}-\d{4}\b"
              r"|(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}\b"
              r"|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}\b|\b\d{3}[ .-]\d{3}[ .-]\d{4}\b",
    "name": rf"\b(?:{FEMALE}|{MALE}|{EITHER})\.? {WORD}(?: {WORD})?",
}
ANY = "|".join(PATTERNS.values())
NAME_WORD = rf"(?<!\p{{L}}){WORD}"
# From this attempt on a surrogate may be longer than its original.
ROOMY = 4
ALPHABETS = {
    r"[a-z]": "abcdefghijklmnopqrstuvwxyz",
    r"\p{IsCyrillic}": "абвгдежзийклмнопрстуфхцчшщыэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
}
SYLLABLES = {
    "latin": "ba be bi bo da de di do fa fe fi ga ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro".split(),
    "cyrillic": "ба бе би бо да де ди до ва ве ви га ка ке ки ко ла ле ли ло ма ме ми мо на не ни но ра ре ри ро".split(),
}


def matches(text: Column, pattern: str = ANY) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def replace_matches(text: Column, pattern: str, new: Callable[[Column], Column], rest: Callable[[Column], Column]) -> Column:
    """``text`` with every match of ``pattern`` turned into ``new`` of it, and what lies between into ``rest`` of it."""
    return F.array_join(F.zip_with(
        F.split(text, pattern), F.transform(matches(text, pattern), new),
        lambda between, made: F.concat(rest(between), F.coalesce(made, F.lit("")))), "")


def kind_of(entity: Column) -> Column:
    out = F.lit("number")
    for kind in ("account", "network", "secret", "email", "name"):
        out = F.when(entity.rlike(f"^(?:{PATTERNS[kind]})$"), F.lit(kind)).otherwise(out)
    return out


def identity(kind: Column, entity: Column) -> Column:
    """What makes two spellings one entity: letters and digits in lower case, for names and addresses all of it."""
    whole = F.lower(entity)
    return F.when(kind.isin("name", "network"), whole).otherwise(F.regexp_replace(whole, r"[^\p{L}\p{N}]", ""))


def _drawn(seed: Column, i: Column) -> Column:
    """The ``i``-th number below 65,536 of the stream that a hexadecimal digest stands for."""
    return F.conv(F.substring(seed, F.pmod(i, F.lit(31)) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _one_of(choices: str | list[str], n: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in choices]), F.pmod(n, F.lit(len(choices))) + 1)


def surrogate(kind: Column, canonical: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity; a later attempt draws anew."""
    def digest(*what: Column) -> Column:
        return F.sha2(F.concat_ws("\x1f", F.lit(key), attempt.cast("string"), *what), 512)

    seed = digest(kind, canonical)

    def letter(i: Column) -> Column:
        c, n = F.substring(canonical, i, F.lit(1)), _drawn(seed, i)
        out = _one_of(ALPHABETS["[a-z]"], n)
        for script, alphabet in list(ALPHABETS.items())[1:]:
            out = F.when(c.rlike(script), _one_of(alphabet, n)).otherwise(out)
        out = F.when((kind == "secret") & c.rlike("[a-f]"), _one_of("abcdef", n)).otherwise(out)
        return F.when(c.rlike(r"\p{N}"), _one_of("0123456789", n)).otherwise(out)

    roomy = attempt >= ROOMY
    longer = F.when(roomy & (kind == "email"), attempt).otherwise(0)
    filled = F.array_join(F.transform(F.sequence(F.lit(1), F.length(canonical) + longer), letter), "")
    groups = F.transform(F.split(canonical, ":"), lambda part, i: F.when(part == "", part).otherwise(
        F.substring(seed, F.pmod(i, F.lit(31)) * 4 + 1, F.when(roomy, 4).otherwise(F.length(part)))))
    octets = F.transform(F.split(canonical, r"\."), lambda part, i: F.when(roomy, _drawn(seed, i) % 256).when(
        F.length(part) == 3, 100 + _drawn(seed, i) % 156).when(
        F.length(part) == 2, 10 + _drawn(seed, i) % 90).otherwise(_drawn(seed, i) % 10).cast("string"))

    words = F.split(canonical, " ")
    female = words[0].rlike(f"(?i)^(?:{FEMALE})\\.?$")

    def name(word: Column, i: Column) -> Column:
        own = digest(F.when(i == F.size(words) - 1, F.lit("family")).otherwise(F.lit("given")), word)
        plain, other = (F.concat(*[_one_of(SYLLABLES[s], _drawn(own, F.lit(k))) for k in range(4)], F.when(
            roomy, F.concat(*[_one_of(SYLLABLES[s], _drawn(own, F.lit(k))) for k in (4, 5)])).otherwise(""))
                        for s in ("latin", "cyrillic"))
        given = i < F.size(words) - 1
        plain = F.concat(plain, F.when(given & female, F.lit("na")).when(given, F.lit("n")).otherwise(F.lit("s")))
        other = F.concat(other, F.when(female, F.lit("на")).otherwise(F.lit("н")))
        return F.when(i == 0, word).otherwise(F.initcap(F.when(word.rlike(r"\p{IsCyrillic}"), other).otherwise(plain)))

    return F.when(kind == "name", F.array_join(F.transform(words, name), " ")).when(
        kind == "network", F.when(canonical.contains(":"), F.array_join(groups, ":")).otherwise(F.array_join(octets, "."))
    ).otherwise(filled)


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, canonical, surrogate)`` for distinct ``(kind, canonical)``, no two surrogates of a kind alike."""
    def draw(rows: DataFrame) -> DataFrame:
        return cut_lineage(rows.select("kind", "canonical", "attempt", surrogate(
            F.col("kind"), F.col("canonical"), F.col("attempt"), key).alias("surrogate")))

    drawn = draw(entities.withColumn("attempt", F.lit(0)))
    while True:
        shared = drawn.groupBy("kind", F.lower("surrogate").alias("taken")).agg(
            F.min("canonical").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1")
        originals = drawn.select("kind", F.col("canonical").alias("taken"))
        low = F.lower("surrogate")
        clash = drawn.withColumn("taken", low).join(shared, ["kind", "taken"]).where("canonical != owner").select(
            "kind", "canonical").union(drawn.withColumn("taken", low).join(originals, ["kind", "taken"], "left_semi").select(
                "kind", "canonical")).distinct()
        clash = cut_lineage(clash.withColumn("again", F.lit(1)))
        if clash.isEmpty():
            return drawn.drop("attempt")
        drawn = draw(drawn.join(clash, ["kind", "canonical"], "left").select(
            "kind", "canonical", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")))


def spelled(kind: Column, entity: Column, made: Column) -> Column:
    """A surrogate written like the entity: same punctuation and case."""
    def place(i: Column) -> Column:
        c = F.substring(entity, i, F.lit(1))
        at = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        new = F.substring(made, at, F.lit(1))
        return F.when(~c.rlike(r"[\p{L}\p{N}]"), c).when(c != F.lower(c), F.upper(new)).otherwise(new)

    title = F.regexp_extract(entity, r"^\S+ ", 0)
    letters = F.length(F.regexp_replace(entity, r"[^\p{L}\p{N}]", ""))
    beyond = F.substring(made, letters + 1, F.length(made))
    return F.when(kind == "network", made).when(
        kind == "name", F.concat(title, F.regexp_replace(made, r"^\S+ ", ""))).otherwise(
        F.concat(beyond, F.array_join(F.transform(F.sequence(F.lit(1), F.length(entity)), place), "")))


def with_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with entities in ``text`` replaced, and their number as ``n_entities``.

    Further mentions of a known name are replaced but not counted.  The key must not be empty, as anyone could then
    compute the surrogate of a guessed original.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    t = F.col(text)
    # Rows without an id are told apart by their text.
    row = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), t))
    found = docs.select(F.explode(F.array_distinct(matches(t))).alias("entity"), row.alias("_doc")).withColumn(
        "kind", kind_of(F.col("entity"))).withColumn("canonical", identity(F.col("kind"), F.col("entity")))
    found = cut_lineage(found)
    made = distinct_surrogates(found.select("kind", "canonical").distinct(), key)
    spellings = found.select("kind", "canonical", "entity").distinct().join(made, ["kind", "canonical"]).select(
        "kind", "entity", spelled(F.col("kind"), F.col("entity"), F.col("surrogate")).alias("new"))
    placed = found.select("_doc", "entity").distinct().join(spellings, "entity")
    # The words of a name, without the form of address, and what each becomes.
    words = F.slice(F.arrays_zip(F.split("entity", " ").alias("word"), F.split("new", " ").alias("new")), 2, 2)
    named = placed.where("kind = 'name'").select("_doc", F.inline(words)).groupBy("_doc", "word").agg(F.min("new").alias("new"))
    every = placed.select("_doc", "entity", "new", F.lit(False).alias("word")).union(
        named.select("_doc", "word", "new", F.lit(True)))
    entry = F.struct("entity", "new")
    of_doc = every.groupBy("_doc").agg(
        F.map_from_entries(F.collect_list(F.when(~F.col("word"), entry))).alias("_new"),
        F.map_from_entries(F.collect_list(F.when(F.col("word"), entry))).alias("_names"))

    def known_names(between: Column) -> Column:
        renamed = replace_matches(between, NAME_WORD, lambda w: F.coalesce(F.element_at("_names", w), w), lambda rest: rest)
        return F.when(F.size("_names") > 0, renamed).otherwise(between)

    has = F.col("_new").isNotNull()
    replaced = replace_matches(t, ANY, lambda m: F.element_at("_new", m), known_names)
    own = [F.when(has, replaced).otherwise(t).alias(c) if c == text else F.col(f"`{c}`")
           for c in docs.columns if c != "n_entities"]
    return docs.join(of_doc, row == F.col("_doc"), "left").select(
        *own, F.when(has, F.size(matches(t))).otherwise(0).alias("n_entities"))


def document_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced.

    The session setting ``spark.quarry.surrogate.key`` holds the secret key.
    Without it each run draws a key of its own, so surrogates agree within the
    run but not with those of other runs.
    """
    key = spark.conf.get("spark.quarry.surrogate.key", None) or secrets.token_hex(32)
    return with_surrogates(load(spark, tables_dir, "documents").select("doc_id", "text"), key)
