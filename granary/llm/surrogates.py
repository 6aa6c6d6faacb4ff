"""Replaces personal data and secrets by keyed surrogates of the same type and format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What may stand between two digits of a phone number.
_SPACE = r"[   ]"
_GAP = rf"(?:{_SPACE}?[(/‐-―-]{_SPACE}?|\){_SPACE}?[./-]?|{_SPACE}|[.])?"
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Numbers with a leading zero that are dates, decimals or parts of a number in groups of three are no phone numbers.
_NO_PHONE = (r"(?<![\p{L}\p{N}_])(?<!\d[.,/:-])(?!\d\d[./ -]\d\d[./ -]\d{4}(?!\d))"
             rf"(?:(?<!\d{_SPACE})|(?!\d{{3}}(?:{_SPACE}\d{{3}})+(?!{_SPACE}?\d)))")
_MAIL = r"\p{L}\p{M}\p{N}_"
_TITLES = (r"(?:(?:Mrs?|Ms|Miss|Mx|Drs?|Dra|Prof|Sra?|Srta|Mme|Mlle)\.?|M\.|Herrn?|Frau|Fräulein|Doktor|Professor(?:in)?|Doctora?|"
           r"Monsieur|Madame|Mademoiselle|Docteur|Professeure?|Señor(?:a|ita)?|Don|Doña|Profesora?|Господин|Госпожа)[  ]")
_NAME = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]+"
_PERSON = (rf"(?<!\p{{L}})(?:{_TITLES})+(?:\p{{Lu}}\. ?){{0,2}}{_NAME}"
           rf"(?:(?: (?:von|van|der|den|de|del|la|du|di|da|zu|y))*(?:[ -]|(?: \p{{Lu}}\.)+ ){_NAME}){{0,3}}")

# Kind: what to detect, and how to split it into a head to keep, a body to replace and a tail to keep.
# Heads keep what says the type: a country, an issuer. No surrogate reads as one of an earlier kind.
KINDS: dict[str, tuple[str, str]] = {
    "email": (rf"(?<![{_MAIL}.+-])[{_MAIL}.+-]+@(?!\.)[{_MAIL}.-]*[{_MAIL}-]\.\p{{L}}{{2,}}", r"^()(.*)(\.\p{L}+)$"),
    "secret": (r"(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?[^\s\"']{6,}",
               r"^(.*?[:=]\s*[\"']?)([^\s\"']+)()$"),
    "access_key": (r"(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])", r"^(....)(.*)()$"),
    "ip": (r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)", r"^()(.*)()$"),
    "social_security": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", r"^()(.*)()$"),
    "phone": (rf"(?<![\p{{L}}\p{{N}}])\+(?:1(?:{_GAP}\d){{10}}|\(?\d(?:{_GAP}\d){{6,14}})(?!\d)", rf"^(\+{_COUNTRY}?)(.*)()$"),
    "trunk_phone": (rf"{_NO_PHONE}0\)?\d(?:{_GAP}\d){{6,14}}(?!\d)", r"^(0)(.*)()$"),
    "local_phone": (r"(?<![\d(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)", r"^(\(?\d)(.*)()$"),
    "card": (r"(?<![\d.])(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{13,19})(?!\d)", r"^(\d)(.*)()$"),
    "iban": (r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?![A-Za-z0-9])", r"^(..)(.*)()$"),
}
ANY = "|".join([*(pattern for pattern, _ in KINDS.values()), _PERSON])

# A character only changes within its class, so case, script and the sound of a name stay.
SPOKEN = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "äöü", "éèêàâîôûëï", "áíóú",
          "ñçßłśšžźżćčńřğşý", "ÄÖÜ", "ÉÈÊÀÂÎÔÛ", "ÁÍÓÚ", "ÑÇŁŚŠŽŻĆČŘŞ", "åæøœãõąęěů", "ÅÆØŒ",
          "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ")
CODED = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ")
ROUNDS = 6


def _moved(part: str, by: str, classes: tuple[str, ...], digest: str = "''") -> str:
    """SQL: the i-th character of ``part`` moved on within its class by the number ``by``, in which d is the ``digest``."""
    cases = " ".join(f"WHEN locate(c, '{chars}') > 0 THEN "
                     f"substring('{chars}', pmod(locate(c, '{chars}') - 1 + {by}, {len(chars)}) + 1, 1)" for chars in classes)
    moved = f"array_join(transform(regexp_extract_all({part}, '(?s).', 0), (c, i) -> CASE {cases} ELSE c END), '')"
    return f"transform(array({digest}), d -> {moved})[0]"  # so the digest is taken once, not for each character


def _permuted(body: str, key: str, classes: tuple[str, ...]) -> str:
    """SQL: a keyed permutation of all strings of the same format that leaves none in its place.

    The halves of the text move each other in turn, each by a digest of the other half. Then every
    character moves on by one, and the turns are undone. Every step can be undone, so different texts of
    one format never get the same surrogate; and as the middle step changes every text, so does the whole.
    """
    left, right = "substring(b, 1, length(b) div 2)", "substring(b, length(b) div 2 + 1)"

    def turns(text: str, order: str, sign: str) -> str:
        def move(half: str, other: str) -> str:
            by = f"{sign} int(conv(substring(d, i * 3 % 62 + 1, 3), 16, 10))"
            return _moved(half, by, classes, f"sha2(concat('{key}|', r, '|', {other}), 256)")

        return (f"aggregate(sequence({order}), {text}, (b, r) -> CASE WHEN r % 2 = 1 "
                f"THEN concat({left}, {move(right, left)}) ELSE concat({move(left, right)}, {right}) END)")

    return turns(_moved(turns(body, f"1, {ROUNDS}", ""), "1", classes), f"{ROUNDS}, 1", "-")


def _permuted_ip(body: str, key: str) -> str:
    """SQL: the same over IPv4 addresses as pairs of 16-bit numbers."""
    def half(n: int) -> str:
        return f"int(split({body}, '[.]')[{n}]) * 256 + int(split({body}, '[.]')[{n + 1}])"

    move = f"int(conv(substring(sha2(concat('{key}|', r, '|', a.y), 256), 1, 4), 16, 10))"
    return (f"aggregate(sequence(1, {ROUNDS}), named_struct('x', {half(0)}, 'y', {half(2)}), "
            f"(a, r) -> named_struct('x', a.y, 'y', (a.x + {move}) % 65536), "
            "a -> concat_ws('.', a.x div 256, a.x % 256, a.y div 256, a.y % 256))")


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _renamed(entity: str, key: str) -> str:
    """SQL: each name in ``entity`` replaced by itself, so a surname reads the same with and without a first name.
    Forms of address, particles and the last letters stay, and with them the gender."""
    title = f"regexp_extract({entity}, {_quoted(f'^(?:{_TITLES})*')}, 0)"
    parts = f"regexp_extract_all(substring({entity}, length({title}) + 1), {_quoted(_NAME + '|(?s).')}, 0)"
    new = _permuted("substring(p, 1, greatest(length(p) - 1, 1))", f"{key}|person", SPOKEN)
    return (f"concat({title}, array_join(transform({parts}, p -> CASE WHEN p rlike {_quoted('^' + chr(92) + 'p{Lu}')} "
            f"THEN concat({new}, substring(p, greatest(length(p), 2))) ELSE p END), ''))")


def surrogate_sql(entity: str, key: str) -> str:
    """SQL for the surrogate of a detected entity or name; equal entities get equal surrogates."""
    cases = []
    for kind, (pattern, parts) in KINDS.items():
        head, body, tail = (f"regexp_extract({entity}, {_quoted('(?s)' + parts)}, {n})" for n in (1, 2, 3))
        seed = f"{key}|{kind}"
        new = (_permuted_ip(entity, seed) if kind == "ip"
               else f"concat({head}, {_permuted(body, seed, SPOKEN if kind == 'email' else CODED)}, {tail})")
        cases.append(f"WHEN {entity} rlike {_quoted('^(?:' + pattern + ')$')} THEN {new}")
    return f"CASE {' '.join(cases)} ELSE {_renamed(entity, key)} END"


def find_entities(text: Column) -> Column:
    """All personal data and secrets in a text, in order, repeats included."""
    return F.regexp_extract_all(text, F.lit(ANY), F.lit(0))


def replace_entities(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with each entity in ``text`` replaced by its surrogate; ``count`` may name a column for how many.

    The secret ``key`` fixes all surrogates: one entity reads the same in every document, two
    entities never merge, and without the key nothing leads back. Where a text names a person with a form of
    address, it also loses that person's names where they stand alone. Texts without entities, and null
    texts, stay as they are. ``key`` may hold letters, digits, ``-`` and ``_``.
    """
    if not key.replace("-", "").replace("_", "").isalnum():
        raise ValueError("the key may hold letters, digits, - and _ only")
    names = (f"array_distinct(flatten(transform(filter(_found, e -> e rlike {_quoted('^(?:' + _PERSON + ')$')}), "
             f"e -> regexp_extract_all(regexp_replace(e, {_quoted(f'^(?:{_TITLES})+')}, ''), {_quoted(_NAME)}, 0))))")
    wide = (f"CASE WHEN size(_names) > 0 THEN concat({_quoted(ANY + '|(?<![' + _MAIL + '])(?:')}, array_join(_names, '|'), "
            f"{_quoted(')(?=s?(?![' + _MAIL + ']))')}) ELSE {_quoted(ANY)} END")
    rest = "array_join(transform(split(_text, _any, -1), (gap, n) -> concat(gap, coalesce(get(_new, n), ''))), '')"
    done = (docs.withColumn("_text", F.col(text))
                .withColumn("_found", F.when(F.col(text).rlike(ANY), find_entities(F.col(text))))
                .withColumn("_names", F.expr(names))
                .withColumn("_any", F.expr(wide))
                .withColumn("_found", F.expr("CASE WHEN size(_names) > 0 THEN regexp_extract_all(_text, _any, 0) ELSE _found END"))
                .withColumn("_new", F.expr(f"transform(_found, e -> {surrogate_sql('e', key)})"))
                .withColumn(text, F.expr(f"CASE WHEN _found IS NULL THEN _text ELSE {rest} END")))
    if count:
        done = done.withColumn(count, F.when(F.col("_found").isNull(), 0).otherwise(F.size("_found")).cast("long"))
    return done.drop("_text", "_found", "_names", "_any", "_new")


def surrogate_collisions(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Surrogates that stand for more than one entity, or equal the entity they stand for; normally
    none. Spellings of one address with extra zeros are the known exception."""
    return (docs.select(F.explode(find_entities(F.col(text))).alias("entity")).distinct()
                .withColumn("surrogate", F.expr(surrogate_sql("entity", key)))
                .groupBy("surrogate").agg(F.count(F.lit(1)).alias("n_entities"), F.min("entity").alias("entity"))
                .where("n_entities > 1 OR surrogate = entity"))
