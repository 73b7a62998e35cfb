"""Surrogates for private data: every detected entity gets a keyed replacement of its own kind.

The same entity gets the same surrogate in all documents and formats, different entities get different ones, and no
surrogate is an entity of the corpus. Replacements keep length, separators, letter case and script; given names keep
their gender; card numbers and IBANs keep the validity of their check digits.
"""

from __future__ import annotations

import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.names import GIVEN_NAMES, SURROGATE_NAMES, WORD_NAMES, either
from shopstar.llm.tables import read_table, saved, small

TITLES = "Mr Mrs Ms Dr Herr Frau Señor Señora Monsieur Madame Господин Госпожа"

_names = either([n for names in GIVEN_NAMES.values() for n in names])
_titles = "|".join(TITLES.split())
#: A capitalised word of a name, such as O'Neil or Smith-Jones.
_part = r"\p{Lu}\p{L}{1,24}+(?:['’-]\p{Lu}\p{L}{1,24}+){0,2}|\p{Lu}['’]\p{Lu}\p{L}{1,24}+"
#: Another word or initial of the name; written out up to three times, as a look-behind takes no repeated group.
_before = r"(?: \p{Lu}(?:\.|[\p{L}'’-]{1,24}))?"
_octet = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

#: Kinds in the order in which a text is searched for them. No pattern can start again inside a run it has passed, so that long texts take linear time.
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+)+",
    "secret": r"(?i:password|passwd|secret|token|api[_-]?key)\s{0,2}[=:]\s{0,2}[\"']?[A-Za-z0-9/+_=-]{8,}+",
    "access_key": r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": rf"(?<!\d)(?<!\d\.){_octet}(?:\.{_octet}){{3}}(?!\.?\d)",
    "ssn": r"(?<!\d)(?<!\d-)\d{3}-\d{2}-\d{4}(?!-?\d)",
    "phone": r"(?<![A-Za-z0-9+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<![A-Za-z0-9+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
    "card": r"(?<!\d)(?<!\d-)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!-?\d)",
    "given_name": rf"(?=\p{{Lu}})(?<!\p{{L}}){_names}(?!\p{{L}})(?:(?<!(?<!\p{{L}}){either(WORD_NAMES)})|(?= \p{{Lu}}|$))",
    # All capitalised words that follow a title or given name.
    "surname": rf"(?=\p{{Lu}})(?<=[\p{{L}}.] )(?<=(?<!\p{{L}})(?:{_names}|(?:{_titles})\.?){_before * 3} )(?:{_part})",
}
#: No entity begins behind an ASCII letter or digit, which spares the search most places of a text; names do not begin behind any letter.
#: An underscore may stand before an entity, so that a secret's label can have a prefix such as client_.
ANY = r"(?<![A-Za-z0-9])(?:" + "|".join(f"(?:{p})" for p in KINDS.values()) + ")"
DIGITS_ONLY = ("phone", "card", "ssn")

#: A character is replaced by one of its own set; others stay.
SETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоу", "бвгджзклмнпрст", "АЕИОУ", "БВГДЖЗКЛМНПРСТ", "äöü", "áéíóú", "àèêç"]


def _kind(mention: Column) -> Column:
    return F.coalesce(*(F.when(mention.rlike(f"^(?:{p})$"), k) for k, p in KINDS.items() if k != "surname"), F.lit("surname"))


def _identity(kind: Column, mention: Column) -> Column:
    """What makes two mentions the same entity: the digits of a number, an address without case, a secret without its label."""
    return (F.when(kind.isin(*DIGITS_ONLY), F.regexp_replace(mention, r"\D", "")).when(kind == "email", F.lower(mention))
            .when(kind == "iban", F.replace(mention, F.lit(" "), F.lit(""))).when(kind == "secret", F.regexp_extract(mention, r"[=:]\s*[\"']?(.*)$", 1)).otherwise(mention))


def _scrambled(value: Column, key: Column) -> Column:
    """The value with each character replaced, by a keyed hash, by one of its own set; hexadecimal stays hexadecimal."""
    hexadecimal = value.rlike("^[0-9a-f]+$")

    def swap(c: Column, i: Column) -> Column:
        draw = F.pmod(F.xxhash64(key, i), F.lit(1 << 32))
        pick = lambda chars: F.substring(F.lit(chars), (draw % len(chars) + 1).cast("int"), F.lit(1))
        by_set = reduce(lambda rest, chars: F.when(F.instr(F.lit(chars), c) > 0, pick(chars)).otherwise(rest), reversed(SETS), c)
        return F.when(hexadecimal & c.rlike("[a-f]"), pick("abcdef")).otherwise(by_set)

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _luhn(digits: Column) -> Column:
    """The checksum modulo 10 that is 0 for a valid card number."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int"))), F.lit(0), lambda a, d: a + d) % 10


def _iban_rest(account: Column, country_and_check: Column) -> Column:
    """The remainder modulo 97 of an IBAN, which is 1 for a valid one; letters count as 10 to 35."""
    value = lambda c: F.when(c.rlike(r"^\d$"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.split(F.concat(account, country_and_check), ""), F.lit(0), lambda a, c: (a * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)


def _given(identity: Column, key: str) -> Column:
    """Names of one gender and script take the surrogates of that group in an order that only the key tells."""
    cases = []
    for group, names in GIVEN_NAMES.items():
        new = sorted(SURROGATE_NAMES[group], key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        place = F.array_position(F.split(F.lit(" ".join(names)), " "), identity)
        cases.append(F.when(place > 0, F.get(F.split(F.lit(" ".join(new)), " "), (place - 1).cast("int"))))
    return F.coalesce(*cases)


def _surrogate(kind: Column, identity: Column, key: str, attempt: int) -> Column:
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(attempt)), kind, identity), 256)
    plain = _scrambled(identity, seed)
    card = F.concat(F.substring(identity, 1, 1), plain.substr(F.lit(2), F.length(identity) - 2))
    last = F.pmod(_luhn(identity) - _luhn(F.concat(card, F.lit("0"))), F.lit(10))
    country, account = F.substring(identity, 1, 2), plain.substr(F.lit(5), F.length(identity))
    check = F.pmod(_iban_rest(identity.substr(F.lit(5), F.length(identity)), F.substring(identity, 1, 4)) - _iban_rest(account, F.concat(country, F.lit("00"))), F.lit(97))
    iban = F.concat(country, F.lpad(F.when(check < 2, check + 97).otherwise(check).cast("string"), 2, "0"), account)
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1), ".")
    return (F.when(kind == "given_name", _given(identity, key)).when(kind == "ip", octets)
            .when(kind == "email", F.concat(_scrambled(F.substring_index(identity, "@", 1), seed), F.lit("@example."), F.element_at(F.array(*map(F.lit, ("com", "net", "org"))), (F.pmod(F.xxhash64(seed), F.lit(3)) + 1).cast("int"))))
            .when(kind == "card", F.concat(card, last.cast("string")))
            .when(kind == "iban", iban).when(kind == "access_key", F.concat(F.substring(identity, 1, 4), plain.substr(F.lit(5), F.length(identity))))
            .otherwise(plain))


def _laid_out(kind: Column, mention: Column, identity: Column, surrogate: Column) -> Column:
    """The surrogate in the mention's own format: its separators between the new characters, a secret behind its label."""
    spaced = F.aggregate(F.split(mention, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
                         lambda a, c: F.when(c.rlike(r"^[A-Z\d]$"), F.struct(F.concat(a.out, surrogate.substr(a.next, F.lit(1))).alias("out"), (a.next + 1).alias("next"))).otherwise(F.struct(F.concat(a.out, c).alias("out"), a.next.alias("next"))), lambda a: a.out)
    return F.when(kind.isin(*DIGITS_ONLY, "iban"), spaced).when(kind == "secret", F.concat(mention.substr(F.lit(1), F.length(mention) - F.length(identity)), surrogate)).otherwise(surrogate)


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Rows (kind, identity, surrogate) for distinct (kind, identity), no surrogate twice in a kind and none an identity of it.

    Entities whose surrogate is taken draw again until all differ.
    """
    rest, done, attempt = entities, None, 0
    while True:
        drawn = saved(rest.withColumn("surrogate", _surrogate(F.col("kind"), F.col("identity"), key, attempt)), "drawn")
        taken = entities.select("kind", F.col("identity").alias("surrogate"))
        if done is not None:
            taken = taken.union(done.select("kind", "surrogate"))
        # A name's surrogates are a closed set and differ already. A value with nothing to replace stays as it is.
        fixed = (F.col("kind") == "given_name") | ~F.col("identity").rlike(r"[\p{L}\d]")
        first = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity"))
        good = drawn.join(first, ["kind", "surrogate", "identity"], "left_semi").join(taken, ["kind", "surrogate"], "left_anti").where(~fixed).unionByName(drawn.where(fixed)).select("kind", "identity", "surrogate")
        done = saved(good if done is None else done.unionByName(good), "surrogates")
        rest = saved(drawn.select("kind", "identity").join(done, ["kind", "identity"], "left_anti"), "open")
        if rest.isEmpty() or attempt >= 20:
            # Twenty draws fail only where a kind's values are nearly used up, as with two-digit strings; those become their own hashes.
            return done if attempt < 20 else done.unionByName(rest.withColumn("surrogate", F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "identity"), 256)))
        attempt += 1


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """The documents with every detected entity in `text` replaced, and the number of replacements as `n_replaced`.

    Kinds are those of KINDS. `key` must be kept secret: it decides the surrogates, and the same key gives the same ones for the
    same documents. Null texts stay null, texts without entities stay as they are, and all other columns are kept but for an
    earlier `n_replaced`. An empty table gives no rows.
    """
    listed = saved(docs.select("doc_id", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("mentions")).where(F.size("mentions") > 0).select("doc_id", F.explode(F.array_distinct("mentions")).alias("mention")), "mentions")
    found = saved(listed.select("mention").distinct().withColumn("kind", _kind(F.col("mention"))).withColumn("identity", _identity(F.col("kind"), F.col("mention"))), "entities")
    surrogates = distinct_surrogates(found.select("kind", "identity").distinct(), key)
    new = saved(found.join(surrogates, ["kind", "identity"]).select("mention", _laid_out(F.col("kind"), F.col("mention"), F.col("identity"), F.col("surrogate")).alias("new")), "replacements")
    per_doc = saved(listed.join(small(new, 150), "mention").groupBy("doc_id").agg(F.map_from_entries(F.collect_set(F.struct("mention", "new"))).alias("surrogates")), "by-document")

    # What lies between the mentions, and the mentions' surrogates, by turns.
    text, new = F.col("doc.text"), F.col("surrogates")
    mentions = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda m: new[m])
    rebuilt = F.array_join(F.transform(F.arrays_zip(F.split(text, ANY, -1).alias("a"), mentions.alias("b")), lambda x: F.concat(x.a, F.coalesce(x.b, F.lit("")))), "")
    changed = F.when(new.isNotNull(), F.struct(rebuilt.alias("text"), F.size(mentions).alias("n"))).otherwise(F.struct(text.alias("text"), F.lit(0).alias("n")))
    # The document's own columns stay in a struct of their own, so that none can clash with those added here.
    joined = docs.select(F.struct("*").alias("doc")).join(small(per_doc, 400), F.col("doc.doc_id") == F.col("doc_id"), "left").select("doc", changed.alias("changed"))
    own = [(F.col("changed.text") if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns if c != "n_replaced"]
    return joined.select(*own, F.col("changed.n").alias("n_replaced"))


def documents_without_private_data(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with surrogates in place of private data."""
    return pseudonymised(read_table(spark, data_dir, "documents"), key).select("doc_id", "text", "lang", "source", "n_replaced")
