"""Personal data in texts, found with Column expressions only.

Regular expressions propose spans; digit counts, value ranges and checksums (Luhn for payment
cards, mod 97 for IBANs) confirm them; words that stand shortly before a span raise its score.
Kinds without a check of their own are reported only where such words support them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.spans import count_kind, listed, listed_sha256

#: Put around matches, to split the text there. In texts it is read as the next character.
MARK, INSTEAD = "\x01", "\x02"
SPAN = "array<struct<start:int,end:int,text:string,before:string>>"
#: Parts of a split text that are looked at together: an even number, so that a block starts between matches.
BLOCK = 256
BLOCKS = "array<struct<at:int,before:string,parts:array<string>>>"
#: Characters before a span in which context words count.
NEARBY = 40


class Kind(NamedTuple):
    name: str
    #: A text without a match of ``hint`` has none of ``pattern``; a plain string, quickly found.
    hint: str
    pattern: str
    #: Score of a confirmed span, and the words that add CONTEXT_SCORE to it.
    score: float
    context: str


CONTEXT_SCORE, REPORTED = 0.3, 0.5
#: In the order in which spans are listed. The first four are always reported. Possessive
#: quantifiers and look-behinds only save attempts that cannot succeed: a leftmost match starts
#: where its run of characters starts, or where the match before it ended (\G).
BASE = [
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7, "mail|contact|kontakt|correo|courriel"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, "ip|address|adresse|host|server"),
    Kind("card", "", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])", 0.6, "card|karte|carte|tarjeta|visa|credit"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax"),
]
ADDED = [
    Kind("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", 0.6, "iban|account|konto|compte|cuenta"),
    Kind("local_phone", "-", r"(?<![0-9+.-])(?<!\+[0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9-])", 0.3, "phone|call|tel|mobile|fax"),
]


def matches(text: Column, kind: Kind) -> Column:
    """Leftmost non-overlapping matches as structs of start, end, text and the NEARBY characters before."""
    parts = F.split(F.regexp_replace(text, F.lit(kind.pattern), F.lit(f"{MARK}$0{MARK}")), MARK, -1)
    nothing = F.array().cast(SPAN)

    def step(seen: Column, part: Column) -> Column:
        end = seen["at"] + F.length(part)
        span = F.struct(seen["at"].alias("start"), end.alias("end"), part.alias("text"), seen["before"].alias("before"))
        return F.struct(end.alias("at"), (~seen["hit"]).alias("hit"), last_part(seen["before"], part).alias("before"),
                        F.when(seen["hit"], F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    def spans_of(block: Column) -> Column:
        start = F.struct(block["at"].alias("at"), F.lit(False).alias("hit"), block["before"].alias("before"), nothing.alias("spans"))
        return F.aggregate(block["parts"], start, step, lambda seen: seen["spans"])

    # A lambda's argument is computed once; any other expression in it, for every element.
    found = F.flatten(F.transform(F.flatten(F.transform(F.array(parts), blocks)), spans_of))
    return F.when(F.contains(text, F.lit(kind.hint)), found).otherwise(nothing)


def last_part(before: Column, part: Column) -> Column:
    return F.right(F.concat(before, F.right(part, F.lit(NEARBY))), F.lit(NEARBY))


def blocks(parts: Column) -> Column:
    """``parts`` in blocks of BLOCK, each with its place in the text and the characters before it.

    Adding to an array copies it, so spans are gathered block by block: the work for a text grows with
    the number of its matches, not with its square.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(BLOCKS).alias("blocks"))

    def step(seen: Column, block: Column) -> Column:
        text = F.array_join(block, "")
        own = F.struct(seen["at"].alias("at"), seen["before"].alias("before"), block.alias("parts"))
        return F.struct((seen["at"] + F.length(text)).alias("at"), last_part(seen["before"], text).alias("before"),
                        F.concat(seen["blocks"], F.array(own)).alias("blocks"))

    cut = F.transform(F.sequence(F.lit(0), F.size(parts) - 1, F.lit(BLOCK)), lambda i: F.slice(parts, i + 1, F.lit(BLOCK)))
    return F.aggregate(cut, start, step, lambda seen: seen["blocks"])


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, digit: Column, i: Column) -> Column:
        doubled = F.when((i % 2) == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(F.split(F.reverse(number), ""), lambda c, i: F.struct((F.ascii(c) - 48).alias("digit"), i.alias("i")))
    return F.aggregate(F.filter(values, lambda v: v["digit"] >= 0), F.lit(0), lambda t, v: add(t, v["digit"], v["i"])) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an IBAN has 15 to 34 characters and the right check digits."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(F.ascii(c) >= 65, F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    rest = F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0),
                       lambda r, c: (r * F.when(F.ascii(c) >= 65, 100).otherwise(10) + value(c)) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


CONFIRM = {
    "email": lambda text: F.lit(True),
    "ip": lambda text: F.forall(F.split(text, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3)
                                & (F.substring(F.concat(F.lit("000"), part), -3, 3) <= "255")),
    "card": lambda text: luhn(digits(text)),
    "phone": lambda text: F.length(digits(text)).between(9, 15),
    "iban": mod97,
    "local_phone": lambda text: F.lit(True),
}


def confirmed(found: Column, kind: Kind) -> Column:
    """The spans that pass their kind's check, with kind and score."""
    def scored(span: Column) -> Column:
        near = F.lower(span["before"]).rlike(rf"(?:^|[^\p{{L}}])(?:e-?)?(?:{kind.context})")
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        span["text"].alias("text"), (F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)).alias("score"))

    return F.filter(F.transform(F.filter(found, lambda s: CONFIRM[kind.name](s["text"])), scored), lambda s: s["score"] >= REPORTED)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row: structs of kind, start, end, text and score.

    Spans are in the order of BASE and ADDED, then by start; positions count code points and
    the end is exclusive. Spans of different kinds may overlap. A null text counts as empty;
    repeated rows are searched each; columns besides doc_id and text are ignored.
    """
    kinds = [*BASE, *ADDED]
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(MARK), F.lit(INSTEAD))
    found = docs.select("doc_id", text.alias("text")).select("doc_id", *[matches(F.col("text"), k).alias(k.name) for k in kinds])
    return found.select("doc_id", F.concat(*[confirmed(F.col(k.name), k) for k in kinds]).alias("spans"))


def personal_data(spark, root: str) -> DataFrame:
    """Where the documents under ``root`` hold personal data, and how much of each kind."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"].isin([k.name for k in BASE]))
    return found.select("doc_id", *[count_kind("spans", k.name).alias(f"n_{k.name}") for k in BASE],
                        listed_sha256(base).alias("base_sha256"), listed("spans").alias("spans"))
