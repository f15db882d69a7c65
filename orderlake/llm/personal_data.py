"""Personal data in texts: fixed rules, plus candidates judged by boosted trees.

The rules find e-mail addresses, IP addresses, payment cards and international
phone numbers. Wider generators propose further spans, overlapping ones
included: numbers written in groups, and addresses with a spelt-out "at". The
trees learn from candidates that the rules confirm or leave, by features of
their format and of the words before them. Candidates are dealt into two folds,
and each is judged by trees that learnt from the other fold, so that its own
label has no say. A threshold calibrated for precision selects the candidates
that are added as ``likely`` spans.

Everything runs as column expressions. Matches are located from the texts
between them, so that positions count characters.

Defined results: null texts are empty; documents without personal data have an
empty list; where the rules confirm all candidates or none, nothing is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm import boosted
from orderlake.llm.common import whole_text, write_and_read

KINDS = ("email", "ip", "card", "phone")
LEARNT = "likely"

# Possessive quantifiers and look-behinds keep the patterns linear on long runs
# without changing what is found.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"\+?\(?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+"
SPELT = (rf"(?:\G|(?<!{LOCAL})){LOCAL}++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++"
         r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++")

SPAN = "struct<start: int, end: int, value: string, before: string>"
#: Matches placed together. Each step copies a list, so one list of all matches would cost their square.
BLOCK = 128
CONTEXT = 24
CONTEXT_WORDS = r"(?i)(phone|tel|call|mobile|fax|mail|contact|card|visa|account|iban|ssn|address)"
#: Candidates that the trees are fitted on, at most; all candidates are scored and calibrate the threshold.
TRAINING_ROWS = 20_000
PRECISION = 0.95
FEATURES = ["length", "digits", "groups", "longest_group", "dots", "dashes", "blanks", "brackets", "plus", "letters",
            "at_sign", "luhn", "context"]


def located(text: Column, pattern: str) -> Column:
    """All matches, leftmost first and not overlapping, with their place and the words before."""
    none = F.from_json(F.lit("[]"), f"array<{SPAN}>")

    def place(done: Column, piece: Column) -> Column:
        first = done["at"] + F.length(piece["gap"])
        last = first + F.length(piece["match"])
        span = F.struct(first.alias("start"), last.alias("end"), piece["match"].alias("value"),
                        F.right(piece["gap"], F.lit(CONTEXT)).alias("before"))
        return F.when(piece["match"].isNull(), done).otherwise(
            F.struct(last.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    def place_block(done: Column, block: Column) -> Column:
        begin = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans"))
        return F.concat(done, F.array(F.aggregate(block, begin, place)))

    def place_all(pieces: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.size(pieces) - 1, F.lit(BLOCK)),
                             lambda first: F.slice(pieces, first + 1, F.lit(BLOCK)))
        begin = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans")))
        return F.aggregate(blocks, begin, place_block, lambda done: F.flatten(F.transform(done, lambda d: d["spans"])))

    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    # The pieces become a lambda's argument, so that the text is matched once and not per block.
    return F.when(text.rlike(pattern), F.transform(F.array(pieces), place_all)[0]).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a text of digits has a valid check digit."""
    figures = F.split(F.reverse(number), "")

    def worth(figure: Column, at: Column) -> Column:
        doubled = figure.cast("int") * (1 + at % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(F.filter(figures, lambda f: f != ""), worth), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def valid_ip(value: Column) -> Column:
    part = lambda p: F.ltrim(p, F.lit("0"))
    return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (
        F.coalesce(part(p).try_cast("int"), F.lit(0)) <= 255))


def rule_spans(text: Column) -> dict[str, Column]:
    """The confirmed spans of each kind."""
    count = lambda s: F.length(digits(s["value"]))
    return {
        "email": located(text, EMAIL),
        "ip": F.filter(located(text, IP), lambda s: valid_ip(s["value"])),
        "card": F.filter(located(text, CARD), lambda s: count(s).between(13, 19) & luhn(digits(s["value"]))),
        "phone": F.filter(located(text, PHONE), lambda s: count(s).between(9, 15)),
    }


def candidate_spans(text: Column) -> Column:
    """High-recall proposals: numbers of seven digits or more, and addresses."""
    return F.concat(located(text, NUMBER), located(text, SPELT))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def describe(candidates: DataFrame) -> DataFrame:
    """Adds ``FEATURES`` to rows with ``value`` and ``before``."""
    value = F.col("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    return candidates.withColumns({
        "length": F.length(value).cast("double"), "digits": count("[0-9]"), "groups": F.size(groups).cast("double"),
        "longest_group": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)).cast("double"),
        "dots": count(r"\."), "dashes": count("-"), "blanks": count(" "), "brackets": count(r"[()\[\]]"),
        "plus": count(r"\+"), "letters": count("[A-Za-z]"), "at_sign": count(r"@|[(\[]at[)\]]"),
        "luhn": luhn(digits(value)).cast("double"), "context": F.col("before").rlike(CONTEXT_WORDS).cast("double"),
    })


def find(docs: DataFrame, work: str, training_rows: int = TRAINING_ROWS, precision: float = PRECISION,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id, spans``, each ``(kind, start, end)`` in characters, by kind
    (rules first), then start. ``work`` is an empty folder on shared storage."""
    body = F.col("text")
    rules = rule_spans(body)
    read = write_and_read(
        docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
        .select("doc_id", F.monotonically_increasing_id().alias("row"), candidate_spans(body).alias("candidates"),
                *[spans.alias(kind) for kind, spans in rules.items()]), f"{work}/spans")
    confirmed = F.concat(*KINDS)
    candidates = describe(
        read.select("row", F.explode(F.transform("candidates", lambda c: F.struct(
            c.alias("span"), overlaps(c, confirmed).cast("int").alias("label")))).alias("c"))
        .select("row", "c.span.start", "c.span.end", "c.span.value", "c.span.before", "c.label"))
    candidates = candidates.withColumn("fold", F.pmod(F.xxhash64("value"), F.lit(2)))
    # Copies count once here, or one frequent value could fill the sample.
    sample = write_and_read(candidates.dropDuplicates(["value", "before", "label"])
                            .orderBy(F.xxhash64("value", "before"), "value", "before", "label").limit(training_rows)
                            .select(*FEATURES, "label", "fold"), f"{work}/sample")
    models = [boosted.train(sample.where(F.col("fold") != fold), FEATURES) for fold in (0, 1)]

    def judged(rows: DataFrame) -> DataFrame:
        first, second = (boosted.score(rows.where(F.col("fold") == fold), models[fold], FEATURES) for fold in (0, 1))
        return first.union(second)

    named = lambda kind: F.transform(kind, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    found = F.concat(*[named(kind) for kind in KINDS])
    if None in models:
        return read.select("doc_id", found.alias("spans"))
    scored = write_and_read(judged(candidates).select("row", "start", "end", "label", "probability"), f"{work}/scored")
    threshold = boosted.calibrated_threshold(scored, precision)
    added = (scored.where((F.col("label") == 0) & (F.col("probability") >= threshold))
             .groupBy("row").agg(F.array_sort(F.collect_set(F.struct(
                 F.lit(LEARNT).alias("kind"), "start", "end"))).alias("likely")))
    return read.join(added, "row", "left").select(
        "doc_id", F.when(F.col("likely").isNull(), found).otherwise(F.concat(found, "likely")).alias("spans"))
