"""CSV delimiter detection and parsing of delivered file bodies.

Everything here is a built-in column expression (regular expressions, array
higher-order functions, ``posexplode``), so parsing runs in the JVM on the
executors that hold the files, one task per group of files, with no Python
on the row path.

Parsing rules: a leading byte-order mark is ignored; records end at LF or CRLF
outside double quotes; fields split at the delimiter outside quotes; a quoted
field may hold delimiters and line breaks, and a doubled quote inside it is
one quote; a quote inside an unquoted field (`5" pipe`) is text; blank lines are skipped; the first record is the header; short
records are padded with nulls and extra fields are dropped; an empty field,
quoted or not, is null; all other text is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.contract import ORDER_FEED, SMALL_FILE_SAMPLE, FeedContract, Sample

BOM = "\ufeff"

# One field, for the delimiter put in place of DELIMITER: a quoted span at its
# start (doubled quotes inside; an unclosed quote runs to the end of the text),
# then plain characters. Quotes elsewhere are plain, as is a carriage return
# that does not end the line. Possessive quantifiers keep the matcher linear.
FIELD_REGEX = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^DELIMITER\r\n]++|\r(?!\n))*+'
# One record, from the start of a line that isn't blank.
RECORD_REGEX = rf"(?!\r?\n|\z){FIELD_REGEX}(?:[DELIMITER]{FIELD_REGEX})*+"

# A doubled quote is one quote; line breaks inside quotes stay as they are.
CSV_OPTIONS = {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "mode": "PERMISSIVE"}

# A complete quoted span, removed before delimiters are counted.
QUOTED_SPAN_REGEX = r'"(?:[^"]++|"")*"'


def _regex_char(ch: str) -> str:
    return {"\t": r"\t", "|": r"\|"}.get(ch, ch)


def _field_regex(delimiter: str) -> str:
    """One field with the delimiter in front of it: a quoted span or plain text."""
    d = _regex_char(delimiter)
    return d + r'("(?:[^"]++|"")*+"|[^' + d + r"]*+)"


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, "^" + BOM, "")


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and turn doubled quotes into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(
        quoted,
        F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def split_fields(record: Column, delimiter: str, empty_as_null: bool = True) -> Column:
    """The fields of one record as an array of text."""
    raw = F.regexp_extract_all(F.concat(F.lit(delimiter), record), F.lit(_field_regex(delimiter)), 1)
    if empty_as_null:
        return F.transform(raw, lambda f: F.nullif(unquote(f), F.lit("")))
    return F.transform(raw, unquote)


def split_fields_any(record: Column, delimiter: Column, delimiters: tuple[str, ...],
                     empty_as_null: bool = True) -> Column:
    """``split_fields`` for a delimiter chosen per row among ``delimiters``."""
    out = None
    for d in delimiters:
        branch = split_fields(record, d, empty_as_null)
        out = F.when(delimiter == d, branch) if out is None else out.when(delimiter == d, branch)
    return out


def records(text: Column, delimiter: Column) -> Column:
    """All records of a text without byte-order mark, header first, blank lines skipped."""
    return F.regexp_extract_all(text, F.replace(F.lit(RECORD_REGEX), F.lit("DELIMITER"), delimiter), F.lit(0))


def sample_text(body: Column, sample: Sample) -> tuple[Column, Column]:
    """The start of a body used for detection, and whether the body is longer.

    A byte sample cuts at a byte count and drops a character split by the cut.
    """
    if sample.unit == "chars":
        return F.substring(body, 1, sample.size), F.length(body) > sample.size
    head = F.substring(F.encode(body, "UTF-8"), 1, sample.size).cast("string")
    head = F.regexp_replace(F.make_valid_utf8(head), "\ufffd+$", "")
    return head, F.octet_length(body) > sample.size


def _occurrences(line: Column, ch: str) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(ch), F.lit("")))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``).

    Keeps a large intermediate value from being copied into every place that
    uses it when the optimizer inlines projections, e.g. when a filter on a
    derived column is pushed down.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _best_delimiter(lines: Column, contract: FeedContract) -> Column:
    first = F.element_at(lines, 1)
    rest = F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1)))
    n = len(contract.candidate_delimiters)
    candidates = []
    for i, d in enumerate(contract.candidate_delimiters):
        in_first = _occurrences(first, d)
        score = F.size(F.filter(rest, _same_count(d, in_first)))
        candidates.append(
            F.when((F.size(lines) > 0) & (in_first > 0),
                   F.struct(score.alias("score"), in_first.alias("count"),
                            F.lit(n - i).alias("rank"), F.lit(d).alias("delimiter")))
        )
    return F.array_max(F.array(*candidates)).getField("delimiter")


def _same_count(ch: str, count: Column):
    return lambda line: _occurrences(line, ch) == count


def detection(body: Column, sample: Sample = SMALL_FILE_SAMPLE,
              contract: FeedContract = ORDER_FEED) -> Column:
    """Struct ``(delimiter, header)`` detected from the start of ``body``.

    From the sample: drop the byte-order mark and quoted spans, split lines at
    LF or CRLF, drop a last line cut by the sample limit and empty lines. A
    candidate qualifies when the first line holds it; it scores the number of
    other lines holding it exactly as often. Highest score wins, then most
    occurrences in the first line, then the earlier candidate; null when none
    qualifies. The header is the first record split by that delimiter.
    """
    head, cut = sample_text(body, sample)

    def from_text(text: Column) -> Column:
        lines = F.split(F.regexp_replace(text, QUOTED_SPAN_REGEX, ""), r"\r?\n", -1)
        lines = F.when(cut, F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
        lines = F.filter(lines, lambda x: x != "")
        delimiter = let(lines, lambda ls: _best_delimiter(ls, contract))

        def with_delimiter(d: Column) -> Column:
            first_record = F.element_at(records(text, d), 1)
            header = F.when(d.isNotNull(), split_fields_any(first_record, d, contract.candidate_delimiters,
                                                            empty_as_null=False))
            return F.struct(d.alias("delimiter"), header.alias("header"))

        return let(delimiter, with_delimiter)

    return let(strip_bom(head), from_text)


def detect_delimiter(files: DataFrame, sample: Sample = SMALL_FILE_SAMPLE,
                     contract: FeedContract = ORDER_FEED) -> DataFrame:
    """Add ``delimiter`` (null when none qualifies) and ``header`` to each file row."""
    det = detection(F.col("body"), sample, contract)
    return files.withColumn("_det", det).select(
        *files.columns, F.col("_det.delimiter").alias("delimiter"), F.col("_det.header").alias("header"))


def header_width(files: DataFrame) -> int:
    """The number of names in the longest header."""
    return files.agg(F.max(F.size("header"))).first()[0] or 1


def spread_files(files: DataFrame) -> DataFrame:
    """File versions dealt over all tasks, for work on their bodies.

    Bodies compress so well that thousands of files fit one row group of a table,
    which a single task reads.
    """
    return files.repartition(*[c for c in ("file_path", "modified_at") if c in files.columns])


def parse_records(files: DataFrame, contract: FeedContract = ORDER_FEED,
                  keep: tuple[str, ...] = ("file_path",), width: int | None = None) -> DataFrame:
    """One row per data record of each file, columns resolved by header name.

    ``files`` carries ``body``, ``delimiter`` (one of the allowed delimiters)
    and ``header``. Output: the ``keep`` columns, then the staging columns as
    text; a column absent from a file's header is null. ``width`` is the size
    of the longest header, for callers that know it.

    Records are exploded first, and each is read by Spark's CSV parser inside a
    second generator, so a file is never held in parsed form, and filters on
    the parsed columns cannot be pushed down to where they would parse a
    record again per column.
    """
    fields = [f"f{i}" for i in range(width or header_width(files))]
    if "file_path" in files.columns:
        files = spread_files(files)
    schema = ", ".join(f"{f} STRING" for f in fields)
    places = F.struct(*[F.array_position("header", F.lit(name)).cast("int").alias(name)
                        for name in contract.staging_columns])
    placed = files.select(*keep, F.col("delimiter").alias("_delimiter"), places.alias("_places"), "body")
    lines = placed.select(*keep, "_delimiter", "_places", F.explode(
        let(records(strip_bom(F.col("body")), F.col("_delimiter")), lambda rs: F.slice(rs, 2, F.greatest(F.size(rs), F.lit(1))))).alias("_record"))
    parsed = F.coalesce(*[F.when(F.col("_delimiter") == d, F.from_csv("_record", schema, {"sep": d, **CSV_OPTIONS}))
                          for d in contract.allowed_delimiters])
    split = lines.select(*keep, "_places", F.inline(F.array(parsed)))
    values = split.select(*keep, "_places", F.array(*[F.nullif(f, F.lit("")) for f in fields]).alias("_values"))
    return values.select(*keep, *[
        F.when(F.col("_places")[name] > 0, F.try_element_at("_values", F.col("_places")[name])).alias(name)
        for name in contract.staging_columns])
