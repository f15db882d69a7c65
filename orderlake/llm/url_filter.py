"""URL filtering: host and path rules first, boosted trees on lexical features for the rest.

URLs that a rule decides are the labelled ones the trees learn from; every
other URL gets the trees' verdict. Features describe the form of a URL only:
length, depth, digit ratio, entropy, parameters, and how common its host
suffix is.

Defined results: a null URL, or one without ``://``, has an empty host and
path; without URLs of both labels to learn from, unmatched URLs are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm import boosted

#: (host, path, verdict). A rule covers its host, all subdomains and longer paths.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Rule-labelled URLs the trees are fitted on, at most; all URLs are scored.
TRAINING_ROWS = 20_000
FEATURES = ["length", "host_length", "path_length", "depth", "host_labels", "digit_ratio", "hyphens", "entropy",
            "parameters", "has_fragment", "suffix_share", "suffix_digits"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (lower-cased A-Z) and path of a URL; empty texts for null or without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matched_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that covers the URL as ``(rule, verdict)``, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for domain, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters, in bits."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c))) / size
    bits = F.aggregate(F.filter(F.array_distinct(F.split(text, "")), lambda c: c != ""), F.lit(0.0),
                       lambda total, c: total - share(c) * F.log2(share(c)))
    return F.when(size > 0, bits).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds ``FEATURES`` to rows with ``url, host, path``."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    suffix = F.substring_index("host", ".", -2)
    rows = urls.withColumns({
        "length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"), "depth": count(F.col("path"), "/[^/]"),
        "host_labels": count(F.col("host"), r"[^.]+"),
        "digit_ratio": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "hyphens": count(url, "-"), "entropy": entropy(url), "parameters": count(url, r"[?&][^=&#]+="),
        "has_fragment": F.contains(url, F.lit("#")).cast("double"), "suffix": suffix,
        "suffix_digits": count(suffix, "[0-9]"),
    })
    shares = (rows.groupBy("suffix").agg(F.count(F.lit(1)).alias("urls"))
              .select("suffix", F.log2(F.col("urls").cast("double")).alias("suffix_share")))
    return rows.join(shares, "suffix").drop("suffix")


def judge_urls(pages: DataFrame, rules=RULES, training_rows: int = TRAINING_ROWS,
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Per page: ``page_id, host, path, rule, verdict, block_probability``."""
    host, path = split_url(F.col("url"))
    rows = (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
            .withColumns({"host": host, "path": path})
            .withColumn("match", matched_rule(F.col("host"), F.col("path"), rules)))
    rows = lexical_features(rows)
    labelled = (rows.where("match is not null")
                .select(*FEATURES, (F.col("match.verdict") == "block").cast("int").alias("label"), "url")
                .orderBy(F.xxhash64("url"), "url").limit(training_rows).drop("url"))
    scored = boosted.score(rows, boosted.train(labelled, FEATURES), FEATURES)
    learned = F.when(F.col("probability") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                         F.coalesce("match.verdict", learned).alias("verdict"),
                         F.col("probability").alias("block_probability"))
