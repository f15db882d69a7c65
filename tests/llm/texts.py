"""Made-up texts and tables for the tests of text operators."""

import random

WORDS = [a + b for a in ("the", "er", "ion", "sta", "que", "lich", "mo", "ra", "vel", "ñu") for b in
         ("", "n", "ding", "s", "tion", "heit", "do", "ß")]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, shard string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def documents(spark, texts: dict | list, source=lambda i: f"s{i % 3}"):
    """A documents table with two extra columns whose names operators might use."""
    rows = list(texts.items()) if isinstance(texts, dict) else list(texts)
    return spark.createDataFrame(
        [(i, t, None, None if i is None else source(i), None, "x", "y") for i, t in rows], SCHEMA)


def odd_texts(rng: random.Random) -> dict:
    """Null, empty, blank, short, repeated, long and partly copied texts."""
    shared = prose(rng, 30)
    long = prose(rng, 4000)
    return {
        10: None, 11: "", 12: " \t\n", 13: "a", 14: "ab cd", 15: shared, 16: shared, 17: shared.upper(),
        18: prose(rng, 20) + " " + shared + " " + prose(rng, 9), 19: shared.replace(" ", " \r\n "),
        20: long, 21: long[:9000] + "!" + long[9000:], 22: "xy" * 300, 23: "xy" * 200, 24: "é" * 200,
        25: "\x1f\x8b\x08 \U0001f600 " + shared, 3: prose(rng, 5) + shared[7:90],
    }
