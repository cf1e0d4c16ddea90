"""Small made-up corpora with odd rows for the operator tests."""

import random

SCHEMA = "doc_id long, text string, source string, n_words long, score double, key string"


def sentences(seed, count, length, vocabulary=400):
    pick = random.Random(seed)
    return [" ".join(f"w{pick.randrange(vocabulary)}" for _ in range(length)) for _ in range(count)]


def rows(texts, first=1):
    return [(first + k, t, f"s{k % 3}" if k % 7 else None, k, 0.5, "x") for k, t in enumerate(texts)]


def odd_rows():
    """Null, empty, blank, very short and very long texts, a repeated row and a null id."""
    long = "\n".join(sentences(99, 3000, 12, 5000))
    same = (905, "one row\ntwice over", "s1", 1, 0.1, "y")
    return [
        (900, None, "s0", None, None, None),
        (901, "", "s0", 1, 0.1, "y"),
        (902, " \n\t ", None, 1, 0.1, "y"),
        (903, "word", "s2", 1, 0.1, "y"),
        (904, long, "s1", 1, 0.1, "y"),
        same,
        same,
        (None, "a text without an id", "s1", 1, 0.1, "y"),
    ]


def frame(spark, data):
    return spark.createDataFrame(data, SCHEMA)
