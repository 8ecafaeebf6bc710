"""Small made-up document tables with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, row int, n_words string, kept boolean"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    """Invented words; the same seed gives the same text."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(words))


def texts() -> dict[int, str | None]:
    base = prose(1, 400)
    words = base.split()
    near = words[:200] + ["changed"] + words[201:]
    found = {
        1: base,
        2: base,
        3: " ".join(near),
        4: prose(2, 90) + " " + " ".join(words[50:90]) + " " + prose(3, 60),
        5: prose(4, 30) + "\n" + prose(5, 25) + "\n" + prose(5, 25),
        6: "a b " * 300,
        7: None,
        8: "",
        9: " \n\t ",
        10: "one two three",
        11: "ONE two three",
        12: "é" * 30_000 + " " + prose(6, 3000),
        13: prose(7, 20),
        14: prose(7, 20),
        15: prose(7, 19),
        16: "\x0b\x0cx y z  ",
    }
    # A chain: each text is close to the next one, the first and the last are not.
    for i in range(8):
        found[20 + i] = " ".join(prose(9, 200).split()[i * 12 : i * 12 + 100])
    return found


def documents(spark: SparkSession) -> DataFrame:
    """The texts above with extra columns whose names operators also use."""
    return spark.createDataFrame([(d, t, "en", 1, "x", True) for d, t in texts().items()], SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """As :func:`documents`, with repeated rows and rows without an id."""
    more = [(1, texts()[1], None, None, None, None), (None, "no id here", None, 1, None, None), (None, None, None, None, None, None)]
    return documents(spark).unionByName(spark.createDataFrame(more, SCHEMA))
