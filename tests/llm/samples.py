"""Small made-up documents for the tests, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, place int"


def prose(seed: int, words: int) -> list[str]:
    """Random words, a few of them frequent."""
    pick = random.Random(seed)
    return [pick.choice(["the", "of", "and"]) if pick.random() < 0.3 else "w%d" % pick.randrange(5000) for _ in range(words)]


def sample_texts() -> list[str | None]:
    base = prose(1, 120)
    edited = base.copy()
    edited[50] = "changed"
    more_edited = edited.copy()
    more_edited[10], more_edited[100] = "also", "changed"
    passage = prose(2, 30)
    return [
        " ".join(base),
        " ".join(edited),
        " ".join(base).upper(),
        " ".join(more_edited),
        None,
        "",
        " \n\t ",
        "one two three",
        "One  two\nthree",
        " ".join(prose(3, 60) + passage + prose(4, 60)),
        " ".join(prose(5, 40) + passage + prose(6, 90)),
        " ".join(["again"] * 70),
        "a b c d e " * 12,
        "\n".join(["first line", "second line", "third line", "fourth line", "own ending"]),
        "\n".join(["another start", "first line", "second line", "third line", "fourth line"]),
        "\n".join(["x", "x", "x", "x", "x", "x"]),
        "\n\n\n\n\n",
        " ".join(prose(7, 3000)),
        " ".join(base),
    ]


def documents(spark, texts=None):
    """The sample as a table with columns whose names operators might use themselves."""
    texts = sample_texts() if texts is None else texts
    return spark.createDataFrame([(i * 3, t, "en", "s", len(t or ""), "other", i) for i, t in enumerate(texts)], SCHEMA)
