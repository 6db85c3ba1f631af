"""Personal data by form and by surroundings. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from tests.llm.samples import documents
from tillroll.llm.personal_data import find_personal_data, known_forms, personal_data_per_document

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def plain_search(text: str) -> list[tuple[int, int, int]]:
    """The patterns as they read, however long they take."""
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            right = [
                True,
                kind == 1 and all(int(p) <= 255 for p in match[0].split(".")),
                16 <= len(digits) <= 19 and luhn(digits),
                8 <= len(digits) <= 15,
            ]
            if right[kind]:
                spans.append((kind, *match.span()))
    return spans


def test_known_forms_equal_a_plain_search():
    pick = random.Random(5)
    parts = ["a", "b-c", "@", ".", "..", "+", " ", "-", "(", ")", "7", "12", "255", "256", "004", "4111 1111 1111 1111", "x@y.org", "+1 (234) 555-0199", "é", "\n", "%", "1.2.3.4"]
    found = 0
    for _ in range(4000):
        text = "".join(pick.choices(parts, k=pick.randrange(1, 25)))
        assert known_forms(text) == plain_search(text), text
        found += len(known_forms(text))
    assert found > 3000


def test_long_texts_take_little_time():
    assert known_forms("a" * 2_000_000 + "@" + "1" * 2_000_000 + "@b.c") == [(0, 2_000_001, 4_000_005)]
    assert known_forms("1.2.3 " * 300_000) == []


def test_numbers_of_unknown_form_are_found_by_their_surroundings(spark):
    names = ["ann", "bob", "cleo", "dan", "eve", "finn", "gus", "hana"]
    texts = [f"{name} said: call me at +1 (234) 555-01{k}0 today" for k, name in enumerate(names)]
    texts += ["Please call me at 0234 5550177 today", "The fax is 0234 5550177 or so", "It sold 1234567 pieces", None, "", "call me at once"]
    rows = {r.doc_id // 3: r for r in personal_data_per_document(documents(spark, texts)).collect()}
    assert all(rows[k].n_phone == 1 and rows[k].n_added == 0 for k in range(8))
    assert rows[8].spans == "phone:18:30" and rows[8].n_phone == 0
    assert rows[9].spans == "phone:11:23"  # the same number elsewhere
    assert [rows[k].spans for k in range(10, 14)] == [""] * 4


def test_odd_rows(spark):
    rows = [(None, "x@y.org"), (1, "x@y.org"), (1, "x@y.org"), (2, None)]
    docs = spark.createDataFrame([(i, t, "own", 5) for i, t in rows], "doc_id long, text string, value string, row int")
    assert sorted((r.doc_id or 0, r.n_email, r.spans) for r in personal_data_per_document(docs).collect()) == [(0, 1, "email:0:7"), (1, 1, "email:0:7"), (1, 1, "email:0:7"), (2, 0, "")]
    assert find_personal_data(docs.limit(0)).count() == 0
