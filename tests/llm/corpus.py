"""Small documents for the operator tests: all texts are made up, many are deliberately odd."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, row string, spans int, _kept string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def texts() -> list[str | None]:
    """Random prose with exact copies, edited copies, shared passages and odd texts."""
    draw = random.Random(5)
    prose = lambda n: " ".join(draw.choice("abcdefghij") + draw.choice("klmnopqrst") * draw.randint(1, 3) for _ in range(n))
    base = [prose(draw.randint(60, 140)) for _ in range(12)]
    edited = []
    for text in base[:6]:
        own = text.split(" ")
        own[draw.randrange(len(own))] = "changed"
        edited.append(" ".join(own))
    passage = prose(35)
    shared = [f"{prose(30)}\n{passage}.\t{prose(25)}" for _ in range(4)]
    odd = [None, "", " \n\t ", "one", "Two words", "a b c d", "A b C d", "é\x85x \x1c y z", "x " * 3000, "end\r\n"]
    return [*base, *edited, *shared, *odd, *base[:3], *base[:1] * 5]


def documents(spark, empty: bool = False):
    """The texts as a table, with extra columns whose names clash with internal ones."""
    rows = [] if empty else [(3 * i + 1, text, "r", i, None) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)
