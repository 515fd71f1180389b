"""Groups of near copies too large for one node or block, against all pairs."""

from __future__ import annotations

import random

from dimflow.llm import near_duplicates


def test_over_a_thousand_near_copies_match_all_pairs(spark):
    """Edited copies of one text, chains of ever further edits, and unrelated texts."""
    draw = random.Random(2)
    word = lambda: f"w{draw.randrange(5000)}"
    base = [word() for _ in range(60)]
    texts = []
    for _ in range(1150):  # one edit breaks at most five of 56 shingles
        own = list(base)
        own[draw.randrange(60)] = word()
        texts.append(own)
    chain = list(base)
    for _ in range(12):  # neighbours are alike, the ends are not
        chain = list(chain)
        chain[draw.randrange(60)] = word()
        texts.append(chain)
    texts += [[word() for _ in range(40)] for _ in range(60)]
    sets = [frozenset(zip(*(t[i:] for i in range(5)))) for t in texts]
    group = list(range(len(sets)))

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for a in range(len(sets)):
        for b in range(a):
            if root(a) != root(b) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: root(i) for i in range(len(sets))}
