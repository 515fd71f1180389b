"""Operators over whole texts against plain Python versions of what they compute."""

from __future__ import annotations

import pytest

from dimflow.llm import near_duplicates, packing, quality, repeated_text, token_files, tokens
from dimflow.session import new_run_dir
from tests.llm.corpus import documents, texts, words


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


def encoded():
    tokenizer = tokens.load_tokenizer(tokens.tokenizer_path())
    return {3 * i + 1: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts())}


def test_near_duplicate_groups_match_all_pairs(docs):
    sets = {}
    for i, text in enumerate(texts()):
        own = words("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[3 * i + 1] = {tuple(own[j : j + 5]) for j in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            union = len(sets[a] | sets[b])
            if a < b and union and 100 * len(sets[a] & sets[b]) >= 75 * union and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = by_id(near_duplicates.near_duplicate_groups(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(group.values()))


def test_null_ids_leave_groups_of_copies_alone(docs):
    plain = docs.select("doc_id", "text")
    nameless = plain.where("doc_id in (1, 4)").selectExpr("cast(null as long) as doc_id", "text")
    expected = near_duplicates.near_duplicate_groups(plain).collect()
    found = near_duplicates.near_duplicate_groups(plain.unionByName(nameless)).collect()
    assert sorted(r for r in found if r.doc_id is not None) == sorted(expected)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)] * 2


def test_repeated_passages_match_a_scan_in_order(docs):
    seen, expected = set(), {}
    for i, text in enumerate(texts()):
        own = words(text)
        gone = set()
        for j in range(len(own) - 19):
            window = tuple(own[j : j + 20])
            if window in seen:
                gone |= set(range(j, j + 20))
            seen.add(window)
        expected[3 * i + 1] = (len(own), [w for j, w in enumerate(own) if j not in gone])
    cut = repeated_text.without_repeats(docs)
    assert cut.columns == [*docs.columns, "n_words", "n_removed"]
    found = by_id(cut)
    assert {i: (r.n_words, words(r.text)) for i, r in found.items()} == expected
    assert all(r.n_removed == r.n_words - len(words(r.text)) for r in found.values())
    untouched = {3 * i + 1: t for i, t in enumerate(texts())}
    assert all(r.text == untouched[i] for i, r in found.items() if not r.n_removed)


def test_rows_without_id_neither_lose_nor_cause_repeats(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(None, f"a {passage} b"), (None, f"c {passage}"), (5, f"d {passage}"), (6, f"{passage} e")]
    cut = repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in cut) == [(0, 0), (0, 0), (5, 0), (6, 30)]


def test_token_files_round_trip_and_single_documents(spark, docs):
    folder = new_run_dir(spark, "token-test")
    token_files.write_token_files(docs, folder, tokens.tokenizer_path(), end_id=1, block_bytes=2000)
    found, start = by_id(token_files.token_digests(spark, folder)), 0
    for doc_id, ids in encoded().items():
        assert (found[doc_id].start, found[doc_id].n_tokens) == (start, len(ids) + 1)
        start += len(ids) + 1
    for doc_id in (1, 40, 67):
        assert token_files.read_document(spark, folder, doc_id).tolist() == [*encoded()[doc_id], 1]
    assert token_files.read_document(spark, folder, 2) is None


def test_large_ids_survive_beside_missing_ones(spark):
    rows = [(2**53 + 1, "one"), (None, "two words"), (2**53 + 2, None)]
    folder = new_run_dir(spark, "token-test")
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    token_files.write_token_files(docs, folder, tokens.tokenizer_path(), end_id=1)
    found = sorted((r.start, r.doc_id) for r in token_files.token_digests(spark, folder).collect())
    assert [doc_id for _, doc_id in found] == [None, 2**53 + 1, 2**53 + 2]
    assert token_files.read_document(spark, folder, 2**53 + 2).tolist() == [1]


def test_letters_that_grow_in_lower_case_encode_as_in_the_library():
    import pyarrow as pa

    odd = ["İ!", "aİ?b İ", "İİ... ẞ! ŉ,", "ǰ) x İ"]
    tokenizer = tokens.load_tokenizer(tokens.tokenizer_path())
    ids, offsets = tokens.encode_texts(tokens.tokenizer_path(), pa.array(odd))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in odd
    ]


def test_packing_is_gapless_and_close_to_the_least(docs):
    size = 256
    placed = packing.packed_documents(docs, tokens.tokenizer_path(), end_id=0, size=size).collect()
    sequences, lengths = {}, {}
    for row in placed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        lengths[row.doc_id] = lengths.get(row.doc_id, 0) + row.length
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    assert lengths == {i: len(ids) + 1 for i, ids in encoded().items()}
    assert len(sequences) <= 1.1 * sum(lengths.values()) / size + 1


def test_best_fit_takes_the_tightest_open_sequence():
    import numpy as np

    sequences, offsets = packing.best_fit(np.array([6, 7, 3, 4, 10]), size=10)
    assert len(set(sequences)) == 3
    assert sequences[1] == sequences[2] and sequences[0] == sequences[3] and offsets[2] == 7


def test_quality_measures_and_verdicts(spark, docs):
    good = "\n".join(f"A plain sentence number {i} about {w} and more things." for i, w in enumerate(["tea", "rain", "wood"] * 4))
    found = by_id(quality.with_verdict(docs))
    assert found[1 + 3 * 30].n_repeat_words == 3000 and found[1 + 3 * 30].base_failed
    assert all(r.base_failed for r in found.values() if r.n_words < 50)
    clean = [" ".join(f"{w}{i}" for i, w in enumerate((text or "").split()))[:900] + "." for text in texts()[:12]] * 10
    junk = [" ".join(w + "&&&" for w in text.split()) for text in clean[:12]]
    rows = [(i, text) for i, text in enumerate([*clean, *junk, good])]
    kept = by_id(quality.with_verdict(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(kept[i].kept for i in range(len(clean)))
    assert not any(kept[i].kept for i in range(len(clean), len(clean) + len(junk)))
    # Rows without an id keep their own verdict, and columns named like measures keep their values.
    nameless = spark.createDataFrame(rows, "n_words long, text string").selectExpr("cast(null as long) as doc_id", "*")
    good_rows = quality.good_documents(nameless)
    assert good_rows.schema == nameless.schema
    assert sorted(r.n_words for r in good_rows.collect()) == sorted(i for i, r in kept.items() if r.kept)


def test_empty_tables(spark):
    none = documents(spark, empty=True)
    folder = new_run_dir(spark, "token-test")
    token_files.write_token_files(none, folder, tokens.tokenizer_path(), end_id=1)
    for result in (
        near_duplicates.near_duplicate_groups(none),
        repeated_text.without_repeats(none),
        packing.packed_documents(none, tokens.tokenizer_path(), end_id=0),
        quality.with_verdict(none),
        token_files.token_digests(spark, folder),
    ):
        assert result.count() == 0
