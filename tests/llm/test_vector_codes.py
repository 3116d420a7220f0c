"""Vector codes against a plain version of the same rounds, over made-up vectors."""

import math
import random

import numpy as np
import pytest

from litgraph.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, n string"


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks when every round compares every part with every entry."""
    usable = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    usable.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    size = len(usable[0][1])
    usable = [r for r in usable if len(r[1]) == size]
    whole = np.floor(np.array([r[1] for r in usable], np.float64) * 1024).astype(np.int64)
    cuts = [size * i // parts for i in range(parts + 1)]
    spans = list(zip(cuts, cuts[1:]))
    book = whole[:entries].copy()
    for turn in range(rounds + 1):
        far = [((whole[:, None, a:b] - book[None, :, a:b]) ** 2).sum(2) for a, b in spans]
        codes = np.stack([f.argmin(1) for f in far], 1)
        if turn < rounds:
            for part, (a, b) in enumerate(spans):
                for entry in set(codes[:, part].tolist()):
                    mine = whole[codes[:, part] == entry, a:b]
                    book[entry, a:b] = mine.sum(0) // len(mine)
    error = sum(f.min(1) for f in far)
    return sorted(zip([(r[0] is None, r[0], r[2]) for r in usable], codes.tolist(), error.tolist(),
                      strict=True), key=repr), book


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with ties, copies and unusable rows."""
    draw = random.Random(3)
    centres = [[draw.uniform(-1, 1) for _ in range(8)] for _ in range(12)]
    out = [(i, [round(x + draw.gauss(0, 0.1), 1) for x in draw.choice(centres)], i % 3 or None)
           for i in range(300)]
    out += [out[7], out[8], (None, out[9][1], 1), (900, [0.0] * 8, None), (901, [3e4] * 8, 2)]
    return out + [(902, None, 1), (903, [], 1), (904, [None] + [0.5] * 7, 1), (905, [0.5] * 3, 1),
                  (906, [float("nan")] * 8, 1), (907, [float("-inf")] * 8, 1)]


@pytest.mark.parametrize(("parts", "entries", "rounds"), [(4, 16, 4), (3, 400, 2), (1, 5, 9)])
def test_codes_equal_those_of_complete_rounds(spark, rows, parts, entries, rounds):
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    found, book, cuts = vector_codes.compress(vectors, parts, entries, rounds)
    got = sorted((((r.vec_id is None, r.vec_id, r.label), r.codes, r.error)
                  for r in found.collect()), key=repr)
    want, entries_wanted = plain(rows, parts, entries, rounds)
    assert got == want
    assert np.array_equal(book, entries_wanted) and cuts[-1] == 8


def test_a_part_whose_entry_stays_prefers_the_lower_of_equal_entries():
    block, book = np.array([[4], [4], [9]]), np.array([[3], [5], [9]])
    moved = np.array([True, False, False])
    entry, distance = vector_codes.reassign(block, book, moved, np.array([1, 1, 2]),
                                            np.array([1, 1, 0]))
    assert entry.tolist() == [0, 0, 2] and distance.tolist() == [1, 1, 0]


def test_vectors_without_any_usable_row_give_no_codes(spark):
    for some in ([], [(1, None, 1, "x", "y")]):
        found, book, _ = vector_codes.compress(spark.createDataFrame(some, SCHEMA))
        assert found.count() == 0 and found.columns == ["vec_id", "label", "codes", "error"]
        assert book.size == 0


def test_components_too_large_to_square_count_as_the_largest_that_fits(spark):
    vectors = spark.createDataFrame(
        [(1, [3e38, 0.0], 1, "", ""), (2, [-3e38, 0.0], 1, "", "")], SCHEMA)
    found, book, _ = vector_codes.compress(vectors, 2, 1, 1)
    assert all(r.error > 0 for r in found.collect()) and book.tolist() == [[0, 0]]
