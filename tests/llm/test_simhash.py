from __future__ import annotations

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_test_data,
    words_of,
)
from tests.samples import frame
from thermotill.llm import queries
from thermotill.llm.hamming_trie import find_pairs_within_distance
from thermotill.llm.simhash import find_near_duplicates


def fingerprint(text: str | None) -> int:
    words = words_of((text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)), 2
    )


def reference_components(rows, max_distance: int):
    fingerprints = [fingerprint(text) for _, text in rows]
    components = {value: {value} for value in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= max_distance:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    for (doc_id, _), simhash in zip(rows, fingerprints):
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[simhash]
        ]
        yield doc_id, simhash, min((n for n in ids if n is not None), default=None)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("max_distance", "subtree_size"), [(2, 9000), (3, 60), (0, 500), (1, 500)]
)
def test_trie_join_finds_each_pair_within_distance_once(
    spark, max_distance, subtree_size
):
    rng = random.Random(max_distance)
    values = {0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(40))}
    values |= {0xABC << 52 | rng.getrandbits(52) for _ in range(40)}
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.add(rng.choice(sorted(values)) ^ flip_mask)
    df = frame(spark, "fingerprint bigint", [[signed(value)] for value in values])
    actual = rows_of(find_pairs_within_distance(df, max_distance, subtree_size))
    expected = [
        (a, b)
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    assert sorted(map(sorted, actual)) == sorted(
        sorted(map(signed, pair)) for pair in expected
    )


def test_components_handle_edge_case_texts_and_transitive_matches(spark):
    words = generate_text(1, 600).split()
    revisions = []
    for i in range(0, 600, 10):
        words[i] = "edited"
        revisions.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c d",
        generate_text(2, 70_000),
        *revisions[::-1],
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "ONE"), (None, "all by itself")]
    expected = [
        (n, signed(value), min_id) for n, value, min_id in reference_components(rows, 2)
    ]
    assert_rows_equal(find_near_duplicates(documents(spark, rows)), expected)
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(expected, 2)
    )


def test_empty_table_has_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_documents_match_brute_force(spark, small):
    rows = read_test_data(small, "documents", "doc_id", "text")
    expected = [
        (n, f"{value:016x}", min_id)
        for n, value, min_id in reference_components(rows, 2)
    ]
    assert_rows_equal(queries.near_copies(spark, small), expected)
