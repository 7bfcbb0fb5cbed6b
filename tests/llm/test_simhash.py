"""Test SimHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from courtstar.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.tables import create_df


def signed(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = words_of(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def reference_components(fingerprints):
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for left, right in combinations(components, 2):
        if distance(left, right) <= 2:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows and a chain of one-word edits whose ends match only transitively."""
    rng = random.Random(3)
    words = generate_text(rng, 1_500).split()
    edited_rows = []
    for i in range(25):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        edited_rows.append((1_000 - i, " ".join(words)))
    return make_edge_case_rows() + edited_rows


def test_connected_components_match_brute_force(spark, rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    components = reference_components(fp for _, fp in fingerprints)
    assert any(
        distance(*pair) > 2
        for component in components.values()
        for pair in combinations(component, 2)
    )

    def get_min_doc_id(component):
        return min(
            (i for i, fp in fingerprints if fp in component and i is not None),
            default=None,
        )

    actual_df = find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        actual_df,
        [(doc_id, fp, get_min_doc_id(components[fp])) for doc_id, fp in fingerprints],
    )


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark_as_if_large, max_distance
):
    rng = random.Random(4)
    base_fp = rng.getrandbits(64)
    neighbours = {
        base_fp ^ sum(1 << b for b in rng.sample(range(64), n % 5)) for n in range(900)
    }
    fingerprints = sorted(
        map(signed, neighbours | set(range(200)) | {2**63, 2**64 - 1})
    )
    fingerprints_df = create_df(
        spark_as_if_large, "fingerprint long", *zip(fingerprints)
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert_same_rows(
        find_similar_pairs(fingerprints_df, max_distance, bucket_limit=1).distinct(),
        expected,
    )


def test_dedup_keeps_one_full_row_per_component(spark, rows):
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    components = reference_components(
        reference_fingerprint(text) for _, text, *_ in rows
    )
    rows_per_component = Counter(
        components[reference_fingerprint(row.text)] for row in deduped_df.collect()
    )
    assert rows_per_component == Counter(set(components.values()))
