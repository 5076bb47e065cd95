import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from sessioncast.llm import golay
from sessioncast.llm.queries import simhash_duplicates
from sessioncast.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    simhash_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df


def reference_fingerprint(text):
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_words_within_hamming_distance_two_share_a_codeword():
    # The Golay code is linear, so checking the words near the zero codeword covers all words.
    error_table = golay.build_error_table()
    words = golay.bit_flip_masks(golay.WORD_BITS, 3)
    rows, codewords = golay.find_nearby_codewords(words, error_table)
    assert set(np.bincount(rows)) == {1, 6}
    for flip_mask in golay.bit_flip_masks(golay.WORD_BITS, 2):
        flipped_rows, flipped_codewords = golay.find_nearby_codewords(
            words ^ flip_mask, error_table
        )
        shared_keys = np.intersect1d(
            rows << golay.INDEX_BITS | codewords,
            flipped_rows << golay.INDEX_BITS | flipped_codewords,
        )
        assert len(np.unique(shared_keys >> golay.INDEX_BITS)) == len(words)


def test_fingerprints_match_reference():
    for text in [
        *EDGE_CASE_TEXTS,
        "four words tie bits",
        "a b c " * 5,
        generate_text(1, 70_000),
    ]:
        assert fingerprint((text or "").encode(), 3) % 2**64 == reference_fingerprint(
            text
        )


@pytest.mark.parametrize(
    ("distance", "bucket_rows"),
    [(2, 1024), (2, 3), (2, 0), (0, 1024), (1, 3), (3, 3), (4, 1024)],
)
def test_linked_components_match_brute_force(spark, distance, bucket_rows):
    rng, fingerprints = Random(distance), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints.add(value - 2**63)
    edges = link_fingerprints(
        make_df(spark, "node long", *zip(fingerprints)), distance, bucket_rows
    ).collect()
    expected = find_near_duplicate_pairs(
        {value: value for value in fingerprints}, distance
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected
    )


def test_dense_cluster_has_bounded_edge_count(spark):
    fingerprints = golay.bit_flip_masks(64, 2).tolist()
    edges = link_fingerprints(
        make_df(spark, "node long", *zip(fingerprints)), 2, 1024
    ).collect()
    assert len(set(reference_components(fingerprints, edges).values())) == 1
    assert len(edges) < 10 * len(fingerprints)


def test_sample_groups_match_brute_force(
    spark, small_sample, sample_texts, as_on_a_cluster
):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    roots = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    assert len(set(roots.values())) < len(roots)
    assert_rows(
        simhash_duplicates(spark, small_sample),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
            for doc_id in fingerprints
        ],
    )


@pytest.fixture
def odd_documents(spark):
    long_text = generate_text(2, 5_000)
    rows = [
        (5, None),
        (3, ""),
        (4, " \n"),
        (7, long_text),
        (7, long_text),
        (8, long_text + " end"),
        (None, long_text.upper()),
    ]
    return with_conflicting_columns(
        documents(spark, *rows, (None, generate_text(3)), (7, generate_text(4))),
        "identity",
        "copy",
        "node",
        "leader",
    )


def test_edge_case_rows_are_grouped(odd_documents):
    expected = [
        (5, 3),
        (3, 3),
        (4, 3),
        (7, 7),
        (7, 7),
        (8, 7),
        (None, 7),
        (None, None),
        (7, 7),
    ]
    assert_rows(
        simhash_groups(odd_documents).select("doc_id", "component_id"), expected
    )


def test_deduplication_keeps_one_full_row_per_group(odd_documents):
    expected = [
        (3, ""),
        (7, generate_text(2, 5_000)),
        (None, generate_text(3)),
        (7, generate_text(4)),
    ]
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert_rows(deduplicated_df, [(*row, *["clutter"] * 4) for row in expected])


def test_empty_input_returns_no_groups(spark):
    assert_rows(simhash_groups(documents(spark)), [])
