import itertools
import random

import pytest
import xxhash

from hubloom.llm import queries
from hubloom.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
    simhash,
)
from tests.comparison import assert_rows_equal
from tests.frames import evaluate, create_df
from tests.llm.documents import (
    assert_rows_unchanged,
    documents,
    random_text,
    stored_rows,
    with_clashing_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    majority_bits = ("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
    return int("0" + "".join(majority_bits), 2)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "a  B",
        "É é\xa0x y",
        "a b c d",
        "a a a a b",
        random_text(1, 70_000),
    ]
    actual = evaluate(spark, simhash, "text string", zip(texts))
    assert actual == [signed(reference_simhash(text)) for text in texts]


def reference_connected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in itertools.combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


def test_query_matches_brute_force_pairwise_comparison(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    component_ids = reference_connected_components(fingerprints).items()
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id, n == component_id)
        for n, component_id in component_ids
    ]
    assert_rows_equal(queries.simhash_dedup(spark, sample_dir), expected)


def test_near_duplicates_are_clustered_transitively(spark):
    words = random_text(2, 2150).split()
    texts = {n: " ".join(words[n : n + 2000]) for n in range(150)}
    fingerprints = {n: reference_simhash(text) for n, text in texts.items()}
    component_ids = reference_connected_components(fingerprints)
    assert any(
        (fingerprints[n] ^ fingerprints[component_id]).bit_count() > 4
        for n, component_id in component_ids.items()
    )
    components_df = find_near_duplicates(documents(spark, texts.items()))
    assert_rows_equal(
        components_df.select("doc_id", "component_id"), component_ids.items()
    )


@pytest.mark.parametrize("distance, bucket_size", [(0, 32), (1, 2), (2, 4), (3, 32)])
def test_oversized_buckets_are_split_without_losing_pairs(spark, distance, bucket_size):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(0, 3)) for _ in range(300))
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    fingerprints |= {0, 1, 1 << 63, *(rng.getrandbits(64) for _ in range(50))}
    df = create_df(spark, "fingerprint bigint", zip(map(signed, fingerprints)))
    close_pairs = (
        p
        for p in itertools.combinations(fingerprints, 2)
        if (p[0] ^ p[1]).bit_count() <= distance
    )
    expected = [tuple(sorted(map(signed, pair))) for pair in close_pairs]
    assert_rows_equal(find_close_pairs(df, distance, bucket_size).distinct(), expected)


def test_handles_nulls_duplicates_and_column_collisions(spark):
    text = random_text(3, 5000)
    rows = [
        (1, None),
        (2, " "),
        (5, text),
        (5, text),
        (None, text + " more"),
        (None, "other"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    expected = [(1, 1), (2, 1), (5, 5), (5, 5), (None, 5), (None, None)]
    assert_rows_equal(
        find_near_duplicates(docs).select("doc_id", "component_id"), expected
    )
    assert_rows_unchanged(drop_near_duplicates(docs), docs, [1, 5, None])


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
