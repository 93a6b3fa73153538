import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reelmine.llm import golay
from reelmine.llm.hamming import find_spanning_edges
from reelmine.llm.simhash import (
    ROUTE_ROWS,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import configured
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def flip_bits(value, bits):
    return to_signed_int64(value ^ sum(1 << bit for bit in bits))


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return flip_bits(
        0, [b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)]
    )


def pairs_within_distance(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def make_clustered_fingerprints(seed):
    """Generate one dense cluster of fingerprints, plus chains with steps of Hamming distance 3-5."""
    rng = random.Random(seed)
    values = {
        flip_bits(-1, rng.sample(range(64), rng.randint(0, 6))) for _ in range(150)
    }
    for _ in range(40):
        value = to_signed_int64(rng.getrandbits(64))
        for _ in range(4):
            values.add(
                value := flip_bits(value, rng.sample(range(64), rng.randint(3, 5)))
            )
    return sorted(values)


def test_words_within_two_bits_share_a_codeword():
    flip_masks = np.array([1 << a | 1 << b for a in range(23) for b in range(a + 1)])
    # The Golay code is linear, so testing one representative of each of the 2,048 cosets suffices.
    for word in range(2048):
        codewords = golay.find_nearby_codewords(np.array([word]))[1]
        neighbor_indices, keys = golay.find_nearby_codewords(word ^ flip_masks)
        assert len(codewords) in (1, 6) and len(
            set(neighbor_indices[np.isin(keys, codewords)])
        ) == len(flip_masks)


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_keys_collide_in_some_table_for_any_bit_flip_distribution(distance):
    rng = random.Random(distance)
    tables = golay.get_table_specs(distance)
    segments = range(22), range(22, 43), range(43, 64)

    def get_keys(value, table):
        return set(
            golay.extend_keys(np.zeros(1, np.int64), np.array([value]), table)[0]
        )

    for flip_counts in product(range(distance + 1), repeat=3):
        for _ in range(10 * (sum(flip_counts) == distance)):
            value = to_signed_int64(rng.getrandbits(64))
            neighbor = flip_bits(
                value,
                [b for n, s in zip(flip_counts, segments) for b in rng.sample(s, n)],
            )
            assert any(
                get_keys(value, table) & get_keys(neighbor, table) for table in tables
            )


@pytest.mark.parametrize("seed", range(5))
def test_large_bucket_yields_spanning_forest_of_near_duplicates(seed):
    values = make_clustered_fingerprints(seed)
    forest = find_spanning_edges(np.zeros(len(values), np.int64), np.array(values), 4)
    assert forest.num_rows < len(values)
    edges = zip(*forest.to_pydict().values())
    assert groups(values, edges) == groups(values, pairs_within_distance(values, 4))


@pytest.mark.parametrize(
    ("distance", "route_rows"), [(4, 100_000), (4, 40), (2, 100_000)]
)
def test_connected_components_match_all_pairs_comparison(spark, distance, route_rows):
    values = make_clustered_fingerprints(distance)
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    with configured(spark, {ROUTE_ROWS.key: route_rows}):
        edges = find_near_duplicate_edges(fingerprints, distance).collect()
    assert groups(values, edges) == groups(
        values, pairs_within_distance(values, distance)
    )


def test_groups_and_deduplicates_edge_cases_and_near_duplicates(spark):
    near_duplicates = [
        (100 + n, generate_text(n % 2, 700).upper() + f" extra{n // 2}")
        for n in range(10)
    ]
    documents = [*make_edge_case_documents(), *near_duplicates]
    docs = with_conflicting_columns(spark.createDataFrame(documents, DOCS_SCHEMA))
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    values = {value for _, value in fingerprints}
    components = groups(values, pairs_within_distance(values, 4))
    min_id_by_group = {
        group: min(
            (i for i, value in fingerprints if value in group and i is not None),
            default=None,
        )
        for group in components.values()
    }
    assert max(map(len, min_id_by_group)) > 1
    assert Counter(find_near_duplicate_groups(docs).collect()) == Counter(
        (doc_id, value, min_id_by_group[components[value]])
        for doc_id, value in fingerprints
    )
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        min_id_by_group.values()
    )
    assert set(deduplicated_rows) <= set(docs.collect())


def test_empty_input_returns_no_groups(spark):
    assert (
        find_near_duplicate_groups(spark.createDataFrame([], DOCS_SCHEMA)).collect()
        == []
    )
