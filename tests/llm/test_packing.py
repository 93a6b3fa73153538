from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from reelmine.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tests.helpers import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    token_ids_to_list,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def fills_by_linear_search(lengths, capacity):
    bin_loads = []
    for length in lengths:
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def expected_pieces(documents, encode, capacity):
    pieces = Counter()
    for doc_id, text in documents:
        token_ids = [*encode(text), 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            pieces[
                doc_id, piece_index, start, end - start, tuple(token_ids[start:end])
            ] += 1
    return pieces


def sequences_of(pieces):
    """Return the token IDs of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += token_ids_to_list(piece.token_ids)
    return sequences


@settings(deadline=None)
@given(st.data(), st.sampled_from([1, 7, 16, 33]))
def test_segment_tree_best_fit_matches_linear_search(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    packer = BestFitPacker(capacity)
    sequence_lengths = Counter()
    for length in lengths:
        sequence_id, offset = packer.place(length)
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths.values()) == fills_by_linear_search(
        lengths, capacity
    )


def test_edge_case_documents_are_split_and_packed_by_best_fit_decreasing(
    spark, vocabulary, encode
):
    boundary_cases = [(20 + n, " a" * n) for n in (254, 255, 256, 511)]
    documents = [
        *make_edge_case_documents(),
        *boundary_cases,
        *((100 + n, generate_text(n, n)) for n in range(1, 70)),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(documents, DOCS_SCHEMA))
    packed = pack_documents(docs, vocabulary, max_tokens=256)
    pieces = packed.collect()

    actual = Counter(
        (*piece[:4], tuple(token_ids_to_list(piece.token_ids))) for piece in pieces
    )
    assert actual == expected_pieces(documents, encode, 256)
    sequences = sequences_of(pieces)
    lengths = sorted((p.length for p in pieces), reverse=True)
    assert sorted(map(len, sequences.values())) == fills_by_linear_search(lengths, 256)
    assembled = assemble_sequences(packed).collect()
    assert {
        row.sequence_id: token_ids_to_list(row.token_ids) for row in assembled
    } == sequences


def test_pooled_packing_is_efficient_and_independent_of_partitioning(spark, vocabulary):
    documents = [(n, " a" * (n * 7 % 50 if n % 3 else 9)) for n in range(900)]
    docs = spark.createDataFrame(documents, DOCS_SCHEMA)
    packed = pack_documents(docs, vocabulary, max_tokens=64, pool_docs=300)
    pieces = packed.collect()
    lengths = [len(token_ids) for token_ids in sequences_of(pieces).values()]
    single_pool_lengths = fills_by_linear_search(
        sorted((p.length for p in pieces), reverse=True), 64
    )
    assert (
        len(pieces) == 900
        and max(lengths) <= 64
        and len(lengths) <= 1.01 * len(single_pool_lengths)
    )
    assert rows(pack_documents(docs.repartition(3), vocabulary, 64, 300)) == rows(
        packed
    )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert (
        pack_documents(spark.createDataFrame([], DOCS_SCHEMA), vocabulary).collect()
        == []
    )
