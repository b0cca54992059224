import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feira.llm.bin_evolution import Island
from feira.llm.byte_pairs import BytePairEncoder
from feira.llm.corpus import tokenizer_file
from feira.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    assign_sequences,
    packing_manifest,
    tokenize_and_chunk,
)
from feira.sources.scratch import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples

VOCABULARY = tokenizer_file("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(VOCABULARY)
ENCODER = BytePairEncoder(VOCABULARY)


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def generate_triplet_lengths(num_bins, capacity=1000):
    """Generate triplets of lengths that fill ``num_bins`` bins exactly, a hard case for greedy packing."""
    rng = random.Random(0)
    pairs = [
        (rng.randrange(380, 490), rng.randrange(250, 260)) for _ in range(num_bins)
    ]
    return [
        length
        for first, second in pairs
        for length in (first, second, capacity - first - second)
    ]


def create_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id bigint, piece int, length bigint")
    )


def count_sequences(assignments, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    end_offsets = {}
    for row in sorted(assignments, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets.get(row["sequence_id"], 0)
        end_offsets[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(" \n\t'sdlé1.,×Ж  日") | st.text(), min_size=1, max_size=4))
def test_token_ids_match_reference_tokenizer(texts):
    assert ENCODER(pa.array(texts, pa.string())).to_pylist() == list(map(ids_of, texts))


def test_chunks_cover_all_tokens_of_each_document(spark, small_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_sample_rows(small_dir, "documents")),
    ]
    texts += [" a" * 1023, " a" * 1024, generate_text(1, 30_000), "z" * 100_000]
    rows = [*enumerate(texts), (None, "no id"), (4, "x")]
    manifest_df = packing_manifest(create_documents_df(spark, rows))
    assignments = collect_dicts(manifest_df)
    expected = []
    for doc_id, text in rows:
        ids = np.array([*ids_of(text), 2], "<u4")
        boundaries = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        for piece, (start, end) in enumerate(itertools.pairwise(boundaries)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert sorted((tuple(row.values())[:5] for row in assignments), key=str) == sorted(
        expected, key=str
    )
    lengths = np.array([row["length"] for row in assignments])
    assert (
        count_sequences(assignments, 1024)
        <= Island(lengths, 1024, [0]).lower_bound() + 1
    )


def test_assembled_sequences_preserve_token_ids(spark):
    texts = [generate_text(seed, seed) for seed in range(12)]
    assigned_df = assign_sequences(
        tokenize_and_chunk(
            create_documents_df(spark, enumerate(texts)), VOCABULARY, 64
        ),
        64,
    )
    ids_by_doc = {}
    for sequence in collect_dicts(assemble_sequences(assigned_df)):
        chunks = np.split(
            np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:]
        )
        ids_by_doc |= {
            doc_id: chunk.tolist()
            for doc_id, chunk in zip(sequence["doc_ids"], chunks, strict=True)
        }
    assert ids_by_doc == {
        doc_id: [*ids_of(text), 2] for doc_id, text in enumerate(texts)
    }


def test_island_model_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = generate_triplet_lengths(80)
    config = EvolutionConfig(shard_size=120, children=150)
    greedy_bin_count = Island(np.array(lengths), 1000, [0]).founders(1)[0].max() + 1
    assigned_df, repartitioned_df = (
        assign_sequences(create_pieces_df(spark, lengths).repartition(n), 1000, config)
        for n in (1, 5)
    )
    assert count_sequences(collect_dicts(assigned_df), 1000) <= 85 < greedy_bin_count
    assert collect_tuples(
        assigned_df, "doc_id", "sequence_id", "offset"
    ) == collect_tuples(repartitioned_df, "doc_id", "sequence_id", "offset")


def test_crossover_injects_whole_bins_and_unassigns_displaced_items():
    island = Island(np.array([6, 4, 3, 5, 9]), 10, [0])
    child = island.cross(
        receiver=np.array([0, 1, 0, 1, 2]), donor=np.array([0, 0, 1, 2, 3])
    )
    assert child.tolist() == [5, 5, -1, -1, 2]


@pytest.mark.parametrize(
    ("lengths", "fewest"),
    [([10], 1), ([5, 5], 1), ([6, 6, 6], 3), ([7, 7, 4, 4, 4], 4)],
)
def test_lower_bound(lengths, fewest):
    assert Island(np.array(lengths), 10, [0]).lower_bound() == fewest


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        assign_sequences(create_pieces_df(spark, [5, 11, 0, None]), 10)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(packing_manifest(create_documents_df(spark, []))) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(tokenizer_file("word_bpe_49k.json"))
