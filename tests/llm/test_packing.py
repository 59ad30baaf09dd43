"""Test encoding against the reference tokenizer and packing against a sequential round-robin."""

import os
import zlib
from collections import Counter, deque

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64
from tokenizers import Tokenizer

from curbcast.llm import queries
from curbcast.llm.packing import (
    TOKEN_PARTS,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from curbcast.llm.tokenizing import DEFAULT_VOCABULARY, Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_pandas_table,
    generate_text,
    make_document_rows,
)

FRAGMENTS = [
    *" \n\t\r.,'1é  　\x85\x1c\x00漢😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "A",
    "<|endoftext|>",
]
ROWS = [
    *make_document_rows(
        (generate_text(20 + 31 * n % 400, n) for n in range(40)), source="books"
    ),
    *make_document_rows(
        (generate_text(150, n) for n in range(40, 60)), 100, source="news"
    ),
    *make_document_rows(["tiny source"], 200, source="rare"),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_word_cache_preserves_token_ids(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


def test_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def simulate_deficit_round_robin(queues, shares, tokens_per_round):
    """Return the source of each token in sequential deficit round-robin order."""
    deficits, stream = [0] * len(queues), []
    while any(queues):
        for i, queue in enumerate(queues):
            deficits[i] += max(round(shares[i] * tokens_per_round * TOKEN_PARTS), 1)
            while queue and deficits[i] >= TOKEN_PARTS:
                stream.append(queue.popleft())
                deficits[i] -= TOKEN_PARTS
    return stream


def sort_by_id_and_token_hash(spark, encoder, rows):
    """Sort rows by doc_id (nulls first), breaking ties by the hash of their token IDs."""
    encoded = encoder.encode(pa.array([row[1] or "" for row in rows])).to_pylist()
    hashes = spark.range(1).select(*(xxhash64(lit(ids)) for ids in encoded)).first()
    hash_by_row = dict(zip(rows, hashes))
    return sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_by_row[row])
    )


def interleave_by_source(rows, tokenize):
    """Sort rows by the fraction of their source's tokens preceding each document's midpoint."""
    source_totals, midpoints = Counter(), []
    for _, text, _, source, _ in rows:
        num_tokens = len(tokenize(text)) + 1
        midpoints.append((source_totals[source] + num_tokens / 2, source))
        source_totals[source] += num_tokens
    fractions = [midpoint / source_totals[source] for midpoint, source in midpoints]
    return [rows[i] for i in np.argsort(fractions, kind="stable")]


@pytest.mark.parametrize(
    ("mixture", "named", "shares"),
    [
        (PackingConfig(64), ["books", "news", "rare", "web"], None),
        (PackingConfig(100, max_queues=1), ["web"], None),
        (
            PackingConfig(64, targets={"news": 0.61, "books": 0.29}),
            ["books", "news"],
            [0.1, 0.29, 0.61],
        ),
        (
            PackingConfig(64, windows_per_round=16),
            ["books", "news", "rare", "web"],
            None,
        ),
    ],
    ids=["as in the corpus", "pooled sources", "targets", "long rounds"],
)
def test_packing_matches_sequential_round_robin(
    spark, encoder, ids_of, mixture, named, shares
):
    packed_df = pack_documents(
        make_documents_df(spark, ROWS).repartition(3),
        mixture,
        keep=["doc_id", "source"],
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    global_offsets = [
        chunk.sequence_id * mixture.window + chunk.offset for chunk in chunks
    ]
    assert (
        global_offsets
        == np.cumsum([0, *(chunk.length for chunk in chunks[:-1])]).tolist()
    )
    assert all(0 < chunk.length <= mixture.window - chunk.offset for chunk in chunks)

    def get_queue_index(source):
        return named.index(source) + 1 if source in named else 0

    rows = sort_by_id_and_token_hash(spark, encoder, ROWS)
    queues = [deque() for _ in range(len(named) + 1)]
    for doc_id, text, _, source, _ in (
        rows if mixture.targets else interleave_by_source(rows, ids_of)
    ):
        queues[get_queue_index(source)] += [(doc_id, get_queue_index(source))] * (
            len(ids_of(text)) + 1
        )
    shares = shares or [len(queue) / sum(map(len, queues)) for queue in queues]
    stream = [
        (chunk.doc_id, get_queue_index(chunk.source))
        for chunk in chunks
        for _ in range(chunk.length)
    ]
    assert stream == simulate_deficit_round_robin(
        queues, shares, mixture.window * mixture.windows_per_round
    )

    partial_docs, complete_docs = {}, []
    for chunk in chunks:
        ids = partial_docs.setdefault(chunk[:2], [])
        assert chunk.start == len(ids)
        ids += np.frombuffer(chunk.ids, "<u4").tolist()
        if len(ids) == chunk.doc_tokens:
            complete_docs.append((chunk.doc_id, *partial_docs.pop(chunk[:2])))
    assert Counter(complete_docs) == Counter(
        (row[0], *ids_of(row[1]), 0) for row in ROWS
    )


def test_sources_sharing_a_queue_stay_proportional(spark):
    rows = [
        row
        for n in range(100)
        for row in make_document_rows(
            [generate_text(8, n)] * 20, 20 * n, source=f"site{n}" if n else None
        )
    ]
    chunks_pdf = (
        pack_documents(make_documents_df(spark, rows), keep=["source"])
        .toPandas()
        .fillna("")
    )
    running_totals = chunks_pdf.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    ).cumsum()
    overall_progress = running_totals.sum(axis=1) / chunks_pdf.length.sum()
    assert running_totals.shape[1] > PackingConfig.max_queues
    # Each document is 5% of its source, and every source must drift by less than two documents.
    max_drift = (
        (running_totals / running_totals.iloc[-1])
        .sub(overall_progress, axis=0)
        .abs()
        .to_numpy()
        .max()
    )
    assert max_drift < 0.1


def test_only_last_sequence_is_padded(spark, ids_of):
    config = PackingConfig(16, end_id=50256)
    texts = [generate_text(20, 1), None, generate_text(9, 2)]
    packed_df = pack_documents(
        make_documents_df(spark, make_document_rows(texts)), config
    )
    sequences = sorted(assemble_sequences(packed_df, config).collect())
    stream = [token for text in texts for token in [*ids_of(text), 50256]]
    assert sum(sequence.n_tokens for sequence in sequences) == len(stream)
    ids = np.frombuffer(b"".join(sequence.ids for sequence in sequences), "<u4")
    assert ids.tolist() == stream + [50256] * (-len(stream) % 16)


def test_packing_manifest_has_corpus_mixture_and_valid_checksums(
    spark, sample_dir, ids_of
):
    chunks_pdf = queries.packing_manifest(spark, sample_dir).toPandas()
    docs_pdf = read_pandas_table(sample_dir, "documents")
    ids = {
        row.doc_id: np.array([*ids_of(row.text), 0], "<u4")
        for row in docs_pdf.itertuples()
    }
    expected = [
        zlib.crc32(ids[c.doc_id][c.start : c.start + c.length])
        for c in chunks_pdf.itertuples()
    ]
    assert list(chunks_pdf.ids_crc32) == expected
    assert chunks_pdf.length.sum() == sum(map(len, ids.values()))
    token_counts = chunks_pdf.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    targets = 1024 * token_counts.sum() / chunks_pdf.length.sum()
    assert (token_counts.iloc[1:-1] - targets).abs().to_numpy().max() < len(targets) / 2
