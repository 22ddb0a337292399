"""Token ids, sequence files, packing and length histograms against the tokenizer library itself."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendflow.llm import length_histogram, packing, sequence_files
from lendflow.llm.encode import chunk_encoder, vocabulary_path
from tests.llm.corpora import odd_rows, table, words

ROWS = [*odd_rows(), *[(10 + k, " ".join(words(k, 40 * k))) for k in range(60)]]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("text", [
    "", "don't I'VE 12.5%% ***a***", "É́cole ẖ H̱ İstanbul ΟΔΟΣ. ﬁ ½", "<|endoftext|>, x<|endoftext|>! <|ENDOFTEXT|>", "A.B.C... NAÏVE,, 漢字。 😀👍🏽 x\x1fy",
])
def test_chunks_encode_like_whole_texts(library, text):
    assert np.frombuffer(chunk_encoder(vocabulary_path()).text(text.encode()), "<u4").tolist() == library(text)


def test_sequence_files_hold_every_document_in_order(spark, scratch, library):
    docs = table(spark, ROWS).repartition(5)
    index = sequence_files.write_sequences(docs, f"file://{scratch}/store", length=64)
    got = sorted(sequence_files.read_documents(index).collect(), key=lambda r: r.start)
    expected = sorted((r[:2] for r in ROWS), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    start = 0
    for row, (doc_id, text) in zip(got, expected, strict=True):
        ids = [*library(text), 1]
        assert tuple(row) == (doc_id, start, len(ids), checksum(ids))
        start += len(ids)


def test_sequences_have_one_length_and_masked_filling(spark, scratch):
    rows = sequence_files.write_sequences(table(spark, ROWS), f"file://{scratch}/store", length=64).collect()
    for file in {r.file for r in rows}:
        reader = sequence_files.SequenceReader(file)
        used = sum(r.n_tokens for r in rows if r.file == file)
        ids, mask = reader.sequence(used // 64)
        assert len(ids) == len(mask) == 64
        assert mask.sum() == used % 64 and not ids[used % 64 :].any()


def test_pieces_fill_sequences_without_gaps_or_loss(spark, library):
    got = packing.pack_documents(table(spark, ROWS), capacity=256, block_pieces=50).collect()
    expected = []
    for doc_id, text, *_ in ROWS:
        ids = [*library(text), 0]
        expected += [(doc_id, k, at, len(ids[at : at + 256]), checksum(ids[at : at + 256])) for k, at in enumerate(range(0, len(ids), 256))]
    assert Counter(tuple(r)[:5] for r in got) == Counter(expected)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    blocks = len({r.sequence_id >> 32 for r in got})
    assert len(sequences) <= -(-sum(e[3] for e in expected) // 256) + 2 * blocks


def test_exchanges_empty_bins_that_best_fit_leaves():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])  # best fit takes 4 bins of 10 for 30
    bins = packing.improve([[0, 5], [1, 3], [2, 4], [6]], lengths, 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(7))
    assert all(lengths[b].sum() <= 10 for b in bins)


def test_histogram_answers_every_limit(spark, library):
    histogram = length_histogram.length_histogram(table(spark, ROWS))
    lengths = [len(library(r[1])) for r in ROWS]
    assert {r.length: r.documents for r in histogram.collect()} == Counter(lengths)
    limits = length_histogram.context_limits(histogram).cache()
    for r in limits.collect():
        kept = sum(min(n, r.context_limit) for n in lengths)
        assert (r.tokens_kept, r.tokens_lost) == (kept, sum(lengths) - kept)
        assert r.documents_cut == sum(n > r.context_limit for n in lengths)
    for limit in (0, 1, 333, 10**6):
        assert tuple(length_histogram.totals_at(limits, limit).first()) == (sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))


def test_empty_tables_give_empty_results(spark, scratch):
    empty = table(spark, [])
    assert packing.pack_documents(empty).count() == 0
    assert length_histogram.context_limits(length_histogram.length_histogram(empty)).count() == 0
    assert sequence_files.read_documents(sequence_files.write_sequences(empty, f"file://{scratch}/none")).count() == 0


def test_vocabulary_folder_comes_from_the_environment():
    assert vocabulary_path() == os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
