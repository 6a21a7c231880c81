"""Test encoding, token counts and packing against the reference tokenizer run on each text."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from seismark.llm import packing, token_counts
from seismark.llm.batches import TextBuffer
from seismark.llm.tokenizer import DEFAULT_TOKENIZER, ByteLevelEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
    collect_sorted_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t.,'!a1é日🙂\u00a0\u2003\u0085\x1c\x00",
    "  ",
    "'s",
    "'ll",
    "The",
    "<|endoftext|>",
]


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def encode(text: str | None, name: str = DEFAULT_TOKENIZER):
    return tokenizer(name).encode(text or "", add_special_tokens=False)


@cache
def word_encoder() -> ByteLevelEncoder:
    definition = Path(tokenizer_path()).read_text(encoding="utf-8")
    assert ByteLevelEncoder.suits(definition)
    return ByteLevelEncoder(definition)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_word_encoder_matches_reference_tokenizer(texts):
    buffer = TextBuffer.of(pa.array(texts))
    (ids, bounds), tokens = word_encoder().ids(buffer), word_encoder().spans(buffer)
    text_offsets = accumulate(map(len, texts), initial=0)
    for text, text_offset, (a, b) in zip(texts, text_offsets, pairwise(bounds)):
        assert ids[a:b].tolist() == encode(text).ids
        spans = zip(tokens.starts[a:b] - text_offset, tokens.ends[a:b] - text_offset)
        assert list(spans) == encode(text).offsets


def brute_force_token_counts(doc_id, sections, rule, name):
    sections = [section or "" for section in sections or [""]]
    spans = list(pairwise(accumulate(map(len, sections), initial=0)))
    offsets = encode("".join(sections), name).offsets
    attributed, crossing = Counter(), Counter()
    for start, end in offsets:
        overlaps = {i: min(end, b) - max(start, a) for i, (a, b) in enumerate(spans)}
        overlapping = [i for i, overlap in overlaps.items() if overlap > 0]
        section_by_rule = {
            "first": overlapping[0],
            "last": overlapping[-1],
            "largest": max(overlapping, key=overlaps.get),
        }
        attributed[section_by_rule[rule]] += 1
        crossing[section_by_rule[rule]] += len(overlapping) > 1
    return [
        (doc_id, i, *span, attributed[i], crossing[i], len(offsets))
        for i, span in enumerate(spans)
    ]


@pytest.mark.parametrize(
    ("rule", "name"),
    [
        *((rule, DEFAULT_TOKENIZER) for rule in token_counts.ATTRIBUTION_RULES),
        ("largest", "word_bpe_49k.json"),
    ],
)
def test_section_token_counts_follow_attribution_rule(spark, rule, name):
    rng = random.Random(1)
    sections = [None, [], [None, ""], ["inter", "", None, "n", "ational"], ["th", "at"]]
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        *["Several longer words follow each other"] * 30,
    ]:
        split_points = sorted(rng.choices(range(len(text) + 1), k=5))
        sections.append([text[a:b] for a, b in pairwise([0, *split_points, len(text)])])
    rows = [*enumerate(sections), (3, sections[3])]
    docs = make_df(
        spark, [*rows, (None, ["no id"])], "doc_id long, parts array<string>"
    )

    expected = sorted(
        count for row in rows for count in brute_force_token_counts(*row, rule, name)
    )
    counts = token_counts.count_section_tokens(
        docs, col("parts"), rule, tokenizer_path(name)
    )
    assert collect_sorted_rows(counts) == expected
    assert sum(count[5] for count in expected) > 20


def test_line_token_counts_sum_to_document_totals(spark):
    texts = [*EDGE_CASE_TEXTS, "a line\n" * 200_000]
    counts = token_counts.count_section_tokens(
        documents(spark, enumerate(texts)), token_counts.lines()
    )
    totals = counts.groupBy("doc_id").agg(F.sum("tokens"), F.max("end"))
    assert collect_sorted_rows(totals) == [
        (i, len(encode(t)), len(t or "")) for i, t in enumerate(texts)
    ]


def test_field_token_counts_include_separator(spark):
    docs = documents(spark, [(1, "Hello world", "en", None)])
    counts = token_counts.count_field_tokens(
        docs, ["lang", "source", "text"], separator="\n"
    )
    assert collect_sorted_rows(counts, "field", "tokens") == [
        ("lang", 2),
        ("source", 1),
        ("text", 2),
    ]


def test_documents_decompose_losslessly_into_power_of_two_chunks(spark):
    texts = [*EDGE_CASE_TEXTS, " a" * 2599, " a" * 2047, " a" * 2048]
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(
        packing.decompose_documents(
            documents(spark, enumerate(texts)), end_id=1
        ).collect()
    ):
        chunks_by_doc[chunk.doc_id].append(chunk)

    for doc_id, text in enumerate(texts):
        ids = []
        for chunk in chunks_by_doc[doc_id]:
            assert (chunk.start, 4 * chunk.length) == (len(ids), len(chunk.ids))
            assert chunk.length.bit_count() == 1 and chunk.length <= 2048
            ids += np.frombuffer(chunk.ids, "<u4").tolist()
        assert ids == [*encode(text).ids, 1]
        assert {chunk.doc_tokens for chunk in chunks_by_doc[doc_id]} == {len(ids)}
    lengths = [
        [chunk.length for chunk in chunks_by_doc[len(EDGE_CASE_TEXTS) + i]]
        for i in range(3)
    ]
    assert lengths == [[2048, 512, 32, 8], [2048], [2048, 1]]


def test_sequences_have_contiguous_ids_and_are_batched_by_length(spark, set_conf):
    rng = random.Random(2)
    rows = [(i, random_text(rng, rng.randrange(60))) for i in range(300)]
    docs = documents(spark, [*rows, rows[0], (None, "no id")])
    packed = packing.pack_sequences(docs, end_id=1, max_length=64, batch_tokens=256)
    sequences = collect_sorted_rows(
        packed, "sequence_id", "length", "bucket", "batch", "doc_id", "start"
    )

    assert [row[0] for row in sequences] == list(range(len(sequences)))
    assert sum(row[1] for row in sequences) == sum(
        len(encode(t)) + 1 for _, t in [*rows, rows[0]]
    )
    tokens_by_bucket = Counter()
    for _, length, bucket, batch, *_ in sequences:
        assert (length, batch) == (2**bucket, tokens_by_bucket[bucket] // 256)
        tokens_by_bucket[bucket] += length

    set_conf("spark.sql.shuffle.partitions", 50)
    repacked = packing.pack_sequences(
        docs.repartition(3), end_id=1, max_length=64, batch_tokens=256
    )
    assert collect_sorted_rows(repacked) == collect_sorted_rows(packed)


def test_empty_input_produces_no_counts_or_sequences(spark):
    docs = documents(spark, [])
    assert token_counts.count_section_tokens(docs, token_counts.lines()).collect() == []
    assert packing.pack_sequences(docs, end_id=1).collect() == []


def test_invalid_parameters_raise_value_error(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.decompose_documents(documents(spark, []), end_id=1, max_length=1000)
    with pytest.raises(ValueError, match="rule"):
        token_counts.count_section_tokens(
            documents(spark, []), token_counts.lines(), "middle"
        )
