"""Test winnowing against a reference implementation and verify its detection guarantee."""

from functools import reduce
from operator import xor
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventmill.llm.fingerprints import WinnowingConfig, fingerprint, jaccard_similarity
from tests.llm.support import (
    LONG_TEXT,
    collect_by_id,
    document,
    documents,
    create_numbered_documents,
    generate_text,
)

SPARK_HASH_SEED = 42


def reference_fingerprints(text, config):
    """Compute fingerprints naively by hashing each n-gram from scratch and scanning each window."""

    def rotate_left(value, bits):
        return (value << bits | value >> 64 - bits) % 2**64

    word_hashes = [
        xxh64_intdigest(word.encode(), SPARK_HASH_SEED) for word in text.lower().split()
    ]
    ngrams = (
        word_hashes[i : i + config.gram]
        for i in range(len(word_hashes) - config.gram + 1)
    )
    hashes = [
        reduce(xor, map(rotate_left, reversed(ngram), range(64))) for ngram in ngrams
    ]
    hashes = [(value + 2**63) % 2**64 - 2**63 for value in hashes]
    windows = (
        range(i, i + config.window) for i in range(len(hashes) - config.window + 1)
    )
    min_positions = {
        min(reversed(window), key=hashes.__getitem__) for window in windows
    }
    return [{"position": i, "hash": hashes[i]} for i in sorted(min_positions)]


@pytest.mark.parametrize(
    "winnowing", [WinnowingConfig(), WinnowingConfig(gram=1, window=3)]
)
def test_selects_rightmost_minimum_hash_per_window(spark, winnowing):
    texts_with_ties = [
        " ".join(Random(seed).choices(["a", "A", "b"], k=80)) for seed in range(20)
    ]
    texts = [
        *texts_with_ties,
        "same " * 30,
        *(generate_text(seed, 12 + seed) for seed in range(30)),
    ]
    fingerprints = collect_by_id(
        fingerprint(create_numbered_documents(spark, texts), winnowing), "marks"
    )
    assert fingerprints == {
        doc_id: reference_fingerprints(text, winnowing)
        for doc_id, text in enumerate(texts)
    }


def test_detects_shared_passage_of_guaranteed_length_at_correct_offset(spark):
    passages = [
        generate_text(f"passage{n}", WinnowingConfig().guarantee) for n in range(40)
    ]
    texts = [
        f"{generate_text(f'{prefix_len}-{n}', prefix_len)}\n{passage}  {generate_text(f'{n}-{prefix_len}')}"
        for n, passage in enumerate(passages)
        for prefix_len in (7, 20)
    ]
    fingerprints = collect_by_id(
        fingerprint(create_numbered_documents(spark, texts)), "marks"
    )
    for doc_id in range(0, len(texts), 2):
        shifted = [
            {**fp, "position": fp["position"] + 13} for fp in fingerprints[doc_id]
        ]
        assert any(fp in fingerprints[doc_id + 1] for fp in shifted)


def test_ten_word_overlap_produces_shared_fingerprint(spark):
    texts = [
        f"{generate_text(f'before{side}{n}')} {generate_text(n, 10)} {generate_text(f'after{side}{n}')}"
        for n in range(100)
        for side in "ab"
    ]
    fingerprinted_df = fingerprint(create_numbered_documents(spark, texts))
    hashes = collect_by_id(
        fingerprinted_df.withColumn("hashes", F.col("marks.hash")), "hashes"
    )
    assert all(
        set(hashes[doc_id]) & set(hashes[doc_id + 1])
        for doc_id in range(0, len(texts), 2)
    )


def test_text_shorter_than_window_uses_minimum_ngram_hash(spark):
    texts = [generate_text(seed, 5 + seed % 5) for seed in range(50)]
    fingerprints = collect_by_id(
        fingerprint(create_numbered_documents(spark, texts)), "marks"
    )
    for doc_id, text in enumerate(texts):
        single_window_config = SimpleNamespace(gram=5, window=len(text.split()) - 4)
        assert fingerprints[doc_id] == reference_fingerprints(
            text, single_window_config
        )


def test_jaccard_similarity_compares_distinct_hashes(spark):
    def make_fingerprints(*hashes):
        values = F.lit(list(hashes)).cast("array<bigint>")
        return F.transform(values, lambda value: F.struct(value.alias("hash")))

    pairs = [
        (make_fingerprints(1, 2, 2, 3), make_fingerprints(2, 3, 4)),
        (make_fingerprints(), make_fingerprints()),
        (make_fingerprints(1), make_fingerprints()),
    ]
    assert spark.range(1).select(
        *(jaccard_similarity(*pair) for pair in pairs)
    ).first() == (0.5, 1, 0)


def test_distinct_texts_with_duplicate_or_null_ids_are_fingerprinted_separately(spark):
    ids = {"a": 1, "b": 1, "c": None, "d": None}
    docs = documents(
        spark, [document(ids[name], generate_text(name), source=name) for name in ids]
    )
    fingerprints = collect_by_id(fingerprint(docs), "marks", "source")
    assert fingerprints == {
        name: reference_fingerprints(generate_text(name), WinnowingConfig())
        for name in ids
    }


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, capsys):
    fingerprinted_df = fingerprint(odd_docs)
    fingerprints = collect_by_id(fingerprinted_df, "marks")
    assert fingerprints[1] == fingerprints[2] == fingerprints[3] == []
    assert len(fingerprints[4]) == len(fingerprints[-10]) == 1
    assert fingerprints[6] == fingerprints[7]
    assert fingerprints[8] == reference_fingerprints(LONG_TEXT, WinnowingConfig())
    deduplicated_df = fingerprinted_df.filter("doc_id = 6").select(
        "source", "start", "`a.b`"
    )
    assert deduplicated_df.collect() == [("web", "x", "x")]
    assert fingerprint(no_docs).collect() == []
    fingerprinted_df.explain()
    assert "Python" not in capsys.readouterr().out
