"""End-to-end pipeline tests on a corpus with injected defects. The API key in the corpus is fake."""

import pyarrow as pa

import corpus_pipeline
from eventmill.llm import near_duplicates
from eventmill.llm.bpe import Vocabulary
from tests.llm.support import (
    collect_by_id,
    document,
    documents,
    create_numbered_documents,
    generate_text,
)
from tests.llm.test_bpe import tokenizer_path


def run_pipeline_stages(spark, docs, tmp_path):
    """Run the stages in order and return each stage's output, read back from Parquet."""
    stage_dfs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        stage_dfs.append(docs := spark.read.parquet(str(tmp_path / name)))
    return stage_dfs


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, tmp_path, odd_docs
):
    texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(100, 400)}
    texts[400] = f"{generate_text(400)} api_key: q8Zr3LxP0vKb7WnT2mYc"
    duplicates = {500: texts[100], 501: f"{texts[101]} and more"}
    low_quality = {
        600 + n: generate_text(n).replace(" ", (" | ", "### ")[n % 2])
        for n in range(30)
    }
    rows = [
        document(doc_id, text, source="books" if doc_id % 6 == 0 else "crawl")
        for doc_id, text in (texts | duplicates | low_quality).items()
    ]
    docs = odd_docs.filter("n_chars < 1000 OR n_chars IS NULL")
    docs = docs.unionByName(documents(spark, rows), allowMissingColumns=True)
    *stage_dfs, tokens_df = run_pipeline_stages(spark, docs, tmp_path)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        collect_by_id(df.filter("doc_id >= 100"), "text") for df in stage_dfs
    )
    assert filtered == texts | duplicates
    assert deduplicated == texts
    assert redacted == texts | {400: f"{generate_text(400)} api_key: [REDACTED]"}
    assert mixed.items() < redacted.items()
    assert 0.58 < len(mixed) / len(redacted) < 0.75
    assert sum(doc_id % 6 == 0 for doc_id in mixed) > 45
    token_ids = collect_by_id(tokens_df, "token_ids")
    decoded = (
        Vocabulary.load(tokenizer_path())
        .decode(pa.array(token_ids.values()))
        .to_pylist()
    )
    assert dict(zip(token_ids, decoded, strict=True)) == collect_by_id(
        stage_dfs[-1], "text"
    )


def test_handles_empty_corpus(spark, tmp_path, no_docs):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_deduplication_bounds_tile_replication_with_shared_boilerplate(
    spark, monkeypatch
):
    original_map_groups = near_duplicates.map_groups
    row_counts = []

    def spy_map_groups(df, *args):
        row_counts.append(df.count())
        assert sum(row_counts) < 60 * len(texts)
        return original_map_groups(df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    boilerplate = " ".join(f"shared{i}" for i in range(104))
    unique_word_counts = [20] * 800 + [12, 13]
    texts = [
        boilerplate + "".join(f" {n}-{i}" for i in range(k))
        for n, k in enumerate(unique_word_counts)
    ]
    deduplicated_df = corpus_pipeline.deduplicate(
        spark, create_numbered_documents(spark, texts), ""
    )
    assert sorted(row["doc_id"] for row in deduplicated_df.collect()) == list(
        range(801)
    )
