"""Small test corpora and helpers. All texts are synthetic."""

from random import Random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh sh ly ing".split(),
    "de": "ch ein sch ung keit ver zu pf tz ü ä ö ß ge ach".split(),
    "ru": "ст но то на ен ов ни ра во ко ро ли".split(),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id key label row count copies kept rate score spans marks values start secrets licenses "
    "token_ids decoded domain digest node quality_score component_id n_links a.b"
).split()


def generate_text(seed, num_words=60, lang="en"):
    """Generate seeded random pseudo-words from the syllables for ``lang``."""
    rng = Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def document(doc_id, text, lang="en", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text))


def documents(spark, rows):
    columns = zip(*rows, strict=True) if rows else [[]] * len(DOCUMENT_SCHEMA)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), DOCUMENT_SCHEMA)
    ).coalesce(2)


def create_numbered_documents(spark, texts):
    return documents(
        spark, [document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns),
    )


def collect_by_id(df, value_column, id_column="doc_id"):
    table = df.select(id_column, value_column).toArrow()
    return dict(zip(*(values.to_pylist() for values in table.columns), strict=True))


def reference_connected_components(nodes, edges):
    """Map each node to the smallest ID in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


LONG_TEXT = generate_text("long", 150_000)
EDGE_CASE_ROWS = [
    document(1, None),
    document(2, ""),
    document(3, " \t\r\n"),
    document(4, "1234 ?!", lang=None),
    document(5, generate_text(5), source=None),
    document(6, generate_text(6)),
    document(6, generate_text(6)),
    document(7, generate_text(6)),
    document(8, LONG_TEXT),
    document(9, "z" * 100_000),
    document(-10, "nul \x00 \U0001f600 中文 \ufeff"),
    document(None, generate_text(11)),
    (None,) * 5,
]
