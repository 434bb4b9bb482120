"""Fingerprint documents by winnowing, using only built-in Spark functions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting".
Each n-gram of ``gram`` tokens gets a rolling hash. The minimum of every ``window`` consecutive
hashes (the rightmost on ties) is recorded with its position as a mark. Two texts that share a run
of ``gram + window - 1`` tokens are therefore guaranteed to share a mark, while a match shorter than
``gram`` tokens produces none.

Spark interprets higher-order array functions but generates code for row expressions. Windows are
therefore exploded into rows inside one codegen loop, which emits only those that select a new mark.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions.containers import bind
from eventmill.llm.runtime import sanitize_text

# A token is a word, split every 32 characters, or one character of a script written without spaces
# (Thai, Lao, kana and Han).
TOKEN_PATTERN = r"[^\s\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}]{1,32}|\S"


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: the n-gram size in tokens and the window size in hashes."""

    gram: int = 5
    window: int = 6

    def __post_init__(self):
        if not (1 <= self.gram < 64 and self.window >= 3):
            raise ValueError(
                "gram must lie between 1 and 63, and window must be at least 3"
            )

    @property
    def guarantee(self) -> int:
        """The minimum match length, in tokens, that guarantees a shared mark."""
        return self.gram + self.window - 1


def fingerprint(
    docs: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Replace each full ``text`` with ``marks``: ``(position, hash)`` at 0-based token positions.

    Fingerprints are deterministic and ignore case and the amount of whitespace. Null or blank text
    has no marks. Text shorter than a window has exactly one: its minimum n-gram hash, or a hash of
    the whole text if it is shorter than an n-gram. Other columns are preserved.
    Rows are deduplicated on ``keys`` and text; different texts stay separate, even with a null key.
    Texts are never shuffled, and neither are the marks if ``docs`` is already partitioned by a
    subset of the keys. Empty input produces empty output.
    """
    key_aliases = {f"key_{index}": name for index, name in enumerate(keys)}
    passthrough_cols = [
        docs[f"`{name}`"] for name in docs.drop("text", "marks").columns
    ]
    tokens = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(TOKEN_PATTERN), 0)
    token_hashes = F.transform(tokens, lambda token: F.xxhash64(token))
    hashed_docs = docs.select(
        *(docs[name].alias(alias) for alias, name in key_aliases.items()),
        F.xxhash64("text").alias("text_hash"),
        F.struct(*passthrough_cols).alias("row"),
        bind(token_hashes, lambda values: _pad_values(values, config)).alias("values"),
    )
    start = F.col("start")
    hashes = [F.col(f"hash_{n}") for n in range(config.window + 1)]
    outgoing, *overlap, incoming = hashes
    windows = _rolling_hash_windows(hashed_docs, config).withColumn(
        "staying", F.least(*overlap)
    )
    # Exclude n-grams that extend into the padding, unless the text has no others.
    num_ngrams = F.col("values")[0] - config.gram + 1
    candidates = [
        hashes[1],
        *(F.when(num_ngrams >= n, hashes[n]) for n in range(2, len(hashes))),
    ]
    windows = windows.withColumn("least", F.least(*candidates))
    is_new = (
        (start == 0) | (incoming <= F.col("staying")) | (outgoing < F.col("staying"))
    )
    pos_from_right = F.array_position(
        F.array(*reversed(candidates)), F.col("least")
    ).cast("int")
    mark = F.struct(
        (start + config.window - pos_from_right).alias("position"),
        F.col("least").alias("hash"),
    )
    # Attach the passthrough columns only to each document's first window.
    window_result = F.struct(
        F.when(F.col("values")[0] > 0, mark).alias("mark"),
        F.when(start == 0, F.col("row")).alias("row"),
    )
    return (
        windows.select(
            *key_aliases, "text_hash", F.inline(F.when(is_new, F.array(window_result)))
        )
        .groupBy(*key_aliases, "text_hash")
        .agg(
            F.any_value("row", True).alias("row"), F.collect_set("mark").alias("marks")
        )
        .select(
            *(F.col(alias).alias(name) for alias, name in key_aliases.items()),
            *(
                F.col("row")[name].alias(name)
                for name in docs.drop("text", "marks", *keys).columns
            ),
            F.sort_array("marks").alias("marks"),
        )
    )


def jaccard_similarity(marks: Column, other_marks: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    left, right = marks["hash"], other_marks["hash"]
    intersection = F.array_intersect(left, right)
    union = F.array_union(left, right)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def fingerprint_to_string(marks: Column) -> Column:
    """Format a fingerprint as ``position:HASH,position:HASH`` with hexadecimal hashes."""

    def format_mark(mark: Column) -> Column:
        return F.concat_ws(":", mark["position"], F.hex(mark["hash"]))

    return F.array_join(F.transform(marks, format_mark), ",")


def _pad_values(values: Column, config: WinnowingConfig) -> Column:
    """Prefix ``values`` with its length and pad it to a full window with the array's hash."""
    padding = F.array_repeat(F.xxhash64(values), config.guarantee - F.size(values))
    return F.concat(F.array(F.size(values).cast("bigint")), values, padding)


def _rolling_hash_windows(hashed_docs: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Explode to one row per window, with its ``start`` and its hashes from ``hash_1`` onwards.

    ``hash_0`` is the hash preceding the window. The rolling hash is a cyclic polynomial (buzhash):
    rotate the previous hash, XOR out the outgoing value and XOR in the incoming one.
    """
    starts = F.sequence(F.lit(0), F.size("values") - config.guarantee - 1)

    def get_value(offset: int) -> Column:
        return F.get("values", F.col("start") + offset)

    terms = (
        _rotate_left(get_value(n), config.gram - 1 - n) for n in range(config.gram)
    )
    windows = hashed_docs.withColumn("start", F.explode(starts))
    windows = windows.withColumn(
        "hash_0", reduce(lambda acc, term: acc.bitwiseXOR(term), terms)
    )
    for n in range(config.window):
        delta = _rotate_left(get_value(n), config.gram).bitwiseXOR(
            get_value(n + config.gram)
        )
        next_hash = _rotate_left(F.col(f"hash_{n}"), 1).bitwiseXOR(delta)
        windows = windows.withColumn(f"hash_{n + 1}", next_hash)
    return windows


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
