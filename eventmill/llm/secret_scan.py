"""Detect and redact credentials in text using only built-in Spark functions and no shuffle.

Three regex rules match known formats. Any other long token is reported if the Markov model scores
it as much more likely to be a random string than an identifier.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions.containers import bind
from eventmill.llm.runtime import sanitize_text
from eventmill.llm.secret_model import TOKEN_CHARACTERS, MarkovModel

SPANS_TYPE = "array<struct<start:int,rank:int,end:int>>"
UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule whose capture ``group`` is a secret if at least ``least_length`` characters long.

    The group must be at the end of the ``pattern`` match.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1

    def is_long_enough(self, value: Column) -> Column:
        """Check whether the captured value meets the minimum length for a secret."""
        return F.length(value) >= self.least_length


# Match values assigned to credential-like names, cloud access key IDs and long hex strings.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Candidate tokens for the Markov model to score.
RANDOM_TOKEN_RULE = SecretRule(
    "random", f"(?<![{TOKEN_CHARACTERS}])[{TOKEN_CHARACTERS}]{{16,}}"
)
SECRET_KINDS = [rule.kind for rule in (*RULES, RANDOM_TOKEN_RULE)]


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector that combines regex rules with a Markov model.

    A token is classified as random if its score is at least ``least_score`` in total and at least
    ``score_per_character`` per character.
    """

    model: MarkovModel
    least_score: float = 12.0
    score_per_character: float = 0.45

    def spans(self, text: Column | str, whole_matches: bool = False) -> Column:
        """Return each secret's ``(kind, start, end)``, sorted by start, then ``SECRET_KINDS`` order.

        Offsets are zero-based code points, and the end is exclusive. Spans from different rules may
        overlap; a random token contained in a rule's span is not reported again. With
        ``whole_matches``, an assignment's span starts at its name instead of its value.
        """
        raw_spans = bind(
            sanitize_text(text),
            lambda sanitized: self._all_spans(sanitized, whole_matches),
        )
        return bind(raw_spans, _label_spans)

    def _all_spans(self, text: Column, whole_matches: bool) -> Column:
        rule_spans = [
            _matches(text, rule, rule.is_long_enough, whole_matches) for rule in RULES
        ]
        return F.sort_array(
            F.concat(*rule_spans, _matches(text, RANDOM_TOKEN_RULE, self._is_random))
        )

    def _is_random(self, token: Column) -> Column:
        threshold = F.greatest(
            F.lit(self.least_score), F.length(token) * self.score_per_character
        )
        return self.model.score(token) >= threshold


def find_secrets(
    docs: DataFrame, scanner: SecretScanner, whole_matches: bool = False
) -> DataFrame:
    """Scan each ``text`` in full and add the detected spans as a ``secrets`` column.

    Null or empty text has no spans. Duplicate rows get identical spans, ordered as described in
    ``SecretScanner.spans``. An existing ``secrets`` column is replaced and other columns pass
    through. Empty input produces empty output.
    """
    return docs.withColumn("secrets", scanner.spans("text", whole_matches))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text``, or group of overlapping secrets, with one ``placeholder``.

    Null text and text without secrets are left unchanged.
    """

    def redact(spans: Column) -> Column:
        redacted_text = _redact_spans(sanitize_text(), spans, placeholder)
        return F.when(F.size(spans) > 0, redacted_text).otherwise(F.col("text"))

    return docs.withColumn("text", bind(scanner.spans("text"), redact))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the prefix scan of integer ``values`` under an associative ``combine``.

    Appending copies the array, so a simple fold would take quadratic time on text with many secrets.
    Instead, scan blocks of about sqrt(n) elements, then propagate the carry across blocks.
    """

    def sequential_scan(items: Column) -> Column:
        return F.aggregate(
            items,
            F.array(F.lit(0)).cast("array<int>"),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def scan_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.size(items)).cast("int") + 1

        def scan_block(start: Column) -> Column:
            block_items = F.transform(
                F.sequence(start, start + block_size - 1), lambda i: F.get(items, i)
            )
            return F.slice(sequential_scan(F.array_compact(block_items)), 2, block_size)

        return F.transform(F.sequence(F.lit(0), F.size(items), block_size), scan_block)

    def propagate_carries(blocks: Column) -> Column:
        def apply_carry(block: Column, carry: Column) -> Column:
            return F.transform(block, lambda value: combine(carry, value))

        block_totals = F.transform(
            blocks, lambda block: F.try_element_at(block, F.lit(-1))
        )
        return F.array_compact(
            F.zip_with(
                blocks, sequential_scan(F.array_compact(block_totals)), apply_carry
            )
        )

    return F.concat(
        F.array(F.lit(0)), F.flatten(bind(bind(values, scan_blocks), propagate_carries))
    )


def _matches(
    text: Column,
    rule: SecretRule,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return spans of the rule's leftmost non-overlapping matches whose value passes ``predicate``."""

    def locate_spans(value_lengths: Column) -> Column:
        # Spark returns matches without offsets, so derive each end offset from the cumulative
        # length of the gaps and matches.
        full_matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
        segment_lengths = F.zip_with(
            F.split(text, rule.pattern),
            full_matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        match_lengths = F.zip_with(
            value_lengths,
            full_matches,
            lambda length, match: F.when(length.isNotNull(), F.length(match)),
        )
        spans = bind(
            prefix_scan(F.array_compact(segment_lengths), operator.add),
            lambda ends: F.transform(
                match_lengths if whole_matches and rule.group else value_lengths,
                lambda length, i: F.struct(
                    (ends[i + 1] - length).alias("start"),
                    F.lit(SECRET_KINDS.index(rule.kind)).alias("rank"),
                    ends[i + 1].alias("end"),
                ),
            ),
        )
        accepted_spans = F.filter(spans, lambda span: span["start"].isNotNull())
        any_accepted = F.array_max(value_lengths).isNotNull()
        return F.when(any_accepted, accepted_spans).otherwise(
            F.array().cast(SPANS_TYPE)
        )

    values = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    return bind(
        F.transform(values, lambda value: F.when(predicate(value), F.length(value))),
        locate_spans,
    )


def _label_spans(spans: Column) -> Column:
    """Label sorted spans with their kind and drop random tokens contained in an earlier span."""

    def drop_covered_tokens(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["rank"] < len(RULES)) | (span["end"] > max_ends[i]),
        )

    return F.transform(
        bind(prefix_scan(spans["end"], F.greatest), drop_covered_tokens),
        lambda span: F.struct(
            F.lit(SECRET_KINDS)[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace sorted spans with ``placeholder``, slicing as UTF-32 for constant-time indexing."""

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(UTF32_BOM), slice_bytes), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[i], span["start"]), F.lit(placeholder)
            )
            return F.when(span["start"] >= max_ends[i], segment)

        suffix = slice_text(
            F.element_at(max_ends, -1), F.shiftright(F.length(utf32), 2)
        )
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_ends = prefix_scan(spans["end"], F.greatest)
    return bind(
        F.encode(text, "UTF-32"),
        lambda utf32: bind(
            running_max_ends, lambda max_ends: rebuild_text(utf32, max_ends)
        ),
    )
