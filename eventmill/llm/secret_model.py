"""Tell random strings from ordinary identifiers, with built-in functions only.

Two character Markov chains are trained from labelled samples. A string's score is the logarithm of
how much likelier the chain of random strings finds it than the chain of identifiers does.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.llm.runtime import bounded_sample, sanitize_text

# The characters of keys and identifiers, by class. The last is no part of a token but its start.
START_SYMBOL = " "
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
    START_SYMBOL,
)
ALPHABET = "".join(CHARACTER_CLASSES)
TOKEN_CHARACTERS = r"A-Za-z0-9+/_\-"
# This share of a transition's probability comes from the classes of its two characters, so that
# letter pairs that the samples lack do not look like proof of randomness.
CLASS_SHARE = 0.3

# Words that programs are commonly named with; identifiers are made of these and the corpus's own.
CODE_WORDS = """
    abstract access account action adapter address application array async attribute backup base
    buffer build button cache callback change check class client column command component config
    connection content context controller count create current data database default delete
    display document download element error event exception execute export factory field file
    filter find format function get group handler header helper http image import index input
    instance interface item java json key layout length library list listener load local lock
    manager map max message method min model module name network next node number object option
    output package page parse path pool process project property provider proxy public query queue
    read release remove render report request resource response result retry search security server
    service session set size socket source start state static status stream string system table
    task test text thread timeout type update url user util value version view window worker write
""".split()


@dataclass(frozen=True)
class MarkovModel:
    """For two ASCII codes ``a, b``, the log-likelihood ratio of that step at ``128 * a + b``."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """The log-likelihood ratio of a non-empty token; characters outside the alphabet add 0."""
        # One literal that the optimiser folds into an array, rather than a call per entry.
        table = F.from_json(F.lit(str(list(self.log_ratios))), "array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda total, step: total + table[step],
        )


def train_markov_model(samples: DataFrame) -> MarkovModel:
    """Count the transitions of all ``samples`` (``token`` string, ``is_random`` boolean).

    Rows with a null or an empty token are ignored. At most two counts per pair of ASCII characters
    are gathered. Without samples both chains are equal and every score is 0.
    """
    steps = samples.filter("is_random IS NOT NULL AND token != ''").select(
        "is_random", F.explode(_transition_indices(F.col("token"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, step, count in steps.groupBy("is_random", "step").count().collect():
        counts[is_random][tuple(map(chr, divmod(step, 128)))] = count
    random = _transition_probabilities(counts[True])
    ordinary = _transition_probabilities(counts[False])
    log_ratios = [0.0] * 128**2
    for (before, after), chance in random.items():
        ratio = chance / ordinary[before, after]
        log_ratios[128 * ord(before) + ord(after)] = round(math.log(ratio), 3)
    return MarkovModel(tuple(log_ratios))


def generate_labelled_samples(
    docs: DataFrame, per_kind: int = 6000, sample_docs: int = 200
) -> DataFrame:
    """Samples for users who have no labelled table: ``token, is_random``.

    There are ``per_kind`` random strings in the usual encodings of keys, as many identifiers made
    of ``CODE_WORDS``, and at most as many made of phrases from ``sample_docs`` of ``docs``. Runs
    of one character, as in rulers and placeholders, count as ordinary too.
    """
    numbers = docs.sparkSession.range(per_kind, numPartitions=1)
    words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    picks = (
        words[F.pmod(F.hash("id", F.lit(n)), F.lit(len(CODE_WORDS)))] for n in range(3)
    )
    phrases = F.regexp_extract_all(
        F.lower("text"), F.lit(r"[a-z]{2,20}(?: [a-z]{2,20}){2}"), 0
    )
    corpus_phrases = (
        bounded_sample(
            docs.select("doc_id", sanitize_text().alias("text")), sample_docs
        )
        .select(F.explode(F.array_distinct(phrases)).alias("phrase"))
        .orderBy(F.xxhash64("phrase"))
        .limit(per_kind)
    )
    ordinary = numbers.select(F.concat_ws(" ", *picks).alias("phrase")).union(
        corpus_phrases
    )
    key = _random_string(F.col("id"))
    character = F.substring(
        F.lit(ALPHABET), (F.col("id") % (len(ALPHABET) - 1) + 1).cast("int"), 1
    )
    runs = numbers.filter(F.col("id") < per_kind // 5).select(F.repeat(character, 6))
    ordinary = ordinary.select(_synthetic_identifier(F.col("phrase"))).union(runs)
    random = numbers.select(key.alias("token"), F.lit(True).alias("is_random"))
    return random.union(ordinary.withColumn("is_random", F.lit(False)))


def _transition_indices(token: Column) -> Column:
    """``128 * a + b`` for each character ``b`` of a token and the character ``a`` before it."""
    spelled = F.concat(
        F.lit(START_SYMBOL), F.regexp_replace(token, f"[^{TOKEN_CHARACTERS}]", "?")
    )
    pairs = F.regexp_extract_all(spelled, F.lit("(?=(..))"), 1)
    return F.transform(
        pairs, lambda pair: 128 * F.ascii(pair) + F.ascii(F.substring(pair, 2, 1))
    )


def _transition_probabilities(counts: Counter) -> dict[tuple[str, str], float]:
    """The probability of each character after each other one, from counts with one added."""
    chain = {}
    for own_class in CHARACTER_CLASSES:
        into = [
            1 + sum(counts[a, b] for a in own_class for b in other)
            for other in CHARACTER_CLASSES
        ]
        for before in own_class:
            total = sum(1 + counts[before, after] for after in ALPHABET)
            for other, entries in zip(CHARACTER_CLASSES, into, strict=True):
                by_class = entries / sum(into) / len(other)
                for after in other:
                    by_pair = (1 + counts[before, after]) / total
                    chain[before, after] = (
                        1 - CLASS_SHARE
                    ) * by_pair + CLASS_SHARE * by_class
    return chain


def _choose_by_hash(seed: Column, *choices: Column) -> Column:
    return F.array(*choices)[
        F.pmod(F.hash(seed, F.lit(len(choices))), F.lit(len(choices)))
    ]


def _random_string(number: Column) -> Column:
    hexadecimal = F.sha2(number.cast("string"), 256)
    base64 = F.base64(F.unhex(hexadecimal))
    alphanumeric = F.translate(base64, "+/=", "")
    spellings = (
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
    )
    narrow = (F.lower(alphanumeric), hexadecimal, F.upper(hexadecimal))
    return F.substring(_choose_by_hash(number, *spellings, *narrow), 1, 32)


def _synthetic_identifier(phrase: Column) -> Column:
    pascal = F.translate(F.initcap(phrase), " ", "")
    camel = F.concat(F.substring(phrase, 1, 1), F.substr(pascal, F.lit(2)))
    snake, kebab, path, joined = (
        F.translate(phrase, " ", gap) for gap in ("_", "-", "/", "")
    )
    names = camel, pascal, snake, kebab, path, joined, F.upper(snake), F.upper(joined)
    digits = F.substring(F.abs(F.hash(phrase).cast("bigint")).cast("string"), 2, 4)
    numbers = (F.concat(F.lit(gap), digits) for gap in ("", "_", "-"))
    return F.concat(
        _choose_by_hash(phrase, *names),
        _choose_by_hash(phrase, F.lit(""), F.lit(""), *numbers),
    )
