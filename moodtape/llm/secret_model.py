"""Classify tokens as random keys or ordinary identifiers with two character-level Markov chains.

One chain is trained on random strings and the other on identifiers. A token's score is its
log-likelihood ratio under the two chains. Training and scoring use only built-in Spark functions.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.llm.arrays import constant_array, let
from moodtape.llm.rows import sample_texts

_CHAR_CLASSES = string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-="
ALPHABET = "".join(_CHAR_CLASSES)
# State 0 is the start of a token or an out-of-alphabet character; the rest are in ALPHABET order.
_STATE_TO_CLASS = [
    0,
    *(class_id for class_id, chars in enumerate(_CHAR_CLASSES, 1) for _ in chars),
]
_STATES = range(len(_STATE_TO_CLASS))
# Interpolation weight of class-level transitions, used to smooth transitions unseen in training.
_CLASS_WEIGHT = 0.3
# Each character in an array uses on the order of 100 heap bytes, so score long tokens in blocks.
_BLOCK_CHARS = 4_096

# Words common in source code identifiers that may be missing from a prose corpus.
_CODE_WORDS = """
    abstract access account action adapter address application argument array async attribute
    authentication backup buffer builder button cache callback channel check class client column
    command component config connection container content context controller count create current
    database default delete descriptor directory document element enable error event exception
    execute factory field file filter format function generate get global group handler header
    helper http image index initialize input instance interface internal item json key layout
    length library list listener load local lock manager max message method model module name
    network next node null number object option output package parameter parser path process
    project property provider proxy public query queue read registry request resource response
    result runtime schema search server service session set size source state status stream
    string system table task test thread timeout type update url user util value version view
    window worker wrapper write xml
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios of all state transitions, in bits, stored in row-major order."""

    ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "SecretModel":
        """Train on the ``token`` and boolean ``is_secret`` columns, ignoring rows with nulls.

        Only transition counts are collected. A label with no samples gets a uniform distribution.
        """
        transitions = samples.dropna(subset=["token", "is_secret"]).select(
            "is_secret", F.explode(_steps(F.col("token"), F.lit(0))).alias("step")
        )
        counts = {True: Counter(), False: Counter()}
        for is_secret, transition, count in (
            transitions.groupBy("is_secret", "step").count().collect()
        ):
            counts[is_secret][divmod(transition, len(_STATES))] = count
        probs = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
        )
        return cls(
            tuple(
                round(math.log2(p_secret / p_identifier), 4)
                for p_secret, p_identifier in probs
            )
        )

    def score(self, token: Column) -> Column:
        """Return the secret-to-identifier log-likelihood ratio in bits per character; 0 if empty."""
        ratios = constant_array(self.ratios, "double")

        def score_blocks(blocks: Column) -> Column:
            def score_block(block: Column, i: Column) -> Column:
                prev_state = F.when(
                    i > 0, _char_to_state(F.right(blocks[i - 1], F.lit(1)))
                ).otherwise(0)
                transitions = _steps(block, prev_state)
                return F.aggregate(
                    transitions, F.lit(0.0), lambda acc, x: acc + ratios[x]
                )

            return F.transform(blocks, score_block)

        token_blocks = F.regexp_extract_all(
            token, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0
        )
        total_bits = F.aggregate(
            let(token_blocks, score_blocks), F.lit(0.0), lambda acc, x: acc + x
        )
        return total_bits / F.greatest(F.length(token), F.lit(1))


def generate_labelled_samples(
    docs: DataFrame, n_documents: int = 300, n_pairs: int = 6_000
) -> DataFrame:
    """Generate synthetic samples for ``SecretModel.fit`` from an unlabelled corpus.

    Up to ``n_pairs`` adjacent word pairs are sampled from up to ``n_documents`` texts, plus half
    as many from a list of programming words. Each pair yields one identifier in a common naming
    style and one random key: the pair's cryptographic hash in a common key encoding.
    """
    matches = F.regexp_extract_all("text", F.lit("[a-z]{2,40} [a-z]{2,40}"), 0)
    texts = sample_texts(docs, F.lit(True), n_documents)
    corpus_pairs = texts.select(F.explode(matches).alias("pair")).distinct()
    words = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    sampled_words = (
        words[F.pmod(F.hash("id", F.lit(salt)), F.lit(len(_CODE_WORDS)))]
        for salt in (0, 1)
    )
    code_pairs = docs.sparkSession.range(n_pairs // 2).select(
        F.concat_ws(" ", *sampled_words)
    )
    pairs = (
        corpus_pairs.orderBy(F.xxhash64("pair"), "pair")
        .limit(n_pairs)
        .union(code_pairs)
    )

    def build_sample(variants: list[Column], is_secret: bool) -> Column:
        token = F.array(*variants)[F.pmod(F.hash("pair"), F.lit(len(variants)))]
        return F.struct(token.alias("token"), F.lit(is_secret).alias("is_secret"))

    pair = F.col("pair")
    samples = F.array(
        build_sample(_identifier_variants(pair), False),
        build_sample(_secret_variants(pair), True),
    )
    return pairs.select(F.inline(samples))


def _identifier_variants(pair: Column) -> list[Column]:
    numbered = F.concat_ws(" ", pair, F.pmod(F.xxhash64(pair), F.lit(10_000)))
    return [
        *(
            F.translate(words, " ", "")
            for words in (pair, F.upper(pair), F.initcap(pair))
        ),
        *(F.translate(pair, " ", separator) for separator in "_-/"),
        F.translate(F.upper(pair), " ", "_"),
        F.translate(F.initcap(numbered), " ", ""),
        F.translate(numbered, " ", "_"),
        F.translate(F.concat_ws(" ", numbered, F.length(pair), pair), " ", "-"),
    ]


def _secret_variants(pair: Column) -> list[Column]:
    hex_digest = F.sha2(pair, 256)
    base64 = F.base64(F.unhex(hex_digest))
    alphanumeric = F.translate(base64, "+/=", "")
    return [
        F.substring(hex_digest, 1, 32),
        F.upper(F.substring(hex_digest, 1, 32)),
        base64,
        F.translate(base64, "+/=", "-_"),
        alphanumeric,
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    ]


def _char_to_state(character: Column) -> Column:
    return F.position(character, F.lit(ALPHABET))


def _steps(token: Column, initial_state: Column) -> Column:
    """Return the row-major index of the transition into each character's state."""
    characters = F.filter(F.split(token, ""), lambda character: character != "")

    def encode_transitions(states: Column) -> Column:
        def encode_transition(state: Column, i: Column) -> Column:
            return (
                F.coalesce(F.get(states, i - 1), initial_state) * len(_STATES) + state
            )

        return F.transform(states, encode_transition)

    return let(F.transform(characters, _char_to_state), encode_transitions)


def _transition_probabilities(counts: Counter[tuple[int, int]]) -> list[float]:
    """Return the smoothed transition probabilities in row-major order."""
    state_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    for (state, next_state), count in counts.items():
        state_totals[state] += count
        class_totals[_STATE_TO_CLASS[state]] += count
        class_transitions[_STATE_TO_CLASS[state], _STATE_TO_CLASS[next_state]] += count

    def estimate_probability(state: int, next_state: int) -> float:
        source = _STATE_TO_CLASS[state]
        target = _STATE_TO_CLASS[next_state]
        count_per_state = class_transitions[source, target] / _STATE_TO_CLASS.count(
            target
        )
        p_class = (count_per_state + 1) / (class_totals[source] + len(_STATES))
        p_state = (counts[state, next_state] + p_class) / (state_totals[state] + 1)
        return _CLASS_WEIGHT * p_class + (1 - _CLASS_WEIGHT) * p_state

    return [
        estimate_probability(*transition) for transition in product(_STATES, _STATES)
    ]
