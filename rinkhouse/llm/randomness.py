"""Classification of random strings versus identifiers with two character-level Markov chains, using Spark built-ins."""

import json
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    get,
    initcap,
    instr,
    left,
    lit,
    log2,
    pmod,
    right,
    split,
    struct,
    transform,
    upper,
    xxhash64,
)

# Characters used in keys and identifiers. State 0 represents both the start state and any other character.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(ALPHABET) + 1
_SMOOTHING = 0.5

# Common parts of identifiers in source code.
_CODE_WORDS = """
    abstract access account action adapter add address application array async attribute authentication backup base
    buffer build button cache callback channel check class client close column command component config configuration
    connection content context controller count create current customer data database default delete description
    directory document element enabled error event exception execute export factory field file filter find format
    function get group handler header helper http id image import index initialize input instance interface item java
    json key label layout length library link list listener load local manager map max message method min model module
    name network node number object option order output package page parameter parse path policy process property
    provider public query queue read request resource response result retry schema security server service session
    set size source src start state status stream string system table target test text thread time timeout type
    update url user util validate value version view window with worker write xml
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random versus identifier) for each state transition, in bits."""

    ratios: tuple[float, ...]

    def bits(self, token: Column) -> Column:
        """Return a string's log-likelihood ratio: positive if it looks random, 0 if it is empty, null if it is null."""
        log_ratios = from_json(lit(json.dumps(self.ratios)), "array<double>")

        def score_transition(acc: Column, state: Column) -> Column:
            bits = acc.bits + get(log_ratios, acc.state * _NUM_STATES + state)
            return struct(state.alias("state"), bits.alias("bits"))

        initial = struct(lit(0).alias("state"), lit(0.0).alias("bits"))
        return aggregate(_states(token), initial, score_transition).bits


def _states(token: Column) -> Column:
    return transform(
        array_remove(split(token, ""), ""),
        lambda character: instr(lit(ALPHABET), character),
    )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit a first-order Markov chain per class on (`token`, `is_random`) samples, with additive smoothing.

    Rows with nulls are ignored and duplicates count each time. A class with no samples gets uniform transition
    probabilities. Only the ratio table, whose size is fixed by the alphabet, is collected to the driver.
    """
    transitions = (
        samples.select("is_random", _states(col("token")).alias("states"))
        .selectExpr(
            "is_random",
            f"explode(zip_with(array_prepend(states, 0), states, (a, b) -> a * {_NUM_STATES} + b)) id",
        )
        .dropna()
    )
    all_transitions = transitions.unionByName(
        samples.sparkSession.range(_NUM_STATES**2, numPartitions=1),
        allowMissingColumns=True,
    )
    source_state_window = Window.partitionBy(expr(f"id DIV {_NUM_STATES}"))

    def log_probability(count_column: str) -> Column:
        smoothed_count = col(count_column) + _SMOOTHING
        return log2(smoothed_count / F.sum(smoothed_count).over(source_state_window))

    counts = all_transitions.groupBy("id").agg(
        expr("count_if(is_random) AS random"), expr("count_if(NOT is_random) AS plain")
    )
    log_ratios = counts.select(
        "id", F.round(log_probability("random") - log_probability("plain"), 2)
    )
    return RandomnessModel(tuple(ratio for _, ratio in sorted(log_ratios.collect())))


def generate_random_samples(seeds: DataFrame) -> DataFrame:
    """Generate positive samples for each `seed` in common key formats: hexadecimal, Base64 and alphanumeric."""
    digest = "sha2(string(seed), 256)"
    b64 = f"rtrim('=', base64(unhex({digest})))"
    alnum = f"translate({b64}, '+/', '')"
    formats = [
        f"left({digest}, 32)",
        b64,
        f"translate({b64}, '+/', '-_')",
        f"upper({alnum})",
        f"lower({alnum})",
    ]
    return seeds.selectExpr(
        f"explode(array({', '.join(formats)})) AS token", "true AS is_random"
    )


def generate_identifier_samples(words: DataFrame) -> DataFrame:
    """Generate negative samples: each `word`, plus a synthetic identifier in a common naming style.

    Identifiers are built from common code words and, in some styles, the word itself.
    """

    def hash_to_bucket(salt: int, n_buckets: int) -> Column:
        return pmod(xxhash64("word", lit(salt)), n_buckets).cast("int")

    code_words = split(lit(" ".join(_CODE_WORDS)), " ")
    first, second, third = (
        get(code_words, hash_to_bucket(salt, len(_CODE_WORDS))) for salt in range(3)
    )
    digits = hash_to_bucket(3, 10**9).cast("string")
    styles = [
        concat(first, initcap(second), initcap(third)),
        concat(initcap(first), initcap("word"), initcap(second)),
        concat_ws("_", first, "word", second),
        upper(concat_ws("_", first, second, "word")),
        concat_ws("-", "word", first, left(digits, lit(4)), right(digits, lit(2))),
        concat_ws("/", lit(""), first, second, "word"),
        concat_ws("_", first, digits),
    ]
    identifier = get(array(*styles), hash_to_bucket(4, len(styles)))
    return words.select(
        explode(array("word", identifier)).alias("token"), lit(False).alias("is_random")
    )
