"""Statistical randomness tests for a token's characters, implemented as Spark expressions."""

import math
import string
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipmeter.llm.expressions import index_range, let, total, with_computed_columns

# The alphabet of each encoding, smallest first. There is deliberately no letters-only encoding:
# words are tested against a larger alphabet, where their lack of digits marks them as non-random.
ALPHABETS = {
    "decimal": string.digits,
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}

# Constants for the normal tail approximation in Abramowitz and Stegun, formula 26.2.17.
_NORMAL_TAIL_SCALE = 0.2316419
_NORMAL_TAIL_COEFFICIENTS = (
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)

_MIN_P_VALUE = 1e-30
# P-values are rounded up to a log-scale grid with this many steps per factor of e.
_GRID_STEPS = 16


def detect_encoding(token_col: str) -> Column:
    """Return the smallest encoding whose alphabet covers the token in `token_col`, or null."""
    return F.coalesce(
        *(
            F.when(F.col(token_col).rlike(f"^[\\Q{alphabet}\\E]+\\z"), name)
            for name, alphabet in ALPHABETS.items()
        )
    )


def with_randomness_tests(tokens_df: DataFrame) -> DataFrame:
    """Add the `encoding`, maximum entropy in `bits`, and `p_value` of each row's `token`.

    The null hypothesis is that characters are drawn independently and uniformly from the encoding's
    alphabet. Fisher's method combines four tests: chi-squared uniformity of characters, chi-squared
    on digits versus non-digits, runs above and below the alphabet's midpoint, and serial
    correlation. Tokens that match no encoding are dropped.
    """
    alphabet_map = F.create_map(
        *(F.lit(part) for entry in ALPHABETS.items() for part in entry)
    )
    encoded_df = with_computed_columns(
        tokens_df, encoding=detect_encoding("token")
    ).where("encoding IS NOT NULL")
    encoded_df = with_computed_columns(
        encoded_df, alphabet=alphabet_map[F.col("encoding")]
    )
    token = F.col("token")
    alphabet = F.col("alphabet")
    values = F.col("values")
    alphabet_size = F.length(alphabet)
    char_indices = F.transform(
        F.split(token, ""), lambda char: F.position(char, alphabet) - 1
    )
    p_values = (
        _character_uniformity_test(values, alphabet_size),
        _digit_uniformity_test(token, alphabet),
        _runs_test(values, alphabet_size),
        _serial_correlation_test(values, alphabet_size),
    )
    neg_log_p_sum = reduce(
        add, (-F.log(F.greatest(p, F.lit(_MIN_P_VALUE))) for p in p_values)
    )
    return with_computed_columns(
        with_computed_columns(encoded_df, values=char_indices),
        bits=F.length(token) * F.log2(alphabet_size),
        p_value=let(neg_log_p_sum, lambda x: _gamma_tail(x, len(p_values))),
    ).drop("alphabet", "values")


def with_patterned_flag(tested_df: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Add a `patterned` flag, true where the Benjamini-Hochberg procedure rejects randomness.

    Tokens are stratified by encoding and approximate length because test power grows with length:
    a large number of rejected long words must not relax the threshold for short keys. Within each
    stratum, the expected share of rejected tokens that are actually random is at most
    `false_discovery_rate`. The procedure runs on a histogram of the p-values, whose size does not
    depend on the number of tokens.
    """
    stratum_keys = ["encoding", "length_class"]
    binned_df = tested_df.withColumns(
        {
            "length_class": F.floor(2 * F.log2("bits")),
            "level": F.floor(
                -_GRID_STEPS * F.log(F.greatest("p_value", F.lit(_MIN_P_VALUE)))
            ),
        }
    )
    stratum_window = Window.partitionBy(*stratum_keys)
    rank = F.sum("count").over(stratum_window.orderBy(F.desc("level")))
    thresholds_df = (
        binned_df.groupBy(*stratum_keys, "level")
        .count()
        .withColumn(
            "allowed", false_discovery_rate * rank / F.sum("count").over(stratum_window)
        )
        .where(F.exp(-F.col("level") / _GRID_STEPS) <= F.col("allowed"))
        .groupBy(*stratum_keys)
        .agg(F.min("level").alias("limit"))
    )
    return (
        binned_df.join(F.broadcast(thresholds_df), stratum_keys, "left")
        .withColumn(
            "patterned", F.coalesce(F.col("level") >= F.col("limit"), F.lit(False))
        )
        .drop("length_class", "level", "limit")
    )


def normal_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds `z`."""

    def approximate_tail(x: Column) -> Column:
        t = 1 / (1 + _NORMAL_TAIL_SCALE * F.abs(x))
        polynomial = reduce(
            lambda acc, coef: (acc + coef) * t,
            reversed(_NORMAL_TAIL_COEFFICIENTS),
            F.lit(0),
        )
        tail_probability = F.exp(-x * x / 2) / math.sqrt(2 * math.pi) * polynomial
        return F.when(x >= 0, tail_probability).otherwise(1 - tail_probability)

    return let(z, approximate_tail)


def _two_sided_p_value(z: Column) -> Column:
    return F.least(2 * normal_tail(F.abs(z)), F.lit(1.0))


def _gamma_tail(x: Column, shape: int) -> Column:
    terms = (F.pow(x, power) / math.factorial(power) for power in range(shape))
    return F.least(F.exp(-x) * reduce(add, terms), F.lit(1.0))


def _sum_adjacent_pairs(values: Column, pair_fn) -> Column:
    """Sum the integer-valued `pair_fn` over all adjacent pairs."""
    return total(
        F.transform(
            index_range(F.size(values) - 1), lambda i: pair_fn(values[i], values[i + 1])
        )
    )


def _character_uniformity_test(values: Column, alphabet_size: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test, using the Wilson-Hilferty approximation."""

    def make_state(
        last_value: Column, run_length: Column, sum_squares: Column
    ) -> Column:
        return F.struct(
            last_value.alias("last"),
            run_length.alias("run"),
            sum_squares.alias("squares"),
        )

    def update_state(state: Column, value: Column) -> Column:
        run_length = F.when(value == state["last"], state["run"] + 1).otherwise(1.0)
        return make_state(value, run_length, state["squares"] + 2 * run_length - 1)

    initial_state = make_state(F.lit(-1), F.lit(0.0), F.lit(0.0))
    sum_squares = F.aggregate(
        F.sort_array(values),
        initial_state,
        update_state,
        lambda state: state["squares"],
    )
    statistic = sum_squares * alphabet_size / F.size(values) - F.size(values)
    variance = 2 / (9 * (alphabet_size - 1))
    return normal_tail(
        (F.cbrt(statistic / (alphabet_size - 1)) - 1 + variance) / F.sqrt(variance)
    )


def _digit_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Return the p-value of a G-test on the digit count, which is robust to an empty class."""

    def g_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    length = F.length(token)
    n_digits = F.regexp_count(token, F.lit("[0-9]"))
    expected_digits = length * (
        F.regexp_count(alphabet, F.lit("[0-9]")) / F.length(alphabet)
    )
    statistic = let(
        F.array(n_digits, expected_digits),
        lambda pair: g_term(pair[0], pair[1])
        + g_term(length - pair[0], length - pair[1]),
    )
    return _two_sided_p_value(F.sqrt(F.greatest(statistic, F.lit(0.0))))


def _runs_test(values: Column, alphabet_size: Column) -> Column:
    """Return the p-value of a runs test: random characters switch alphabet halves half the time."""
    n_pairs = F.greatest(F.size(values) - 1, F.lit(1))
    n_transitions = _sum_adjacent_pairs(
        values,
        lambda a, b: ((2 * a < alphabet_size) != (2 * b < alphabet_size)).cast("int"),
    )
    return _two_sided_p_value((2 * n_transitions - n_pairs) / F.sqrt(n_pairs))


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    n_pairs = F.greatest(F.size(values) - 1, F.lit(1))
    sum_products = _sum_adjacent_pairs(
        values, lambda a, b: (2 * a - alphabet_size + 1) * (2 * b - alphabet_size + 1)
    )
    return _two_sided_p_value(
        3 * sum_products / (alphabet_size * alphabet_size - 1) / F.sqrt(n_pairs)
    )
