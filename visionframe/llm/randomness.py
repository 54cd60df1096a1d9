"""Statistical tests of whether a string is uniformly random in its encoding, using only native Spark expressions."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visionframe.functions.vectors import total
from visionframe.llm.text import array_sum, let

P_VALUE_COLUMNS = ("p_symbols", "p_classes", "p_runs", "p_serial")


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into three character classes. Single-case alphabets require a digit to exclude plain words."""

    name: str
    classes: tuple[str, str, str]
    needs_digit: bool = False

    @property
    def alphabet(self) -> str:
        return "".join(self.classes)


# Ordered by increasing alphabet size; a string is assigned the first encoding it matches.
ENCODINGS = (
    Encoding("decimal", ("012", "345", "6789")),
    Encoding("hex", ("01234", "56789", "abcdef")),
    Encoding("hex", ("01234", "56789", "ABCDEF")),
    Encoding(
        "base32",
        (ascii_uppercase[:13], ascii_uppercase[13:], "234567"),
        needs_digit=True,
    ),
    Encoding(
        "base32",
        (ascii_lowercase[:13], ascii_lowercase[13:], "234567"),
        needs_digit=True,
    ),
    Encoding(
        "base36", (ascii_uppercase[:13], ascii_uppercase[13:], digits), needs_digit=True
    ),
    Encoding(
        "base36", (ascii_lowercase[:13], ascii_lowercase[13:], digits), needs_digit=True
    ),
    Encoding("base62", (ascii_uppercase, ascii_lowercase, digits)),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits + "+/")),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits + "-_")),
)


def with_randomness_tests(tokens_df: DataFrame) -> DataFrame:
    """Run randomness tests on the ``token`` column. Tokens must be at least three characters long.

    Adds the inferred ``encoding``, the maximum entropy in ``bits``, and p-values under the null hypothesis that the
    token is random:

    - ``p_symbols`` and ``p_classes``: chi-squared tests for uniformity of characters and of character classes
    - ``p_runs``: runs test on character classes
    - ``p_serial``: lag-1 serial correlation test on character values
    - ``p_random``: all four combined using Fisher's method

    P-values are spread over [0, 1] for random strings and are close to 0 for words, identifiers and paths. All added
    columns are null if the token is null or matches no encoding.
    """
    encoding = F.col("_code")
    stats = F.col("_statistics")
    alphabet_size = F.length(encoding["alphabet"])
    result_columns = {
        "encoding": encoding["name"],
        "bits": F.length("token") * F.log2(alphabet_size),
        "p_symbols": _chi_squared_sf(stats["symbols"], alphabet_size - 1),
        "p_classes": F.exp(-stats["classes"] / 2),
        "p_runs": 2 * _normal_sf(F.abs(stats["runs"])),
        "p_serial": 2 * _normal_sf(F.abs(stats["serial"])),
    }
    p_values_df = (
        tokens_df.withColumn("_code", _infer_encoding(F.col("token")))
        .withColumn(
            "_statistics",
            F.when(encoding.isNotNull(), _statistics(F.col("token"), encoding)),
        )
        .withColumns(result_columns)
        .drop("_code", "_statistics")
    )
    neg_log_p = -total(F.log(F.col(name) + 1e-300) for name in P_VALUE_COLUMNS)
    series = total(
        F.pow(neg_log_p, power) / math.factorial(power)
        for power in range(len(P_VALUE_COLUMNS))
    )
    return p_values_df.withColumn("p_random", F.exp(-neg_log_p) * series)


def _infer_encoding(token: Column) -> Column:
    def match_encoding(encoding: Encoding) -> Column:
        size1, size2, _ = map(len, encoding.classes)
        fields = {
            "name": encoding.name,
            "alphabet": encoding.alphabet,
            "second": size1,
            "third": size1 + size2,
        }
        is_match = token.rlike(
            "^"
            + "(?=.*[0-9])" * encoding.needs_digit
            + f"[{re.escape(encoding.alphabet)}]+$"
        )
        return F.when(
            is_match,
            F.struct(*(F.lit(value).alias(name) for name, value in fields.items())),
        )

    return F.coalesce(*map(match_encoding, ENCODINGS))


def _statistics(token: Column, encoding: Column) -> Column:
    """Compute chi-squared statistics (``symbols``, ``classes``) and z-scores (``runs``, ``serial`` correlation)."""
    n = F.length(token).cast("double")
    base = F.length(encoding["alphabet"]).cast("double")
    probs = [
        encoding["second"] / base,
        (encoding["third"] - encoding["second"]) / base,
        1 - encoding["third"] / base,
    ]

    def count(values: Column, value: Column | int) -> Column:
        return (F.size(values) - F.size(F.array_remove(values, value))).cast("double")

    def sum_pairwise(values: Column, func) -> Column:
        num_pairs = F.size(values) - 1
        return array_sum(
            F.zip_with(
                F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), func
            ),
            "double",
        )

    def build_stats(symbols: Column, classes: Column) -> Column:
        sum_sq = array_sum(
            F.transform(
                F.array_distinct(symbols), lambda value: count(symbols, value) ** 2
            ),
            "double",
        )
        class_chi2 = total(
            (count(classes, index) - n * p) ** 2 / (n * p)
            for index, p in enumerate(probs)
        )
        # Probabilities that two and three consecutive characters belong to the same class.
        p_pair = total(p**2 for p in probs)
        p_triple = total(p**3 for p in probs)
        same_class_pairs = sum_pairwise(classes, lambda a, b: (a == b).cast("int"))
        same_class_variance = (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (
            p_triple - p_pair**2
        )
        lag_products = let(
            (base - 1) / 2,
            lambda mean: sum_pairwise(symbols, lambda a, b: (a - mean) * (b - mean)),
        )
        return F.struct(
            (sum_sq * base / n - n).alias("symbols"),
            class_chi2.alias("classes"),
            (((n - 1) * p_pair - same_class_pairs) / F.sqrt(same_class_variance)).alias(
                "runs"
            ),
            (lag_products / ((base**2 - 1) / 12) / F.sqrt(n - 1)).alias("serial"),
        )

    def classify(symbol: Column) -> Column:
        return (symbol >= encoding["second"]).cast("int") + (
            symbol >= encoding["third"]
        ).cast("int")

    values = F.transform(
        F.split(token, ""),
        lambda character: F.instr(encoding["alphabet"], character) - 1,
    )
    return let(
        values,
        lambda symbols: let(
            F.transform(symbols, classify),
            lambda classes: build_stats(symbols, classes),
        ),
    )


def _chi_squared_sf(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared survival function using the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_sf((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_sf(z_score: Column) -> Column:
    """Approximate the standard normal survival function using Abramowitz and Stegun formula 26.2.16."""

    def approximate_sf(z: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(z))
        tail_prob = (
            F.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            * t
            * (0.4361836 + t * (-0.1201676 + t * 0.9372980))
        )
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, approximate_sf)
