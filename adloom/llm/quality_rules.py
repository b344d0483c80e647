"""Quality rules with thresholds calibrated to bound the false rejection rate on good documents.

Each rule has a base limit. A stratum's thresholds are these limits relaxed or tightened by a common number of
steps. Following Learn then Test (Angelopoulos et al., 2021), the steps are tested from loosest to strictest
on the stratum's labelled good documents, using an exact binomial test of the null hypothesis that the false
rejection rate exceeds the allowed maximum. Fixed-sequence testing needs no correction within a stratum; a
Bonferroni correction is applied across strata. Only built-in Spark functions are used.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.llm.documents import resolve_labels
from adloom.llm.expressions import index_range, let, text_or_empty, words
from adloom.operators.lookups import join_lookup
from adloom.runtime import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
RELAXATION_FACTOR = 1.05
# The strictest safe threshold falls within the range of good documents, so tightened thresholds keep a ~50% margin.
MARGIN_STEPS = 8
_WINDOW_WORDS = 3


class Rule(NamedTuple):
    """A rule that rejects a document when the ratio of two signals exceeds a threshold, a multiple of ``limit``."""

    name: str
    numerator: str
    denominator: str
    limit: float

    def steps_to_pass(self) -> Column:
        """Return the number of steps by which the limit must be relaxed for the document to pass.

        Negative if the document also passes a stricter threshold, and null if it passes every threshold.
        """
        ratio_to_limit = F.try_divide(self.numerator, self.denominator) / self.limit
        return F.ceil(F.log(ratio_to_limit) / math.log(RELAXATION_FACTOR))


RULES = (
    Rule("symbols_per_word", "n_symbols", "n_words", 0.1),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", 0.5),
    Rule("repeated_word_share", "n_repeat_words", "n_words", 0.4),
    Rule("capital_share", "n_capitals", "word_chars", 0.5),
    Rule("mean_word_length", "word_chars", "n_words", 10.0),
    Rule("words_per_character", "n_words", "word_chars", 0.5),
)


def apply_quality_rules(
    docs: DataFrame,
    holdout: DataFrame,
    stratum: str = "lang",
    label: str = "quality",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each row's :func:`compute_text_signals`, ``kept``, ``failed_rules`` and its stratum's ``loosening``.

    ``holdout`` labels documents as good (1) or bad (0) by ``doc_id``. With probability at least
    ``1 - error_probability``, the rules reject, in every stratum, at most ``max_false_rejection`` of the good
    documents that pass the base rules. A rule's threshold is its limit times ``loosening``. A stratum with too
    few good labels for this guarantee has a null ``loosening`` and is checked against the base rules only.
    A value equal to its threshold passes. Thresholds below the base limits stay ``MARGIN_STEPS`` steps looser
    than the strictest certified thresholds.

    Null is treated as its own stratum. Null and empty texts fail the base rules. Rows without an id are
    evaluated but excluded from calibration. Duplicate texts, including duplicate rows, count once in calibration.
    """
    signals = materialize(compute_text_signals(docs, stratum)).withColumn(
        "group", F.struct("stratum")
    )
    required_steps = F.coalesce(
        F.array_max(F.array(*(rule.steps_to_pass() for rule in rules))), F.lit(0)
    ).alias("steps")
    good_docs = signals.filter("NOT base_failed").join(
        resolve_labels(holdout, label).filter("is_good"), "doc_id", "left_semi"
    )
    certified = calibrate(
        good_docs.select("group", "digest", required_steps).distinct(),
        max_false_rejection,
        error_probability,
    )
    thresholds = certified.withColumn(
        "steps", F.greatest("steps", F.least(F.col("steps") + MARGIN_STEPS, F.lit(0)))
    )

    failed_rules = F.array_compact(
        F.array(
            *(
                F.when(rule.steps_to_pass() > F.col("steps"), rule.name)
                for rule in rules
            )
        )
    )
    result_columns = {
        "kept": ~F.col("base_failed") & (F.size(failed_rules) == 0),
        "failed_rules": failed_rules,
        "loosening": F.pow(F.lit(RELAXATION_FACTOR), "steps"),
    }
    return (
        join_lookup(signals, thresholds, ["group"], "left")
        .withColumns(result_columns)
        .drop("group", "digest", "steps")
    )


def compute_text_signals(docs: DataFrame, stratum: str) -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, text ``digest``, ``base_failed`` flag and the counts below.

    - ``n_words`` and ``word_chars``: words (split on ASCII whitespace) and their total length in code points;
    - ``n_repeat_words``: words covered by word trigrams that occur more than once in the text;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_symbols`` and ``n_capitals``: characters in ``#*$%&|<>`` and in A-Z, respectively.

    A text fails the base rules if it has fewer than 50 words or more than half of them are in repeated trigrams.
    """

    def compute_word_stats(word_array: Column) -> Column:
        return F.array(
            F.struct(
                F.size(word_array),
                F.length(F.concat_ws("", word_array)),
                _count_repeated_words(word_array),
            )
        )

    def compute_line_stats(line_array: Column) -> Column:
        return F.array(
            F.struct(
                F.size(line_array),
                F.size(line_array) - F.size(F.array_distinct(line_array)),
            )
        )

    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    with_counts = (
        docs.select(
            "doc_id", F.col(stratum).alias("stratum"), text_or_empty().alias("text")
        )
        .select(
            "*",
            F.inline(let(words(text), compute_word_stats)).alias(
                "n_words", "word_chars", "n_repeat_words"
            ),
        )
        .select(
            "*",
            F.inline(let(lines, compute_line_stats)).alias("n_lines", "n_dup_lines"),
        )
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")))
        .withColumn("n_capitals", F.regexp_count(text, F.lit("[A-Z]")))
    )
    count_columns = (F.col(name).cast("bigint") for name in with_counts.columns[3:])
    signals = with_counts.select(
        "doc_id", "stratum", F.xxhash64(text).alias("digest"), *count_columns
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return signals.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate(
    good_docs: DataFrame, max_false_rejection: float, error_probability: float
) -> DataFrame:
    """Return the minimum certified ``steps`` per ``group``, given the ``steps`` each good document needs to pass."""
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 0.5):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and error_probability between 0 and 0.5"
        )
    histogram = materialize(good_docs.groupBy("group", "steps").count())
    group_sizes = histogram.groupBy("group").agg(F.sum("count").alias("size"))
    alpha = error_probability / max(1, group_sizes.count())
    rejection_limits = group_sizes.select(
        "group",
        max_allowed_rejections(F.col("size"), max_false_rejection, alpha).alias(
            "tolerable"
        ),
    )
    cumulative_rejections = F.sum("count").over(
        Window.partitionBy("group").orderBy(F.desc("steps"))
    )
    candidates = histogram.join(rejection_limits, "group").withColumn(
        "rejected_below", cumulative_rejections
    )
    stopping_points = candidates.filter(
        (F.col("tolerable") >= 0) & (F.col("rejected_below") > F.col("tolerable"))
    )
    return stopping_points.groupBy("group").agg(F.max("steps").alias("steps"))


def max_allowed_rejections(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if none. Requires ``alpha`` < 0.5.

    The exact binomial CDF is summed term by term, using a recurrence in log space.
    """

    def make_state(log_term: Column, cdf: Column, max_k: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"),
            cdf.alias("total"),
            max_k.cast("bigint").alias("largest"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc.total + F.exp(acc.log_term)
        next_log_term = (
            acc.log_term + F.log((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
        )
        return make_state(
            next_log_term, cdf, F.when(cdf <= alpha, k).otherwise(acc.largest)
        )

    k_values = F.sequence(F.lit(0).cast("bigint"), F.floor(trials * rate))
    return F.aggregate(
        k_values,
        make_state(trials * math.log1p(-rate), F.lit(0.0), F.lit(-1)),
        add_term,
    ).largest


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams by hash so that duplicates are adjacent."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(word_array[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(ngram_hash.alias("content"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.content == F.get(sorted_ngrams, i - 1).content) | (
                ngram.content == F.get(sorted_ngrams, i + 1).content
            )

        return F.sort_array(
            F.transform(
                F.filter(sorted_ngrams, has_duplicate), lambda ngram: ngram.start
            )
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.sort_array(
        F.transform(index_range(F.size(word_array) - _WINDOW_WORDS + 1), hash_ngram)
    )
    return let(let(ngrams, find_duplicate_starts), count_covered_words)
