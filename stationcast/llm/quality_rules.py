"""Quality rules: fixed thresholds, then robust multivariate outlier detection per language and source. No UDFs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stationcast.functions.columns import (
    get_existing_columns,
    quote_identifier,
    with_sql_columns,
)
from stationcast.llm.corpus import (
    WHITESPACE_CHARS,
    TEXT_SQL,
    sql_let,
    settle,
    with_struct_fields,
)
from stationcast.llm.robust import chi_square_quantile, with_robust_distance

SYMBOLS = "#*$%&|<>"

# Text statistics, transformed to be approximately normal, each mapped to its minimum standard deviation.
# Most clean documents have no symbols or repeats, so without this floor a single occurrence would be an outlier.
FEATURES = {
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.08,
    "asin(sqrt(n_symbols / greatest(word_chars, 1)))": 0.04,
    "asin(sqrt(n_capitals / greatest(word_chars, 1)))": 0.06,
    "asin(sqrt(n_dup_lines / greatest(n_lines, 1)))": 0.2,
    "asin(sqrt(n_repeat_words / greatest(n_words, 1)))": 0.2,
}


@dataclass(frozen=True)
class RuleSettings:
    least_words: int = 50
    most_repeated_percent: int = 50
    group_by: tuple[str, ...] = ("lang", "source")
    least_group_size: int = 50
    # False positive rate: the fraction of a normally distributed group that would be rejected.
    false_alarm_rate: float = 1e-4


def _repeated_word_count_sql() -> str:
    """Return SQL that counts the ``words`` covered by a trigram that occurs more than once."""
    shifted_words = [f"slice(words, {start}, size(words) - 2)" for start in (1, 2, 3)]
    matches_previous = " AND ".join(
        f"w.`{field}` = get(windows, i - 1).`{field}`" for field in range(3)
    )
    covered_positions = ", ".join(
        f"windows[i - {lag}].`3` + {offset}" for lag in range(2) for offset in range(3)
    )
    # Sorting makes equal trigrams adjacent, so the cost is O(n log n) no matter how repetitive the text is.
    count_sql = sql_let(
        f"size(array_distinct(flatten(transform(twins, i -> array({covered_positions})))))",
        windows=f"sort_array(arrays_zip({', '.join(shifted_words)}, sequence(0, size(words) - 3)))",
        twins=f"array_remove(transform(windows, (w, i) -> if({matches_previous}, i, 0)), 0)",
    )
    return f"if(size(words) < 4, 0, {count_sql})"


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts of words, word characters, symbols, capitals, non-blank lines, duplicate lines and repeated words."""
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count({TEXT_SQL}, '[{SYMBOLS}]')",
        "n_dup_lines": "size(worded) - size(array_distinct(worded))",
        "n_repeat_words": _repeated_word_count_sql(),
        "n_capitals": rf"regexp_count({TEXT_SQL}, r'\p{{Lu}}')",
        "n_lines": "size(worded)",
    }
    stats_sql = sql_let(
        f"struct({', '.join(f'bigint({expr}) AS {name}' for name, expr in count_exprs.items())})",
        words=f"array_remove(split({TEXT_SQL}, r'[{WHITESPACE_CHARS}]'), '')",
        worded=rf"filter(split({TEXT_SQL}, '\n'), line -> line RLIKE r'[^{WHITESPACE_CHARS}]')",
    )
    return with_struct_fields(docs, stats_sql)


def apply_quality_rules(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept``, ``distance`` and the group columns for each row.

    A document fails the base rules if it is too short (including null and empty texts) or too repetitive. The
    remaining documents, duplicates included, are used to fit their group's minimum covariance determinant estimate
    and are kept if their squared Mahalanobis distance is at most the chi-square threshold. A null language or source
    is treated as a distinct value, and missing grouping columns are ignored. Empty input produces empty output.
    """
    group_cols = get_existing_columns(docs, settings.group_by)
    stats_df = with_text_statistics(
        docs.select("doc_id", "text", *map(quote_identifier, group_cols))
    ).drop("text")
    failed_sql = f"n_words < {settings.least_words} OR 100 * n_repeat_words > {settings.most_repeated_percent} * n_words"
    flagged_df = settle(with_sql_columns(stats_df, {"base_failed": failed_sql}))

    features = [
        f"{feature} / {min_stddev}D" for feature, min_stddev in FEATURES.items()
    ]
    scored_df = with_robust_distance(
        flagged_df, group_cols, features, "NOT base_failed", settings.least_group_size
    )
    threshold = chi_square_quantile(1 - settings.false_alarm_rate, len(features))
    kept_sql = f"NOT base_failed AND distance <= {threshold}D AS kept"
    detail_cols = ["distance", "n_capitals", "n_lines", *group_cols]
    return scored_df.selectExpr(
        *flagged_df.drop(*detail_cols).columns,
        kept_sql,
        *map(quote_identifier, detail_cols),
    )
