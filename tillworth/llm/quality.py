"""Filter low-quality documents with threshold rules, compiled into one projection of built-ins.

Counts are computed from the text, metrics are ratios of counts, and each rule bounds one metric.
Requires no shuffle and runs no Python on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillworth.llm.columns import let, text_or_empty, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
REPEAT_WINDOW = 8

# Common function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be but by for from had has have he i in is it not of on or she that the
    they this to was we were which with you
    aber als auch auf aus bei das dass dem den der des die ein eine er es für hat ich im ist mit
    nach nicht sich sie sind und von war wie wird zu
    à au aux avec ce dans de du elle en est et il je la le les mais ne nous par pas plus pour que
    qui se sont sur un une vous
    al como con del el ella está las lo los más no o para pero por si su sus una y ya
    """.split())

# Maps each metric to its (numerator, denominator) counts; a zero denominator gives 0.
QUALITY_METRICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


class QualityRule(NamedTuple):
    """Requires ``least <= measure <= most`` for texts with at least ``from_words`` words."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


BASE_RULES = (
    QualityRule("too_short", "words", least=20),
    QualityRule("repetitive", "repeated_word_share", most=0.3),
)
RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "word_length", least=2, most=12),
    QualityRule("symbols", "symbols_per_word", most=0.1),
    QualityRule("few_letters", "letter_share", least=0.5),
    QualityRule("shouting", "capital_share", most=0.5),
    QualityRule("no_stop_words", "stop_word_share", least=0.02, from_words=50),
    QualityRule("duplicate_lines", "duplicate_line_share", most=0.5),
    QualityRule("bullet_list", "bullet_line_share", most=0.9),
    QualityRule("teasers", "ellipsis_line_share", most=0.3),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add count columns for ``text``, the ``failed_rules`` in rule order, and a ``kept`` flag.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by an 8-gram that occurs more than once in the text. A metric equal to a threshold passes.

    Null or empty text has zero counts and fails as too short. The row count is preserved, and the
    new columns overwrite existing ones with the same names. Pass ``stop_words`` for languages other
    than English, German, French and Spanish.
    """

    def apply_rules(counts: Column) -> Column:
        rule_names = array(
            *[when(_fails_rule(rule, counts), rule.name) for rule in rules]
        )
        failed_rules = array_compact(rule_names).cast("array<string>")
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    counts = let(text_or_empty(), lambda text: _compute_text_counts(text, stop_words))
    return with_struct_fields(documents, let(counts, apply_rules))


def remove_low_quality(documents: DataFrame, **options: Sequence) -> DataFrame:
    """Return the rows of ``documents`` that pass :func:`evaluate_quality`, unchanged."""
    wrapped_df = documents.select(struct("*").alias("row"), "text")
    return evaluate_quality(wrapped_df, **options).where("kept").select("row.*")


def _fails_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure not in QUALITY_METRICS:
        raise ValueError(
            f"rule {rule.name!r} must bound one of {', '.join(QUALITY_METRICS)}"
        )
    numerator, denominator = QUALITY_METRICS[rule.measure]
    value = counts[numerator] / (
        greatest(counts[denominator], lit(1)) if denominator else 1
    )
    too_low = lit(False) if rule.least is None else value < rule.least
    too_high = lit(False) if rule.most is None else value > rule.most
    return (counts["n_words"] >= rule.from_words) & (too_low | too_high)


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_forms = {
        form for word in stop_words for form in (word, word.capitalize(), word.upper())
    }

    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    def build_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matching_chars(SYMBOL_PATTERN),
            "n_letters": count_matching_chars(r"[\p{L}\p{M}]+"),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(sorted(stop_word_forms)))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣▪●]\s"),
            "n_ellipsis_lines": count_matching_lines(r"(?s)^.*+(?<=(\.\.\.|…)\r?)"),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Texts without duplicates skip the sort."""

    def build_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        )

    def count_words_in_duplicates(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("w"), i.alias("at"))
        )
        starts = let(sort_array(indexed_ngrams), find_duplicate_starts)
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["w"].isin(
                get(sorted_ngrams, i - 1)["w"], get(sorted_ngrams, i + 1)["w"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: F.least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    last_start = size(words) - REPEAT_WINDOW
    all_ngrams = transform(sequence(lit(0), last_start), build_ngram)
    return when(last_start > 0, let(all_ngrams, count_words_in_duplicates)).otherwise(0)
