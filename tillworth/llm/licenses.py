"""License detection by sentence matching, following German, Manabe and Inoue.

Each text is split into sentences, which are normalized and mapped to the names of known license
sentences. Ordered rules are then matched against the sequence of names. The scan is a single
projection of built-in functions, so there is no shuffle and no Python runs on the executors.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillworth.llm.columns import let, text_or_empty, with_struct_fields
from tillworth.llm.license_rules import (
    CATEGORIES,
    RULES,
    SENTENCES,
    UNKNOWN,
    LicenseRule,
    SentencePattern,
)

# End punctuation before whitespace (except in "v."), or a line with at most comment markers.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r#*/;-]*+\n"
_NORMALIZATION_RULES = (
    ("©", " copyright "),
    (r"[^\p{L}\d.]+|(?<!\d)\.|\.(?!\d)", " "),
    (" {2,}", " "),
    ("licenc", "licens"),
    (r"(?: |(?<=gpl))v ?(?=\d)", " version "),
)
_NOT_NEGATED = "(?<! not)(?<! never)(?<! no longer)(?<!n t)"


def scan_licenses(
    documents: DataFrame,
    patterns: Sequence[SentencePattern] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Scan each full ``text`` for licenses and add the results as columns.

    - ``license_sentences``: the names of the matched license sentences, in text order;
    - ``licenses``: the distinct licenses identified from those sentences, in rule order;
    - ``license_category``: the most restrictive of their ``CATEGORIES``, or ``none``.

    Matching ignores case, line wrapping and comment markers. A negated grant ("not licensed under")
    is ignored, and a license with no rule is ``Unrecognized``. A null or empty text yields empty
    arrays. Returns one row per input row; the new columns replace any with the same name.
    """
    keywords = sorted(
        {keyword for entry in (*patterns, UNKNOWN) for keyword in entry.cues.split()}
    )
    candidates = F.filter(
        split(lower(text_or_empty()), _SENTENCE_END),
        lambda sentence: _contains_any(sentence, keywords),
    )
    sentence_names = flatten(
        transform(candidates, lambda sentence: _match_sentences(sentence, patterns))
    )
    return with_struct_fields(
        documents, let(sentence_names, lambda names: _apply_rules(names, rules))
    )


def _contains_any(sentence: Column, keywords: Sequence[str]) -> Column:
    return reduce(or_, map(sentence.contains, keywords))


def _match_sentences(sentence: Column, patterns: Sequence[SentencePattern]) -> Column:
    """Return the names of the ``patterns`` found in ``sentence``.

    Several can match because headings and lists often lack end punctuation.
    """
    normalized = concat(lit(" "), sentence, lit(" "))
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)

    def match_patterns(text: Column) -> Column:
        def find_position(entry: SentencePattern) -> Column:
            pattern = lit(f"{_NOT_NEGATED} (?:{entry.pattern})(?: |$)")
            return when(
                _contains_any(sentence, entry.cues.split()), regexp_instr(text, pattern)
            )

        positions = [
            struct(find_position(entry).alias("at"), lit(entry.name).alias("name"))
            for entry in patterns
        ]
        matches = sort_array(
            F.filter(array(*positions), lambda entry: entry["at"] > 0)
        )["name"]
        fallback = array_compact(array(when(find_position(UNKNOWN) > 0, UNKNOWN.name)))
        return let(
            matches, lambda names: when(size(names) > 0, names).otherwise(fallback)
        )

    return let(normalized, match_patterns)


def _apply_rules(sentence_names: Column, rules: Sequence[LicenseRule]) -> Column:
    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = regexp_replace(state["rest"], rule["pattern"], "|").alias("rest")
        matched = array_append(state["matched"], rule).alias("matched")
        is_match = state["rest"].contains(rule["needs"]) & rlike(
            state["rest"], rule["pattern"]
        )
        return when(is_match, struct(remaining, matched)).otherwise(state)

    def summarize(state: Column) -> Column:
        categories = array_intersect(
            lit(list(CATEGORIES)), state["matched"]["category"]
        )
        return struct(
            sentence_names.alias("license_sentences"),
            array_distinct(state["matched"]["license"]).alias("licenses"),
            coalesce(get(categories, 0), lit("none")).alias("license_category"),
        )

    compiled_rules = array(*map(_compile_rule, rules))
    encoded_names = concat(lit("<"), array_join(sentence_names, "><"), lit(">"))
    initial_state = struct(
        encoded_names.alias("rest"), F.slice(compiled_rules, 1, 0).alias("matched")
    )
    return aggregate(compiled_rules, initial_state, apply_rule, summarize)


def _compile_rule(rule: LicenseRule) -> Column:
    """Compile a rule to a regex over angle-bracketed names, with a required name as a prefilter."""
    terms = rule.sentences.split()
    required = [term for term in terms if not term.endswith("?")]
    if rule.category not in CATEGORIES or not required:
        raise ValueError(
            f"the rule for {rule.license} needs a known category and a sentence"
        )
    fields = {
        "license": rule.license,
        "category": rule.category,
        "needs": f"<{required[0]}>",
        "pattern": "".join(
            f"<{term}>" if term in required else f"(?:<{term[:-1]}>)?" for term in terms
        ),
    }
    return struct(*[lit(value).alias(name) for name, value in fields.items()])
