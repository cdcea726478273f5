"""Licence detection by sentence matching.

Each text is split into sentences. Those containing a legal keyword are normalised and mapped to
the IDs of known licence sentences, and the ID sequence is matched against ordered rules (German,
Manabe and Inoue, "A sentence-matching method for automatic license identification of source code
files", 2010). The scan is a single projection of built-in Spark functions, with no shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.llm.expressions import let, with_struct_fields
from tiergate.llm.licence_rules import (
    CATEGORIES,
    EQUIVALENT_PHRASES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

# ID for a sentence that contains a keyword but matches no known pattern. It may be an extra
# licence condition, so no rule matches across it.
UNKNOWN = "unknown"

# Matches a full stop followed by whitespace (except in "v.", "ver." or "Inc.") or a blank line. A
# single line break is not a sentence boundary, because notices are usually line-wrapped.
_SENTENCE_END = r"(?i)\.(?<!\bv\.)(?<!\bver\.)(?<!\binc\.)\s|\n[ \t\r]*\n"


def scan_licences(
    docs: DataFrame,
    rules: Sequence[LicenceRule] = RULES,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Scan each row's full ``text`` for licence notices and add the results as columns.

    ``sentence_ids`` lists the legal sentences in text order, and ``licences`` the detected licences
    in rule order. ``category`` is that of the most restrictive licence. If no rule matches, it is
    ``unrecognised`` when the text contains known sentences and ``none`` otherwise.

    A null or empty text gets two empty arrays and ``none``. If two rules match the same sentences,
    the earlier takes precedence. Rows are scanned independently, so duplicates are preserved and
    empty input gives empty output. Existing columns with these names are overwritten.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    legal_sentences = F.filter(
        F.split(text, _SENTENCE_END), lambda sentence: _has_keyword(sentence, keywords)
    )
    ids_per_sentence = F.transform(
        legal_sentences,
        lambda sentence: _match_sentence_ids(
            _normalise_sentence(sentence), sentence_patterns
        ),
    )
    sentence_ids = F.when(
        _has_keyword(text, keywords), F.flatten(ids_per_sentence)
    ).otherwise(F.array())

    def detect_licences(ids: Column) -> Column:
        rule_indices = F.when(
            F.size(ids) > 0, _match_rules(ids, rules, sentence_patterns)
        )
        return let(
            F.coalesce(rule_indices, F.array()),
            lambda indices: _build_licence_result(ids, indices, rules),
        )

    return with_struct_fields(docs, let(sentence_ids, detect_licences))


def _has_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return let(
        F.lower(text),
        lambda lower_text: reduce(or_, map(lower_text.contains, keywords)),
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise to lower-case words surrounded by single spaces; also strips comment markers."""
    padded = F.format_string(
        " %s ", F.replace(F.lower(sentence), F.lit("©"), F.lit(" © "))
    )
    words = F.regexp_replace(padded, r"[^\p{L}\p{N}©]+", " ")
    return reduce(
        lambda text, substitution: F.regexp_replace(text, *substitution),
        EQUIVALENT_PHRASES,
        words,
    )


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the IDs of all matching patterns in text order, or ``[UNKNOWN]`` if none match.

    Several can match because lines without full stops are treated as a single sentence.
    """

    def find_matches(text: Column) -> Column:
        matches = (
            F.struct(
                F.regexp_instr(text, F.lit(f" {pattern} ")).alias("at"),
                F.lit(sentence_id).alias("id"),
            )
            for sentence_id, pattern in sentence_patterns.items()
        )
        return F.sort_array(F.filter(F.array(*matches), lambda match: match["at"] > 0))[
            "id"
        ]

    unknown = F.array(F.lit(UNKNOWN))
    return let(
        let(sentence, find_matches),
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(unknown),
    )


def _build_rule_pattern(rule: LicenceRule, sentence_patterns: Mapping[str, str]) -> str:
    """Convert a rule to a regular expression over sentence IDs serialised as ``<one><two>``."""
    groups = []
    for term in rule.sentences.split():
        alternatives = term.removesuffix("?")
        if missing := set(alternatives.split("|")) - sentence_patterns.keys():
            raise ValueError(
                f"the rule for {rule.licence} names unknown sentences: {missing}"
            )
        groups.append(f"(?:<(?:{alternatives})>)" + "?" * term.endswith("?"))
    return "".join(groups)


def _match_rules(
    sentence_ids: Column,
    rules: Sequence[LicenceRule],
    sentence_patterns: Mapping[str, str],
) -> Column:
    """Return the indices of the matching rules. Rules run in order and consume what they match."""
    patterns = F.lit([_build_rule_pattern(rule, sentence_patterns) for rule in rules])

    def apply_rule(state: Column, rule_index: Column) -> Column:
        remaining = F.regexp_replace(
            state["rest"], patterns[rule_index], F.lit("-")
        ).alias("rest")
        next_state = F.struct(
            remaining, F.array_append(state["numbers"], rule_index).alias("numbers")
        )
        return F.when(
            F.regexp_like(state["rest"], patterns[rule_index]), next_state
        ).otherwise(state)

    serialised_ids = F.concat(
        F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">")
    ).alias("rest")
    initial_state = F.struct(
        serialised_ids, F.array().cast("array<int>").alias("numbers")
    )
    return F.aggregate(F.lit(list(range(len(rules)))), initial_state, apply_rule)[
        "numbers"
    ]


def _build_licence_result(
    sentence_ids: Column, rule_indices: Column, rules: Sequence[LicenceRule]
) -> Column:
    licence_names = F.lit([rule.licence for rule in rules])
    category_ranks = F.lit([CATEGORIES.index(rule.category) for rule in rules])
    max_rank = F.array_max(F.transform(rule_indices, lambda i: category_ranks[i]))
    strictest_category = F.get(F.lit(list(CATEGORIES)), max_rank)
    has_known_sentence = F.exists(
        sentence_ids, lambda sentence_id: sentence_id != UNKNOWN
    )
    return F.struct(
        sentence_ids.alias("sentence_ids"),
        F.array_distinct(F.transform(rule_indices, lambda i: licence_names[i])).alias(
            "licences"
        ),
        F.coalesce(
            strictest_category,
            F.when(has_known_sentence, "unrecognised").otherwise("none"),
        ).alias("category"),
    )
