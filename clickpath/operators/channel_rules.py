"""Match sessions against a manually maintained table of channel rules.

A rule matches if its source and medium patterns both match, ignoring case. A null pattern is a
wildcard; any other must equal the value, or be a substring of it if ``whole_value`` is false. The
matching rule with the lowest priority value is selected, with ties broken by the lowest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    from_json,
    left,
    length,
    lit,
    lower,
    nullif,
    sequence,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from clickpath.operators.joins import attach
from clickpath.operators.sessions import CAMPAIGN_COLUMNS
from clickpath.sources.scratch import stage

UNMATCHED_CHANNEL = "organic"

# Up to this many rules are inlined in the query as a literal; larger rule tables use a join.
MAX_INLINE_RULES = 200

_ANCHOR_LENGTH = 4


def with_channel(
    sessions: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Add ``rule_id`` and ``channel`` to each session based on its source and medium."""
    rules = rules.withColumns(
        {name: lower(name) for name in ("source_text", "medium_text")}
    )
    rule_rows = rules.select(to_json(struct("*"))).take(max_inline_rules + 1)
    if len(rule_rows) <= max_inline_rules:
        rules_json = lit(f"[{','.join(text for (text,) in rule_rows)}]")
        candidates = transform(
            from_json(rules_json, ArrayType(rules.schema)), _match_rule
        )
        matched = sessions.withColumn("best", array_min(candidates))
    else:
        matched = _match_by_join(stage(sessions), rules)
    channel = coalesce("best.channel", lit(UNMATCHED_CHANNEL))
    return matched.select(*sessions.columns, "best.rule_id", channel.alias("channel"))


def _match_rule(rule: Column) -> Column:
    """Return a struct of the rule's priority, id and channel if it matches the row, else null."""

    def matches(pattern: Column, value: Column) -> Column:
        is_match = when(rule["whole_value"], value == pattern).otherwise(
            value.contains(pattern)
        )
        return pattern.isNull() | is_match

    return when(
        matches(rule["source_text"], lower("ep_source"))
        & matches(rule["medium_text"], lower("ep_medium")),
        struct(
            *(rule[name].alias(name) for name in ("priority", "rule_id", "channel"))
        ),
    )


def _match_by_join(sessions: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules using the pattern prefix as the join key, since matching tags must contain it."""
    pattern = coalesce(nullif("source_text", lit("")), "medium_text", lit(""))
    prefix = left(pattern, lit(_ANCHOR_LENGTH))
    keyed_rules = rules.select(prefix.alias("anchor"), struct("*").alias("rule"))
    tags = concat_ws(" ", *map(lower, CAMPAIGN_COLUMNS))
    ngrams = transform(
        sequence(lit(1), length(tags) + 1),
        lambda pos: array(
            *(tags.substr(pos, lit(n)) for n in range(_ANCHOR_LENGTH + 1))
        ),
    )
    best_matches = (
        sessions.select(*CAMPAIGN_COLUMNS)
        .distinct()
        .withColumn("anchor", explode(array_distinct(flatten(ngrams))))
        .join(keyed_rules, "anchor")
        .groupBy(*CAMPAIGN_COLUMNS)
        .agg(F.min(_match_rule(col("rule"))).alias("best"))
    )
    return attach(sessions, best_matches, CAMPAIGN_COLUMNS, "left")
