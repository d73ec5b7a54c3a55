"""Decoding of the two raw feeds. Every record becomes either a typed row or a reject.

Hero lines::

    initialize/<game>/<name>/<key>/<value>/<key>/<value>/...
    <any other action>/<game>/<name>/<key>/<value>

Combat lines::

    <game>/<combat type>/<attacker>/<target>/<amount>

Decoding is stateless and shuffle-free, so it works on both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame

from lanewatch.functions.text import parse_decimal, parse_integer, split_line
from lanewatch.plans.reuse import evaluate_once
from lanewatch.properties import PROPERTIES

INITIALIZE = "initialize"

# SQL expressions for the key and value of an update message.
_KEY, _VALUE = "get(tokens, 3)", "get(tokens, 4)"


class RejectedRecordsError(ValueError):
    """Raised in strict mode when a feed contains records that can't be decoded."""


def hero_messages(hero_feed: DataFrame) -> DataFrame:
    """Decode each valid hero record into ``seq, game, name, event_time`` and its property updates.

    Each known property has a typed column, which is null unless the message includes it.
    ``carried`` is a bitmask of the properties present in the message.
    """
    return valid_hero_records(hero_feed).selectExpr(
        "seq",
        "game",
        "name",
        "record_time AS event_time",
        "carried",
        *(
            f"{prop.data_type}(if(slot = {index}, number, get(numbers, {index}))) AS {prop.column}"
            for index, prop in enumerate(PROPERTIES)
        ),
    )


def decode_hero_envelopes(hero_feed: DataFrame) -> DataFrame:
    """Return the message metadata and distinct property count of each valid hero record."""
    return valid_hero_records(hero_feed).selectExpr(
        "seq",
        "get(tokens, 0) AS action",
        "game",
        "name",
        "record_time AS event_time",
        "if(keys IS NULL, 1, size(array_distinct(keys))) AS property_count",
    )


def hero_property_changes(hero_feed: DataFrame) -> DataFrame:
    """Explode each valid hero record into one row per distinct property key, with its raw value."""
    update_sql = f"array(struct({_KEY} AS property, {_VALUE} AS property_value))"
    initialize_sql = f"""transform(
        array_distinct(keys), key -> struct(key AS property, {_last_value_sql("key")} AS property_value)
    )"""
    changes_sql = f"if(keys IS NULL, {update_sql}, {initialize_sql})"
    return (
        evaluate_once(valid_hero_records(hero_feed), changes=changes_sql)
        .selectExpr("*", "inline(changes)")
        .selectExpr(
            "seq",
            "property",
            "property_value",
            f"array_contains({_known_keys_sql()}, property) AS is_known",
            "game",
            "name",
            "record_time AS event_time",
        )
    )


def combat_events(combat_feed: DataFrame) -> DataFrame:
    """Decode valid combat records into typed rows; an unparseable amount is null, not a reject."""
    return valid_combat_records(combat_feed).selectExpr(
        "seq",
        "game",
        "get(tokens, 1) AS combat_type",
        "get(tokens, 2) AS attacker",
        "get(tokens, 3) AS target",
        "amount",
        "record_time AS combat_time",
    )


def valid_hero_records(hero_feed: DataFrame) -> DataFrame:
    """Return the valid hero records with their raw columns and parsed ones such as ``game``."""
    return _parse_hero_records(hero_feed).filter("reason IS NULL")


def valid_combat_records(combat_feed: DataFrame) -> DataFrame:
    """Return the valid combat records with their raw columns and parsed ones such as ``game``."""
    return _parse_combat_records(combat_feed).filter("reason IS NULL")


def hero_rejects(hero_feed: DataFrame) -> DataFrame:
    """Return the records that :func:`hero_messages` drops, with the reject reason."""
    return _select_rejects(_parse_hero_records(hero_feed), "hero")


def combat_rejects(combat_feed: DataFrame) -> DataFrame:
    """Return the records that :func:`combat_events` drops, with the reject reason."""
    return _select_rejects(_parse_combat_records(combat_feed), "combat")


REJECT_EXTRACTORS = {"hero_feed": hero_rejects, "combat_feed": combat_rejects}


def require_no_rejects(rejects: DataFrame) -> None:
    """Enforce strict mode: raise with counts per feed and reason if any record was rejected."""
    counts = sorted(rejects.groupBy("feed", "reason").count().collect())
    if counts:
        details = ", ".join(
            f"{feed} {reason}: {count}" for feed, reason, count in counts
        )
        raise RejectedRecordsError(f"records could not be decoded ({details})")


def _parse_hero_records(hero_feed: DataFrame) -> DataFrame:
    """Parse every hero record and add its reject ``reason``, which is null for valid records.

    For an update to a known property, ``number`` is the value and ``slot`` is the index into
    ``PROPERTIES``. An initialize message has ``keys`` and ``texts`` in reverse order, and
    ``numbers`` aligned with ``PROPERTIES``. The two are parsed separately because only the rare
    initialize messages need higher-order functions, which Spark interprets without codegen.
    """
    is_initialize = f"get(tokens, 0) = '{INITIALIZE}'"
    index_sql = f"if({is_initialize}, NULL, int(array_position({_known_keys_sql()}, {_KEY})) - 1)"
    records = evaluate_once(
        _tokenize_payloads(hero_feed, game_place=2),
        line_fault=_payload_error_sql(needed_tokens=f"if({is_initialize}, 3, 5)"),
        name="get(tokens, 2)",
        slot=index_sql,
        number=f"if({index_sql} >= 0, {_parse_number_sql(_KEY, _VALUE)}, NULL)",
        keys=f"if({is_initialize}, {_pair_elements_sql(1)}, NULL)",
        texts=f"if({is_initialize}, {_pair_elements_sql(2)}, NULL)",
    )
    raw_values_sql = f"transform({_known_keys_sql()}, key -> {_last_value_sql('key')})"
    numbers_sql = f"zip_with({raw_values_sql}, {_known_keys_sql()}, (text, key) -> {_parse_number_sql('key', 'text')})"
    bitmask_sql = f"aggregate(reverse({raw_values_sql}), 0, (bits, text) -> 2 * bits + int(text IS NOT NULL))"
    records = evaluate_once(
        records,
        numbers=f"if(keys IS NULL, NULL, {numbers_sql})",
        carried=f"if(keys IS NULL, if(slot >= 0, shiftleft(1, slot), 0), {bitmask_sql})",
    )
    return _with_reject_reason(
        records, bad_number="isnan(number) OR isnan(array_max(numbers))"
    )


def _parse_combat_records(combat_feed: DataFrame) -> DataFrame:
    """Parse every combat record and add its reject ``reason``, which is null for valid records."""
    records = evaluate_once(
        _tokenize_payloads(combat_feed, game_place=1),
        line_fault=_payload_error_sql(needed_tokens="5"),
        amount=parse_decimal("get(tokens, 4)"),
    )
    return _with_reject_reason(records)


def _tokenize_payloads(feed: DataFrame, game_place: int) -> DataFrame:
    """Add ``game`` before ``tokens``, so that rows dropped by a game filter are never split."""
    game_sql = f"substring_index(substring_index(payload, '/', {game_place}), '/', -1)"
    records = evaluate_once(feed, game=parse_integer(game_sql))
    return evaluate_once(records, tokens=split_line("payload"))


def _payload_error_sql(needed_tokens: str) -> str:
    return f"""CASE
        WHEN payload IS NULL THEN 'null_payload'
        WHEN size(tokens) < {needed_tokens} THEN 'too_short'
    END"""


def _with_reject_reason(records: DataFrame, bad_number: str = "false") -> DataFrame:
    """Add a ``reason`` column with each record's first validation error."""
    value_error_sql = f"CASE WHEN game IS NULL THEN 'bad_game' WHEN {bad_number} THEN 'bad_number' END"
    return records.selectExpr("*", f"coalesce(line_fault, {value_error_sql}) AS reason")


def _select_rejects(records: DataFrame, feed_name: str) -> DataFrame:
    return records.filter("reason IS NOT NULL").selectExpr(
        f"'{feed_name}' AS feed", "seq", "record_time", "payload", "reason"
    )


def _known_keys_sql(data_type: str | None = None) -> str:
    keys = [
        f"'{prop.key}'" for prop in PROPERTIES if data_type in (None, prop.data_type)
    ]
    return f"array({', '.join(keys)})"


def _parse_number_sql(key: str, token: str) -> str:
    """Build SQL to parse a known property as a double (exact for int and float); NaN if invalid."""
    value_sql = f"""if(
        array_contains({_known_keys_sql("float")}, {key}),
        double({parse_decimal(token, "float")}),
        double({parse_integer(token, "int")})
    )"""
    return f"if({token} IS NULL, NULL, coalesce({value_sql}, double('NaN')))"


def _pair_elements_sql(capture_group: int) -> str:
    """Build SQL to extract the keys (group 1) or values (group 2) of an initialize message.

    Elements are returned in reverse order. A trailing key without a value is ignored.
    """
    pairs_sql = "array_join(slice(tokens, 4, size(tokens)), '/')"
    return f"reverse(regexp_extract_all({pairs_sql}, r'\\G([^/]*+)/([^/]*+)/?', {capture_group}))"


def _last_value_sql(key: str) -> str:
    """Build SQL to look up the last value of ``key`` in an initialize message; null if absent."""
    return f"get(texts, int(array_position(keys, {key})) - 1)"
