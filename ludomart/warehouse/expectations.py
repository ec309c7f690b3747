"""Data quality expectations for game records, beyond schema validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.entities import LOOKUPS
from ludomart.functions.json_values import parse_json_strict
from ludomart.operators.skew import repartition_for_parsing

# Each expectation is a SQL predicate: true if it is met, null if it does not apply to the game.
EXPECTATIONS = {
    "has_title": "coalesce(trim(name), '') != ''",
    "has_release_date": "released IS NOT NULL OR tba IS TRUE",
    "has_update_time": "updated_at IS NOT NULL",
    "rating_from_0_to_5": "rating BETWEEN 0 AND 5",
    "metacritic_from_0_to_100": "metacritic BETWEEN 0 AND 100",
    "counts_not_negative": "least(ratings_count, reviews_text_count, playtime) >= 0",
    "rated_only_with_votes": "(rating > 0) = (ratings_count > 0)",
    "voted_only_after_release": "IF(ratings_count > 0, released <= date(updated_at), NULL)",
}


def check_expectations(games: DataFrame) -> DataFrame:
    """Return the checked count, failure count and lowest failing game id per expectation, in a single pass.

    Also checks that each link array is a valid JSON array, since the bridges silently skip malformed JSON.
    """
    checks = {name: F.expr(sql) for name, sql in EXPECTATIONS.items()}
    checks |= {
        f"{lookup.name}_is_json_array": _is_json_array(F.col(lookup.name))
        for lookup in LOOKUPS
    }
    metrics_sql = ", ".join(
        f"struct('{name}' AS expectation, count({name}) AS games_checked, count_if(NOT {name}) AS games_failing,"
        f" min(game_id) FILTER (WHERE NOT {name}) AS first_failing_game)"
        for name in checks
    )
    check_results = repartition_for_parsing(games, "game_id").withColumns(checks)
    return check_results.selectExpr(f"array({metrics_sql}) AS tallies").selectExpr(
        "inline(tallies)"
    )


def _is_json_array(json_col: Column) -> Column:
    """Check that the value parses as a JSON array. Returns null for SQL null, an empty string or JSON null."""
    return F.when(
        ~json_col.isin("", "null"),
        parse_json_strict(json_col, "array<variant>").isNotNull(),
    )
