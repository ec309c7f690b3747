"""Tag suggestions based on association rules.

Each rule A -> B ("games with A also have B") has a confidence. Candidate tags are ranked by their
highest-confidence rule whose antecedent is one of the game's tags or is empty (overall popularity).

With rules ranked per antecedent, the top n suggestions for a game with k tags are among the first
n + k rules of each: any later rule is outranked by at least n tags that the game lacks. Reading only
a few rules per antecedent therefore gives the same result as scoring every tag.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.entities import TAGS
from ludomart.functions.expressions import let
from ludomart.functions.measures import safe_divide
from ludomart.learning.registry import (
    HOLDOUT_MODULUS,
    ModelRegistry,
    EvaluationScore,
    is_held_out,
)
from ludomart.operators.baskets import Baskets
from ludomart.operators.skew import broadcast_if_small
from ludomart.session import get_full_parallelism
from ludomart.storage.scratch import materialize
from ludomart.warehouse.catalog import Catalog

MAX_SUGGESTIONS = 10
MIN_TAGS_FOR_HOLDOUT = 5

# Pseudo-count for smoothing a rule's confidence towards the overall popularity of its consequent.
PRIOR_GAMES = 3


def train_and_suggest(catalog: Catalog, registry: ModelRegistry) -> DataFrame:
    """Train with one tag held out per test game, save the rules and hit rate, and suggest tags for all games."""
    split_df = _hold_out_tags(catalog.tag_sets())
    train_baskets = Baskets(split_df.drop("hidden"))
    rules = registry.save_table(
        "rules", _build_association_rules(train_baskets, catalog.lookups[TAGS])
    )

    holdout_df = split_df.where(F.col("hidden").isNotNull())
    most_popular = (
        rules.where(F.col("given").isNull()).select(F.col("rules.tag_id")).scalar()
    )
    predictions = (F.col("suggested"), _top_missing_tags(F.col("most_popular")))
    hit_rates = (
        F.avg(F.array_contains(prediction, F.col("hidden")).cast("int"))
        for prediction in predictions
    )
    results = _add_suggestions(holdout_df, rules).withColumn(
        "most_popular", most_popular
    )
    registry.report(
        EvaluationScore("hit_rate", *results.agg(F.count("*"), *hit_rates).first())
    )
    return suggest_tags(train_baskets, registry)


def suggest_tags(tag_sets: Baskets, registry: ModelRegistry) -> DataFrame:
    """Suggest missing tags using the saved rules, as rows of `game_id`, `place` (1-based rank) and `tag_id`."""
    return (
        _add_suggestions(tag_sets.rows, registry.load_table("rules"))
        .select("basket", F.posexplode_outer("suggested"))
        .where(F.col("pos").isNotNull())
        .selectExpr("basket AS game_id", "pos + 1 AS place", "col AS tag_id")
    )


def _hold_out_tags(tag_sets: Baskets) -> DataFrame:
    """Move one tag, chosen by game id, to `hidden` for each held-out game with enough tags."""
    tag_count = F.size("items")
    position = F.pmod(F.expr(f"basket div {HOLDOUT_MODULUS}"), tag_count).cast("int")
    holdout_tag = F.when(
        is_held_out("basket") & (tag_count >= MIN_TAGS_FOR_HOLDOUT),
        F.col("items")[position],
    )
    return tag_sets.rows.withColumns(
        {"items": F.array_except("items", F.array(holdout_tag)), "hidden": holdout_tag}
    )


def _build_association_rules(train_baskets: Baskets, tags: DataFrame) -> DataFrame:
    """Return the `rules` for each antecedent `given` (null for overall popularity), by descending confidence.

    Each rule is a `(doubt, tag_id)` struct, where `doubt` is 1 - confidence.
    """
    num_games = max(train_baskets.rows.count(), 1)
    popularity = F.col("games_with_tag") / num_games
    confidence = (F.col("baskets") + PRIOR_GAMES * popularity) / (
        F.col("games_with_given") + PRIOR_GAMES
    )
    pair_rules = (
        train_baskets.with_item_counts(train_baskets.pair_counts())
        .selectExpr(
            "baskets",
            "stack(2, item_a, baskets_a, item_b, baskets_b, item_b, baskets_b, item_a, baskets_a)"
            " AS (given, games_with_given, tag_id, games_with_tag)",
        )
        .select("given", "tag_id", (1 - confidence).alias("doubt"))
    )
    popularity_rules = tags.join(
        train_baskets.item_counts().toDF("tag_id", "games_with_tag"), "tag_id", "left"
    ).select(
        "tag_id",
        (
            1 - F.coalesce(safe_divide("games_with_tag", F.lit(num_games)), F.lit(0))
        ).alias("doubt"),
    )
    return (
        pair_rules.unionByName(popularity_rules, allowMissingColumns=True)
        .groupBy("given")
        .agg(F.sort_array(F.collect_list(F.struct("doubt", "tag_id"))).alias("rules"))
    )


def _add_suggestions(games: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `suggested`, each game's ranked tag suggestions, to rows of `basket` and `items`."""
    (max_tags,) = games.agg(F.max(F.size("items"))).first()
    rules = materialize(
        rules.withColumn(
            "rules", F.slice("rules", 1, MAX_SUGGESTIONS + (max_tags or 0))
        ),
        "leading-rules",
    )
    top_rules = F.slice("rules", 1, F.size("items") + MAX_SUGGESTIONS)
    # For games with many tags, drop rules for existing tags before aggregating to avoid quadratic growth.
    pruned_rules = let(
        _top_missing_tags(top_rules["tag_id"]),
        lambda tags: F.filter(
            top_rules, lambda rule: F.array_contains(tags, rule["tag_id"])
        ),
    )
    return (
        games.repartition(get_full_parallelism(games.sparkSession), "basket")
        .withColumn("own_tag", F.explode(F.array_append("items", F.lit(None))))
        .join(broadcast_if_small(rules), F.col("own_tag").eqNullSafe(F.col("given")))
        .withColumn(
            "rules",
            F.when(F.size("items") > MAX_SUGGESTIONS, pruned_rules).otherwise(
                top_rules
            ),
        )
        .groupBy(*games.columns)
        .agg(
            _top_missing_tags(
                F.sort_array(F.flatten(F.collect_list("rules")))["tag_id"]
            ).alias("suggested")
        )
    )


def _top_missing_tags(ranked_tags: Column) -> Column:
    return F.slice(F.array_except(ranked_tags, "items"), 1, MAX_SUGGESTIONS)
