"""Check that models beat their baselines on the holdout set, have no label leakage, and can be reloaded."""

import json
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from ludomart.entities import TAGS
from ludomart.learning import scores, segments, suggestions, themes
from ludomart.learning.registry import ModelRegistry
from ludomart.operators.baskets import Baskets
from ludomart.plans import learning
from ludomart.plans.places import open_catalog
from ludomart.sources.inputs import SCHEMAS, Inputs
from tests.builders import write_data_folder, entries, make_df, make_game
from tests.comparing import collect_rows, collect_sql_rows


@pytest.fixture(autouse=True)
def every_learner_converges(caplog, request):
    yield
    warned = any(
        "had not converged" in record.getMessage()
        for record in caplog.get_records("call")
    )
    assert warned == ("cut_short" in request.node.name)


def load_id_sets(kind: str, data_dir: str) -> dict[int, list[int]]:
    sql = f"WITH ${{catalog}} SELECT game_id, list({kind}_id ORDER BY {kind}_id) FROM game_{kind}s GROUP BY game_id"
    return dict(collect_sql_rows(sql, data_dir))


def copy_with_modified_holdout(data_dir: str, output_dir: Path, get_overrides) -> str:
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    tables["raw_games"] = [
        row if row["game_id"] % 5 else {**row, **get_overrides(row)}
        for row in tables["raw_games"]
    ]
    return write_data_folder(output_dir, **tables)


@pytest.mark.parametrize(
    ("job", "target", "name", "limit"),
    [
        (learning.predict_critic_score, scores.CRITIC_SCORE, "critic_score", 0.85),
        (learning.predict_player_rating, scores.PLAYER_RATING, "player_rating", 0.93),
    ],
)
def test_score_models_beat_mean_baseline(
    spark, sample_dir, tmp_path, job, target, name, limit
):
    rows = collect_rows(job(spark, sample_dir, str(tmp_path)))
    train_mean = np.mean(
        [float(actual) for id_, _, actual, _ in rows if actual and id_ % 5]
    )
    actual, predicted = np.array(
        [
            (float(actual), predicted)
            for id_, _, actual, predicted in rows
            if actual and id_ % 5 == 0
        ]
    ).T
    rmse, baseline_rmse = (
        np.sqrt(np.mean((actual - value) ** 2)) for value in (predicted, train_mean)
    )
    assert rmse <= limit * baseline_rmse

    registry = ModelRegistry(spark, f"{tmp_path}/models/{name}")
    assert (registry.score().model, registry.score().baseline) == pytest.approx(
        (rmse, baseline_rmse)
    )
    assert (
        collect_rows(
            scores.predict(Inputs(spark, sample_dir).games(), target, registry)
        )
        == rows
    )


@pytest.mark.parametrize(
    ("job", "answer", "highest"),
    [
        (learning.predict_critic_score, {"metacritic": Decimal(1)}, 100),
        (learning.predict_player_rating, {"rating": Decimal(1)}, 5),
        (learning.predict_genre, {"genres": '[{"id":3}]'}, 3),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, answer, highest
):
    modified_dir = copy_with_modified_holdout(awkward_dir, tmp_path, lambda _: answer)
    before, after = (
        [row[-1] for row in collect_rows(job(spark, data_dir))]
        for data_dir in (awkward_dir, modified_dir)
    )
    assert after == pytest.approx(before)
    assert all(-1 <= value <= highest for value in before)


def test_genre_model_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    genres = load_id_sets("genre", sample_dir)
    rows = collect_rows(learning.predict_genre(spark, sample_dir, str(tmp_path)))
    assert [(id_, held_out) for id_, held_out, _ in rows] == [
        (id_, id_ % 5 == 0) for id_ in load_id_sets("tag", sample_dir)
    ]
    ((majority_genre, _),) = Counter(
        genre for id_, labels in genres.items() if id_ % 5 for genre in labels
    ).most_common(1)
    holdout = [
        (predicted, genres[id_])
        for id_, held_out, predicted in rows
        if held_out and id_ in genres
    ]
    hit_rate, baseline = np.mean(
        [
            (predicted in labels, majority_genre in labels)
            for predicted, labels in holdout
        ],
        axis=0,
    )
    assert hit_rate >= baseline + 0.1
    score = ModelRegistry(spark, f"{tmp_path}/models/genre").score()
    assert (score.held_out_games, score.model, score.baseline) == pytest.approx(
        (len(holdout), hit_rate, baseline)
    )


def split_holdout_tags(data_dir: str) -> tuple[dict[int, list[int]], dict[int, int]]:
    train_tags = load_id_sets("tag", data_dir)
    holdout_tags = {
        id_: tags.pop(id_ // 5 % len(tags))
        for id_, tags in train_tags.items()
        if id_ % 5 == 0 and len(tags) >= 5
    }
    return train_tags, holdout_tags


def collect_suggested_tags(
    spark, data_dir: str, output_dir: str | None = None
) -> dict[int, list[int]]:
    tags_by_game = defaultdict(list)
    for game_id, rank, tag_id in collect_rows(
        learning.suggest_tags(spark, data_dir, output_dir)
    ):
        tags_by_game[game_id].append(tag_id)
        assert rank == len(tags_by_game[game_id])
    return tags_by_game


def test_suggestions_beat_popularity_baseline(spark, sample_dir, tmp_path):
    (train_tags, holdout_tags), suggested = split_holdout_tags(
        sample_dir
    ), collect_suggested_tags(spark, sample_dir, str(tmp_path))
    assert all(
        len(set(suggested[id_]) - set(tags)) == len(suggested[id_]) == 10
        for id_, tags in train_tags.items()
    )
    tag_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    popular_tags = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))
    hit_rate = np.mean([tag in suggested[id_] for id_, tag in holdout_tags.items()])
    baseline = np.mean(
        [
            tag in [t for t in popular_tags if t not in train_tags[id_]][:10]
            for id_, tag in holdout_tags.items()
        ]
    )
    assert hit_rate >= baseline + 0.1
    score = ModelRegistry(spark, f"{tmp_path}/models/tag_suggestions").score()
    assert (score.model, score.baseline) == pytest.approx((hit_rate, baseline))


def test_suggestions_match_brute_force_ranking_fit_without_holdout_tags(
    spark, awkward_dir
):
    train_tags, _ = split_holdout_tags(awkward_dir)
    all_tags = [
        tag for (tag,) in collect_sql_rows("SELECT tag_id FROM raw_tags", awkward_dir)
    ]
    tag_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    pair_counts = Counter(
        pair for tags in train_tags.values() for pair in permutations(tags, 2)
    )

    def compute_uncertainty(game_tags: list[int], tag: int) -> float:
        support = tag_counts[tag] / len(train_tags)
        prior = suggestions.PRIOR_GAMES
        confidences = [
            (pair_counts[t, tag] + prior * support) / (tag_counts[t] + prior)
            for t in game_tags
            if pair_counts[t, tag]
        ]
        return 1 - max([support, *confidences])

    assert collect_suggested_tags(spark, awkward_dir) == {
        id_: sorted(
            set(all_tags) - set(game_tags),
            key=lambda tag: (compute_uncertainty(game_tags, tag), tag),
        )[:10]
        for id_, game_tags in train_tags.items()
    }


def test_suggestions_exclude_existing_tags_of_heavily_tagged_games(spark, tmp_path):
    games = [
        make_game(1, tags=list(range(300))),
        make_game(2, tags=list(range(295, 320))),
    ]
    data_dir = write_data_folder(
        tmp_path, raw_games=games, raw_tags=entries("tag_id", *range(400))
    )
    assert collect_suggested_tags(spark, data_dir) == {
        1: list(range(300, 310)),
        2: list(range(10)),
    }


def test_saved_model_handles_games_with_more_tags_than_any_training_game(
    spark, tmp_path
):
    games = [make_game(id_, tags=[id_ % 12, (id_ + 1) % 12]) for id_ in range(1, 40)]
    data_dir = write_data_folder(
        tmp_path, raw_games=games, raw_tags=entries("tag_id", *range(100))
    )
    collect_suggested_tags(spark, data_dir, str(tmp_path))
    large_basket = Baskets(
        make_df(spark, "basket bigint, items array<bigint>", [(1, list(range(12)))])
    )
    suggestions_df = suggestions.suggest_tags(
        large_basket, ModelRegistry(spark, f"{tmp_path}/models/tag_suggestions")
    )
    assert collect_rows(suggestions_df, "tag_id") == [(tag,) for tag in range(12, 22)]


@pytest.mark.parametrize("learner", ["k-means", "ridge"])
def test_training_cut_short_logs_convergence_warning(
    spark, awkward_dir, tmp_path, learner
):
    catalog = open_catalog(spark, awkward_dir, TAGS)
    registry = ModelRegistry(spark, str(tmp_path))
    if learner == "ridge":
        scores.train_and_predict(
            catalog.games, scores.PLAYER_RATING, registry, max_iterations=1
        )
    else:
        segments.train_and_assign(catalog, registry, max_iterations=1)


def test_fewer_tags_are_suggested_only_if_fewer_exist(spark, tmp_path):
    games = [make_game(1, tags=[1]), make_game(2, tags=[1, 2, 3]), make_game(3)]
    data_dir = write_data_folder(
        tmp_path, raw_games=games, raw_tags=entries("tag_id", 1, 2, 3, 4)
    )
    assert collect_suggested_tags(spark, data_dir) == {1: [2, 3, 4], 2: [4]}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_segments_have_lower_inertia_than_a_single_cluster(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    tags = load_id_sets("tag", data_dir)
    rows = collect_rows(learning.cluster_games(spark, data_dir, str(tmp_path)))
    assert [row[:2] for row in rows] == [
        (id_, len(game_tags)) for id_, game_tags in tags.items()
    ]
    assert len({(tuple(tags[id_]), cluster) for id_, _, cluster in rows}) == len(
        set(map(tuple, tags.values()))
    )

    def compute_inertia(game_ids: list[int]) -> float:
        vector_sum = Counter()
        for id_ in game_ids:
            vector_sum.update(dict.fromkeys(tags[id_], len(tags[id_]) ** -0.5))
        return len(game_ids) - sum(value**2 for value in vector_sum.values()) / max(
            len(game_ids), 1
        )

    clusters = [
        [id_ for id_, _, assigned in rows if assigned == cluster]
        for cluster in range(20)
    ]
    assert sum(map(len, clusters)) == len(rows)
    assert sum(map(compute_inertia, clusters)) <= 0.92 * compute_inertia(list(tags))
    registry = ModelRegistry(spark, f"{tmp_path}/models/segments")
    assert (
        collect_rows(
            segments.assign_segments(open_catalog(spark, data_dir, TAGS), registry)
        )
        == rows
    )


def test_tag_communities_have_high_modularity(spark, sample_dir):
    rows = learning.tag_communities(spark, sample_dir).collect()
    community_by_tag = {row.tag_id: row.community_id for row in rows}
    pairs = collect_sql_rows(
        "WITH ${catalog}, ${tag_pairs} SELECT tag_a, tag_b, shared_games FROM tag_pairs",
        sample_dir,
    )
    degrees, internal_weight = Counter(), 0
    for a, b, weight in pairs:
        degrees[community_by_tag[a]] += weight
        degrees[community_by_tag[b]] += weight
        internal_weight += 2 * weight * (community_by_tag[a] == community_by_tag[b])
    assert (
        internal_weight / degrees.total()
        - sum((degree / degrees.total()) ** 2 for degree in degrees.values())
        > 0.38
    )
    assert {row.community_id: row.community_size for row in rows} == Counter(
        community_by_tag.values()
    )


def test_embeddings_relate_tags_that_share_context_but_never_cooccur(spark, tmp_path):
    # In each theme, tags 0 and 1 are mutually exclusive: every game has one of them and two others.
    games = [
        make_game(
            100 * theme + n,
            tags=[10 * theme + tag for tag in (n % 2, 2 + n % 5, 7 + n % 3)],
        )
        for theme in range(4)
        for n in range(30)
    ]
    data_dir = write_data_folder(
        tmp_path, raw_games=games, raw_tags=entries("tag_id", *range(41))
    )
    embeddings = themes.compute_tag_embeddings(
        open_catalog(spark, data_dir, TAGS), dimensions=4
    )
    assert [
        np.linalg.norm(row.vector) for row in embeddings.collect()
    ] == pytest.approx([1] * 40)
    related = [
        row.tag_id
        for row in themes.find_related_tags(embeddings, 20, places=9).collect()
    ]
    assert (related[0], sorted(related)) == (21, list(range(21, 30)))


def test_embeddings_predict_tag_pairs_seen_only_in_holdout(spark, sample_dir, tmp_path):
    training_dir = copy_with_modified_holdout(
        sample_dir, tmp_path, lambda _: {"tags": json.dumps([])}
    )
    embeddings = {
        row.tag_id: np.array(row.vector)
        for row in learning.tag_vectors(spark, training_dir).collect()
    }
    train_pairs = {
        pair
        for tags in load_id_sets("tag", training_dir).values()
        for pair in permutations(tags, 2)
    }
    typical_tag_sets = [
        sorted(set(tags) & set(embeddings))
        for tags in load_id_sets("tag", sample_dir).values()
        if len(tags) < 40
    ]
    holdout_pairs = sorted(
        {pair for tags in typical_tag_sets for pair in permutations(tags, 2)}
        - train_pairs
    )
    left_tags, right_tags = zip(*holdout_pairs)
    shuffled = zip(left_tags, np.random.default_rng(0).permutation(right_tags))
    random_pairs = [(a, b) for a, b in shuffled if a != b and (a, b) not in train_pairs]
    holdout_scores, random_scores = (
        np.sort([embeddings[a] @ embeddings[b] for a, b in pairs])
        for pairs in (holdout_pairs, random_pairs)
    )
    assert (
        np.searchsorted(random_scores, holdout_scores).mean() / len(random_scores)
        > 0.58
    )
