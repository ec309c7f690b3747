"""Group near-duplicate documents using an inverted-index join on their MinHash signatures.

1. Documents with identical shingle sets are deduplicated.
2. Each document is indexed by every (coordinate, value) term of its signature. With terms sorted by ascending
   frequency, two signatures that meet the match threshold share a term in their *prefixes*. Only prefix
   postings are kept, which prunes the posting lists of boilerplate common to many documents.
3. Documents that mostly appear in the same posting lists form a *block* of bounded size. Within a block,
   collisions are counted and matches are verified on the full shingle sets. This finds nearly all edges, in
   linear time even for a huge cluster of near duplicates, and gives connected documents the same *label*.
4. Posting lists that still span several labels and blocks are searched using signatures only, and the
   resulting matches are verified too, so no edge is lost at a block boundary.

Tasks return one edge per document rather than all pairs, and only the texts of candidates are compared.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ludomart.llm.minhash.matching import verify_candidate_links, find_matching_blocks
from ludomart.llm.minhash.signatures import SKETCH_SCHEMA, MinHash
from ludomart.llm.support.batches import limit_batch_bytes, text_or_empty
from ludomart.llm.support.tiles import (
    TILE_COLUMNS,
    replicate_to_tiles,
    build_tile_columns,
)
from ludomart.operators.components import connected_components_from_edges
from ludomart.operators.skew import materialize_lookup
from ludomart.session import get_full_parallelism
from ludomart.storage.scratch import materialize, materialize_result


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on the number of documents and shingles on one side of a task's comparison."""

    documents: int = 2048
    shingles: int = 2_000_000


def find_near_duplicate_documents(
    documents_df: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return one row per integer id, with `n_shingles`, `component_id` (the minimum connected id) and `kept`.

    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. The similarity
    threshold is inclusive. Null texts and texts without words match nothing. Rows with a null id are
    dropped, and an id with several rows counts once, using one of its texts chosen deterministically.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _compute_duplicate_groups(
        documents_df, minhash, id_column, text_column, block_size
    ).select(
        F.col("id").alias(id_column),
        "n_shingles",
        "component_id",
        F.expr("id = component_id").alias("kept"),
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return one row, with all input columns, for each id that `find_near_duplicate_documents` marks as kept.

    Rows with a null id cannot be identified, so all of them are retained.
    """
    groups_df = _compute_duplicate_groups(
        documents_df, minhash, id_column, text_column, block_size
    )
    keyed_df = _add_document_keys(documents_df, id_column, text_column)
    duplicate_ids_df = materialize_lookup(
        groups_df.where("id != component_id OR n_rows > 1").select("id"), "dropped-ids"
    )
    deduplicated_df = keyed_df.join(duplicate_ids_df, "id", "left_anti")
    repeated_df = groups_df.where("id = component_id AND n_rows > 1").select(
        "id", "text_hash"
    )
    if not repeated_df.isEmpty():
        repeated_df = keyed_df.join(
            materialize_lookup(repeated_df, "repeated-ids"),
            ["id", "text_hash"],
            "left_semi",
        )
        deduplicated_df = deduplicated_df.unionByName(
            repeated_df.dropDuplicates(["id"])
        )
    return deduplicated_df.select("document.*")


def _compute_duplicate_groups(
    documents_df: DataFrame,
    minhash: MinHash,
    id_column: str,
    text_column: str,
    block_size: BlockSize,
) -> DataFrame:
    """Materialize one row per `id`, with n_rows, text_hash, n_shingles and component_id."""
    texts_df = (
        _add_document_keys(documents_df, id_column, text_column)
        .drop("document")
        .where(F.col("id").isNotNull())
    )

    def compute_groups() -> DataFrame:
        sketches_df = materialize(_compute_sketches(texts_df, minhash), "sketches")
        exact_duplicates_df = materialize_lookup(
            _find_identical_shingle_sets(sketches_df), "equal-sets"
        )
        distinct_df = sketches_df.where("n_shingles > 0").join(
            exact_duplicates_df, "id", "left_anti"
        )
        components_df = connected_components_from_edges(
            _find_duplicate_edges(distinct_df, texts_df, minhash, block_size)
        ).drop("size")
        return (
            sketches_df.join(exact_duplicates_df, "id", "left")
            .withColumn("node", F.coalesce("original", "id"))
            .join(materialize_lookup(components_df, "linked-documents"), "node", "left")
            .select(
                "id",
                "n_rows",
                "text_hash",
                "n_shingles",
                F.coalesce("component", "node").alias("component_id"),
            )
        )

    limit_batch_bytes(documents_df.sparkSession)
    return materialize_result(
        documents_df.sparkSession, "document-groups", compute_groups
    )


def _add_document_keys(
    documents_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return documents_df.select(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
        text_or_empty(text_column).alias("text"),
        F.struct("*").alias("document"),
    )


def _compute_sketches(texts_df: DataFrame, minhash: MinHash) -> DataFrame:
    @F.arrow_udf(SKETCH_SCHEMA)
    def sketch_udf(batch: pa.Array) -> pa.Array:
        return minhash.sketch(batch)

    return (
        texts_df.select("id", "text_hash", sketch_udf("text").alias("sketch"))
        .groupBy("id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("text_hash").alias("text_hash"),
            F.min_by("sketch", "text_hash").alias("sketch"),
        )
        .select("id", "n_rows", "text_hash", "sketch.*")
    )


def _find_identical_shingle_sets(sketches_df: DataFrame) -> DataFrame:
    """Return each `id` with the same shingle set as a smaller id, and the minimum such id as `original`."""
    digests_df = sketches_df.where("n_shingles > 0").groupBy("digest")
    digests_df = digests_df.agg(
        F.min("id").alias("original"), F.count("*").alias("documents")
    )
    duplicate_digests_df = materialize_lookup(
        digests_df.where("documents > 1").drop("documents"), "repeated-sets"
    )
    return (
        sketches_df.join(duplicate_digests_df, "digest")
        .where("id != original")
        .select("id", "original")
    )


def _find_duplicate_edges(
    sketches_df: DataFrame, texts_df: DataFrame, minhash: MinHash, block_size: BlockSize
) -> DataFrame:
    """Return edges between ids that give the same connected components as the full set of verified pairs."""
    postings_df = materialize(
        _build_prefix_postings(sketches_df, minhash), "prefix-postings"
    )
    anchors_df = materialize_lookup(_select_anchors(postings_df), "anchors")
    candidates_df = texts_df.join(anchors_df, "id").join(
        sketches_df.join(anchors_df, "id", "left_semi"), ["id", "text_hash"]
    )
    candidates_df = candidates_df.select(
        "id", "anchor", "n_shingles", "signature", "text"
    ).dropDuplicates(["id"])
    candidates_df, anchor_replicas_df = _assign_blocks(
        materialize(candidates_df, "candidates"), block_size
    )

    diagonal_tile_columns = build_tile_columns(F.col("block"), F.col("block"))
    block_edges_df = _verify_candidates(
        candidates_df.unionByName(anchor_replicas_df).select(
            "*", F.col("id").alias("label"), *diagonal_tile_columns
        ),
        minhash,
    )
    labels_df = connected_components_from_edges(block_edges_df).selectExpr(
        "node AS id", "component AS label"
    )
    labels_df = materialize_lookup(labels_df, "labels")
    candidates_df = candidates_df.join(labels_df, "id", "left").withColumn(
        "label", F.coalesce("label", "id")
    )

    matches_df = _find_cross_block_matches(
        postings_df, candidates_df.drop("text"), minhash, block_size
    )
    cross_block_df = candidates_df.join(matches_df, "id").select(
        "*", *build_tile_columns(F.col("block"), F.col("partner"))
    )
    return _verify_candidates(cross_block_df, minhash).union(labels_df)


def _build_prefix_postings(sketches_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Return prefix postings as `term`, `id` and `typicality`, the summed frequency of the document's shared terms.

    Terms unique to one document are the rarest, so they count towards its prefix length but are not emitted.
    """
    postings_df = sketches_df.select("id", F.explode("signature").alias("term"))
    shared_terms_df = materialize(
        postings_df.groupBy("term").count().where("count > 1"), "shared-terms"
    )
    prefix_length = F.size("terms") - minhash.least_matches() + 1
    return (
        postings_df.join(shared_terms_df, "term")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "term"))).alias("terms"),
            F.sum("count").alias("typicality"),
        )
        .where(prefix_length > 0)
        .select(
            F.explode(F.slice("terms.term", 1, prefix_length)).alias("term"),
            "id",
            "typicality",
        )
    )


def _select_anchors(postings_df: DataFrame) -> DataFrame:
    """Assign each `id` in a shared posting list an `anchor`: the document that most often tops its lists by typicality."""
    term_stats_df = postings_df.groupBy("term").agg(
        F.max(F.struct("typicality", "id"))["id"].alias("leader"),
        F.count("*").alias("length"),
    )
    leaders_df = materialize_lookup(
        term_stats_df.where("length > 1").drop("length"), "list-leaders"
    )
    return (
        postings_df.join(leaders_df, "term")
        .groupBy("id")
        .agg(F.mode("leader", deterministic=True).alias("anchor"))
    )


def _assign_blocks(
    candidates_df: DataFrame, block_size: BlockSize
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates with their `block`, and a replica of the anchor for each block of a salted group.

    Oversized groups are split by salting, and the replicated anchor connects the resulting blocks.
    """
    num_blocks = F.ceil(
        F.greatest(
            F.count("*") / block_size.documents,
            F.sum("n_shingles") / block_size.shingles,
        )
    )
    oversized_groups_df = materialize_lookup(
        candidates_df.groupBy("anchor")
        .agg(num_blocks.alias("blocks"))
        .where("blocks > 1"),
        "split-groups",
    )
    salt = F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1)))
    assigned_df = candidates_df.join(oversized_groups_df, "anchor", "left").withColumn(
        "block", F.xxhash64("anchor", salt)
    )
    anchor_replicas_df = (
        candidates_df.join(oversized_groups_df.withColumnRenamed("anchor", "id"), "id")
        .withColumn(
            "salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        )
        .withColumn("block", F.xxhash64("id", "salt"))
    )
    return assigned_df.drop("anchor", "blocks"), anchor_replicas_df.drop(
        "anchor", "blocks", "salt"
    )


def _find_cross_block_matches(
    postings_df: DataFrame,
    candidates_df: DataFrame,
    minhash: MinHash,
    block_size: BlockSize,
) -> DataFrame:
    """Return (`id`, `partner`) for every other block where a document with a different label meets the match threshold."""
    labelled_postings_df = postings_df.join(
        materialize_lookup(candidates_df.select("id", "label", "block"), "places"), "id"
    )
    term_stats_df = labelled_postings_df.groupBy("term").agg(
        ((F.min("label") < F.max("label")) & (F.min("block") < F.max("block"))).alias(
            "mixed"
        ),
        F.max(F.struct("typicality", "label"))["label"].alias("main_label"),
    )
    mixed_terms_df = materialize_lookup(
        term_stats_df.where("mixed").drop("mixed"), "mixed-lists"
    )
    entries_df = materialize(
        labelled_postings_df.join(mixed_terms_df, "term").drop("typicality"),
        "open-postings",
    )
    entries_df = replicate_to_tiles(
        entries_df,
        "term",
        block_size.documents,
        settled=F.col("label") == F.col("main_label"),
    )
    entries_df = entries_df.join(
        candidates_df.select("id", "n_shingles", "signature"), "id"
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return find_matching_blocks(tile, minhash)

    matches_df = _group_by_tile(entries_df, "term").applyInArrow(
        search_tile, "id long, partner long"
    )
    return materialize_lookup(matches_df.distinct(), "matched-blocks")


def _verify_candidates(entries_df: DataFrame, minhash: MinHash) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return verify_candidate_links(tile, minhash)

    return _group_by_tile(entries_df).applyInArrow(verify_tile, "label long, root long")


def _group_by_tile(entries_df: DataFrame, *group_columns: str) -> GroupedData:
    """Group by tile, repartitioning across all cores because tiles are compute-heavy relative to their size."""
    return entries_df.repartition(
        get_full_parallelism(entries_df.sparkSession), *group_columns, *TILE_COLUMNS
    ).groupBy(*group_columns, *TILE_COLUMNS)
