"""Allow or block URLs using a list of host and path rules, without shuffling the pages.

Rules are stored in shard files sorted by their 64-bit xxhash. Each executor memory-maps the shards,
so all of its tasks share them. A task looks up the digests of all candidate rules for its URLs with
a vectorized binary search, then compares each hit with the stored rule, so hash collisions never
affect a verdict.
"""

import string
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.functions.expressions import nested_lit
from ludomart.llm.support.batches import to_list_array, limit_batch_bytes, text_or_empty
from ludomart.storage.files import HadoopFileSystem
from ludomart.storage.scratch import materialize, new_scratch_folder, scratch_scope

SHARD_BYTES = 32 << 20
MAX_INDEX_BYTES = 2 << 30

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCHED_RULES_SCHEMA = "array<struct<rule: string, blocked: boolean>>"
_BYTES_PER_ENTRY = 13


@dataclass(frozen=True)
class UrlFilter:
    """An indexed rule set that can be applied to any number of DataFrames.

    `shapes` lists the distinct (host label count, path length) pairs of the rules; only these are looked up.
    `shards` holds the memory-mapped file names, or None if the index is too large to distribute to every executor.
    """

    rules: DataFrame
    shapes: list[tuple[int, int]]
    shards: list[str] | None
    digest: Callable[[Column], Column]

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        shard_bytes: int = SHARD_BYTES,
        max_index_bytes: int = MAX_INDEX_BYTES,
        digest: Callable[[Column], Column] = F.xxhash64,
    ) -> "UrlFilter":
        """Build the index from rows of host, path and verdict (`allow` or `block`).

        A null path is treated as empty and matches every path. Invalid rules are dropped: those with no
        host, an unknown verdict or a path that does not start with a slash. A rule listed with both
        verdicts blocks. Above `max_index_bytes`, lookups fall back from memory-mapped shards to a join.
        """
        host = _lower_ascii(F.col("host"))
        path = F.coalesce("path", F.lit(""))
        is_valid = (
            host.rlike("^[^/]+$")
            & ((path == "") | path.startswith("/"))
            & F.col("verdict").isin("allow", "block")
        )
        shape = F.struct(
            _count_host_labels(host).alias("labels"),
            F.length(path).alias("path_length"),
        )
        entries = (
            rules.where(is_valid)
            .groupBy(F.concat(host, path).alias("rule"), shape.alias("shape"))
            .agg(F.bool_or(F.col("verdict") == "block").alias("blocked"))
        )
        entries = materialize(entries, "url-rules")
        total_bytes = F.coalesce(
            F.sum(F.octet_length("rule") + _BYTES_PER_ENTRY), F.lit(0)
        )
        index_bytes, shapes = entries.agg(total_bytes, F.collect_set("shape")).first()
        entries = entries.select(
            digest(F.col("rule")).alias("digest"), "rule", "blocked"
        )
        shards = (
            _publish_shards(entries, index_bytes // shard_bytes + 1)
            if index_bytes <= max_index_bytes
            else None
        )
        return cls(entries, sorted(map(tuple, shapes)), shards, digest)

    def judge(
        self, pages: DataFrame, url_column: str = "url", default: str = "allow"
    ) -> DataFrame:
        """Add or overwrite the columns `host`, `path`, `rule` (the best match, or null) and `verdict`.

        A rule matches its host and all subdomains when its path is a prefix of the URL path. The longest
        match wins, with ties going to a blocking rule. If no rule matches, the verdict is `default`.

        The host is the text after the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased. A URL
        that is null or lacks `://` has an empty host and path. Rows are evaluated independently, so
        duplicates are preserved and empty input produces empty output.
        """
        parsed = pages.withColumns(
            {
                "host": _lower_ascii(
                    F.regexp_extract(
                        text_or_empty(url_column), _HOST_AND_PATH_PATTERN, 1
                    )
                ),
                "path": F.regexp_extract(
                    text_or_empty(url_column), _HOST_AND_PATH_PATTERN, 2
                ),
            }
        )
        if self.shards is None:
            with_matches = self._join_fits(parsed)
        else:
            limit_batch_bytes(pages.sparkSession)
            keys = F.transform(
                self._keys(),
                lambda key: F.struct(
                    self.digest(key).alias("digest"), key.alias("rule")
                ),
            )
            with_matches = parsed.withColumn(
                "rule", _make_shard_lookup(self.shards)(keys)
            )
        ranked = F.transform(
            "rule",
            lambda match: F.struct(
                F.length(match["rule"]), match["blocked"], match.alias("fit")
            ),
        )
        best_match = F.array_max(ranked)["fit"]
        verdict = (
            F.when(best_match["blocked"], "block")
            .when(~best_match["blocked"], "allow")
            .otherwise(default)
        )
        return with_matches.withColumns(
            {"rule": best_match["rule"], "verdict": verdict}
        )

    def _keys(self) -> Column:
        """Build the candidate lookup keys (host suffix + path prefix), one per applicable rule shape."""
        host, path = F.col("host"), F.col("path")
        shapes = nested_lit(self.shapes, "array<array<int>>")
        applicable = F.filter(
            shapes,
            lambda shape: (shape[1] <= F.length(path))
            & (shape[0] <= _count_host_labels(host)),
        )

        def build_key(shape: Column) -> Column:
            return F.concat(
                F.call_function("substring_index", host, F.lit("."), -shape[0]),
                F.left(path, shape[1]),
            )

        return F.transform(applicable, build_key)

    def _join_fits(self, parsed: DataFrame) -> DataFrame:
        """Add the matching rules as the array column `rule`, using shuffle joins."""
        matches = (
            parsed.select("host", "path")
            .distinct()
            .withColumn("rule", F.explode(self._keys()))
            .join(self.rules, "rule")
            .groupBy("host", "path")
            .agg(F.collect_list(F.struct("rule", "blocked")).alias("fits"))
        )
        joined = parsed.select(F.struct("*").alias("page"), "host", "path").join(
            matches, ["host", "path"], "left"
        )
        return joined.select(
            F.col("page").withField("rule", F.col("fits")).alias("page")
        ).select("page.*")


def _publish_shards(entries: DataFrame, num_shards: int) -> list[str]:
    """Write the entries as sorted Arrow shards in the shared scratch folder and distribute them to executors."""

    def serialize(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.drop_columns("shard").sort_by("digest").combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, sorted_shard.schema) as writer:
            writer.write_table(sorted_shard)
        return pa.table({"content": [sink.getvalue().to_pybytes()]})

    spark, file_names = entries.sparkSession, []
    folder = new_scratch_folder(spark, "url-index")
    shards = (
        entries.withColumn("shard", F.pmod("digest", num_shards))
        .groupBy("shard")
        .applyInArrow(serialize, "content binary")
    )
    with scratch_scope(spark):
        for (content,) in materialize(shards, "url-shards").toLocalIterator():
            file_names.append(f"url-rules-{uuid.uuid4().hex}.arrow")
            HadoopFileSystem(spark, folder).create(
                f"{folder}/{file_names[-1]}", content
            )
            spark.sparkContext.addFile(
                HadoopFileSystem(spark, folder).uri(f"{folder}/{file_names[-1]}")
            )
    return file_names


def _make_shard_lookup(shard_files: list[str]) -> Callable[[Column], Column]:
    """Create a UDF that looks up an array of (digest, rule) keys and returns the matches as (rule, blocked)."""

    @F.arrow_udf(_MATCHED_RULES_SCHEMA)
    def lookup_rules(keys: pa.Array) -> pa.Array:
        flat_keys = keys.flatten()
        digests = flat_keys.field("digest").to_numpy()
        rules = flat_keys.field("rule")
        found = np.zeros(len(flat_keys), bool)
        blocked = np.zeros(len(flat_keys), bool)
        for file_name in shard_files:
            with pa.memory_map(SparkFiles.get(file_name)) as mapped_file:
                shard = pa.ipc.open_file(mapped_file).get_batch(0)
                positions = _find_shard_positions(shard, digests, rules)
                hits = positions >= 0
                found |= hits
                blocked[hits] = (
                    shard["blocked"]
                    .take(positions[hits])
                    .to_numpy(zero_copy_only=False)
                )
        matches = pa.StructArray.from_arrays(
            [rules.filter(found), pa.array(blocked[found])], ["rule", "blocked"]
        )
        return to_list_array(
            matches,
            np.bincount(
                pc.list_parent_indices(keys).to_numpy()[found], minlength=len(keys)
            ),
        )

    return lookup_rules


def _find_shard_positions(
    shard: pa.RecordBatch, digests: np.ndarray, rules: pa.Array
) -> np.ndarray:
    """Return each rule's row index in the shard, or -1 if absent. Hash collisions are resolved by a linear scan."""
    shard_digests = shard["digest"].to_numpy()
    cursors = np.searchsorted(shard_digests, digests)
    positions = np.full(len(digests), -1)
    pending = np.arange(len(digests))
    while len(pending):
        pending = pending[cursors[pending] < len(shard_digests)]
        pending = pending[shard_digests[cursors[pending]] == digests[pending]]
        is_match = pc.equal(
            shard["rule"].take(cursors[pending]), rules.take(pending)
        ).to_numpy(zero_copy_only=False)
        positions[pending[is_match]] = cursors[pending[is_match]]
        pending = pending[~is_match]
        cursors[pending] += 1
    return positions


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1
