"""Cluster near-duplicate documents using an inverted-index join on MinHash signature coordinates.

1. Deduplicate rows whose texts differ only in case or in the type of whitespace.
2. Index each shingle set by its (coordinate, value) tokens and count token frequencies. Two sets that collide on T of K
   coordinates must share one of their K - T + 1 rarest tokens, their *prefix*. Most sets share none and are pruned.
3. Assign each set a *leader*, the most central set in the posting lists of its prefix. Join each leader with its
   *followers* in size-bounded groups called *tiles*.
4. Join the unresolved candidates in a second round of tiles: sets with different leaders that share a posting list, and
   followers not yet connected to a leader that spans several tiles. Already connected followers are never paired, so
   the cost of a very large cluster of near-duplicates is linear in its size. Variants with too many unique shingles to
   reach the threshold with any other member are also skipped.
5. Within each tile, verify matches exactly on the full shingle sets and return a spanning forest. The connected
   components of these edges are the duplicate clusters.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytoweave.llm.components import connected_components
from cytoweave.llm.documents import filter_kept_rows, select_keyed_texts, join_texts
from cytoweave.llm.minhash import EncodedShingleSets, MinHashSettings, link_tile
from cytoweave.llm.words import map_texts
from cytoweave.runtime import attach, join_skewed, materialize, task_count

BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 19


def near_duplicates(
    docs: DataFrame, similarity: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in its cluster) and ``kept``.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A null text or one without words
    has an empty shingle set and matches nothing. Each row is evaluated on its own text, even when IDs are duplicated,
    and ``kept`` is true when its ID equals its ``component_id``. The ``component_id`` is null only if the cluster has
    no non-null ID. Extra columns are ignored regardless of their names, and empty input produces empty output.
    """
    is_kept = F.col("row_key.doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept")
    component_id = F.col("keeper.doc_id").alias("component_id")
    return _with_representatives(docs, similarity).select(
        "row_key.doc_id", "n_shingles", component_id, is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum ID in each `near_duplicates` cluster, with all columns."""
    return filter_kept_rows(
        docs,
        _with_representatives(docs, similarity).selectExpr(
            "row_key", "row_key = keeper AS kept"
        ),
    )


def _with_representatives(docs: DataFrame, similarity: MinHashSettings) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles`` and ``keeper``, the minimum row key in its cluster."""
    sketch_schema = "n_shingles bigint, set_digest binary, signature array<int>"
    rows = map_texts(select_keyed_texts(docs), similarity.sketch, sketch_schema)
    rows = materialize(rows.withColumn("set_no", F.monotonically_increasing_id()))
    non_empty = rows.filter("n_shingles > 0")
    digest_groups = non_empty.groupBy("set_digest").agg(
        F.min("set_no").alias("original"), F.count("*").alias("n_rows")
    )
    rows = attach(
        rows, digest_groups.filter("n_rows > 1").drop("n_rows"), ["set_digest"], "left"
    )
    rows = rows.withColumn("original", F.coalesce("original", "set_no"))

    sets = rows.filter("n_shingles > 0 AND set_no = original").select(
        "set_no", "row_key", "n_shingles", "signature"
    )
    roots = connected_components(_find_duplicate_edges(sets, docs, similarity)).toDF(
        "original", "root"
    )
    rows = attach(
        rows.select("row_key", "n_shingles", "original"), roots, ["original"], "left"
    )
    rows = rows.withColumn("root", F.coalesce("root", "original"))
    representatives = rows.groupBy("root").agg(
        F.min("row_key").alias("keeper"), F.count("*").alias("n_rows")
    )
    rows = attach(
        rows, representatives.filter("n_rows > 1").drop("n_rows"), ["root"], "left"
    )
    return rows.select(
        "row_key", "n_shingles", F.coalesce("keeper", "row_key").alias("keeper")
    )


def _find_duplicate_edges(
    sets: DataFrame, docs: DataFrame, similarity: MinHashSettings
) -> DataFrame:
    """Return enough verified edges between set IDs to connect each near-duplicate cluster."""
    candidates = materialize(
        _with_leaders(_compute_prefixes(sets, similarity.min_collisions)).join(
            sets, "set_no"
        )
    )
    texts = join_texts(candidates.select("row_key", "set_no"), docs).select(
        "set_no", "text"
    )
    members = materialize(
        candidates.select("set_no", "centrality", "prefix", "signature").join(
            texts, "set_no"
        )
    )

    followers = candidates.select("set_no", "n_shingles", "prefix", "leader")
    leader_edges = _join_tiles(_assign_leader_tiles(followers), members, similarity)

    unresolved = _find_unresolved_followers(
        leader_edges.filter("novel IS NOT NULL AND set_no != leader"), similarity
    )
    blocked_sets = materialize(
        _assign_blocks(
            attach(followers, unresolved, ["set_no"], "left"),
            F.xxhash64("leader", "stray"),
        )
    )
    remaining_edges = _join_tiles(
        _assign_remaining_tiles(blocked_sets), members, similarity
    )
    return leader_edges.union(remaining_edges).select("set_no", "root")


def _compute_prefixes(sets: DataFrame, min_collisions: int) -> DataFrame:
    """Compute the shared tokens in each set's ``prefix`` and its ``centrality``, which is lower with more rare tokens.

    Tokens unique to one set are the rarest and cannot collide, so they count toward the prefix length but are omitted.
    """
    postings = sets.select(
        "set_no", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.selectExpr(
        "set_no", "shiftleft(bigint(coordinate), 32) + value AS token"
    )
    shared_tokens = postings.groupBy("token").count().filter("count > 1")
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ].alias("tokens")
    # Sum 1 - 1 / count in fixed-point arithmetic so the result does not depend on aggregation order.
    centrality = F.expr(f"sum({1 << 40} - {1 << 40} div count) AS centrality")
    ranked = (
        join_skewed(postings, shared_tokens, ["token"])
        .groupBy("set_no")
        .agg(tokens_by_frequency, centrality)
    )
    prefix = F.slice("tokens", 1, F.size("tokens") - min_collisions + 1).alias("prefix")
    return materialize(
        ranked.filter(F.size("tokens") >= min_collisions).select(
            "set_no", "centrality", prefix
        )
    )


def _with_leaders(prefixes: DataFrame) -> DataFrame:
    """Keep tokens shared by multiple prefixes and assign the most central set in their posting lists as ``leader``."""
    postings = prefixes.select(
        "set_no", "centrality", F.explode("prefix").alias("token")
    )
    token_stats = postings.groupBy("token").agg(
        F.expr("max(struct(centrality, set_no)) AS head"), F.count("*").alias("n")
    )
    by_set = join_skewed(postings, token_stats.filter("n > 1"), ["token"]).groupBy(
        "set_no", "centrality"
    )
    return by_set.agg(
        F.max("head")["set_no"].alias("leader"), F.collect_list("token").alias("prefix")
    )


def _assign_blocks(sets: DataFrame, group_key: Column) -> DataFrame:
    """Hash-partition each group into ``n_blocks`` of at most about `BLOCK_SETS` sets and `BLOCK_SHINGLES` shingles."""
    sets = sets.withColumn("party", group_key)
    n_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)
    ).alias("n_blocks")
    sets = attach(
        sets,
        sets.groupBy("party").agg(n_blocks).filter("n_blocks > 1"),
        ["party"],
        "left",
    )
    return sets.fillna(1, "n_blocks").withColumn(
        "block", F.expr("xxhash64(party, pmod(xxhash64(set_no), n_blocks))")
    )


def _assign_leader_tiles(followers: DataFrame) -> DataFrame:
    """Assign each block of followers to a tile with its leader, flagged ``divided`` if the leader has several tiles."""
    blocks = _assign_blocks(followers, F.xxhash64("leader"))
    assignments = blocks.selectExpr(
        "explode(array(set_no, leader)) AS set_no",
        "block AS tile",
        "n_blocks > 1 AS divided",
    )
    return assignments.distinct().withColumn("side", F.col("set_no"))


def _with_max_match_size(
    followers: DataFrame, similarity: MinHashSettings
) -> DataFrame:
    """Add ``reach``, an upper bound on the size of any follower of the same leader that a set could match.

    A ``novel`` shingle unique to one follower cannot be part of any intersection. This bounds the intersection size,
    which together with the Jaccard threshold bounds the size of the other set.
    """
    novel_shingles = followers.select(
        "leader", "set_no", F.explode("novel").alias("shingle")
    )
    shingle_counts = novel_shingles.groupBy("leader", "shingle").agg(
        F.count("*").alias("n"), F.min("set_no").alias("set_no")
    )
    unique_counts = (
        shingle_counts.filter("n = 1")
        .groupBy("set_no")
        .agg(F.count("*").alias("n_own"))
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    max_match_size = F.expr(
        f"(n_shingles - coalesce(n_own, 0)) * {numerator + denominator} div {numerator} - n_shingles"
    )
    return (
        followers.drop("novel")
        .join(unique_counts, "set_no", "left")
        .withColumn("reach", max_match_size)
    )


def _find_unresolved_followers(
    followers: DataFrame, similarity: MinHashSettings
) -> DataFrame:
    """Return followers that may have a new match in another tile of their leader, along with their ``reach``.

    A match is new if existing edges do not already imply it. Each set's size must be within the other's ``reach``, and
    at least one must be disconnected from the leader (``stray``). A running maximum over each leader's distinct set
    sizes determines whether such a candidate exists without generating pairs.
    """
    sets = _with_max_match_size(followers, similarity).withColumn(
        "stray", F.col("root") != F.col("leader")
    )
    sets = materialize(sets.select("set_no", "leader", "n_shingles", "reach", "stray"))
    size_bounds = sets.selectExpr(
        "leader",
        "n_shingles AS size",
        "reach AS of_all",
        "if(stray, reach, NULL) AS of_strays",
    )
    size_points = size_bounds.unionByName(
        sets.selectExpr("leader", "reach AS size"), allowMissingColumns=True
    )
    size_window = Window.partitionBy("leader").orderBy("size")
    running_maxima = (
        F.max(F.max(name)).over(size_window).alias(name)
        for name in ("of_all", "of_strays")
    )
    candidate_bounds = (
        size_points.groupBy("leader", "size")
        .agg(*running_maxima)
        .withColumnRenamed("size", "reach")
    )
    unresolved = attach(sets, candidate_bounds, ["leader", "reach"]).filter(
        "if(stray, of_all, of_strays) >= n_shingles"
    )
    return unresolved.select("set_no", "reach", "stray")


def _assign_remaining_tiles(blocked_sets: DataFrame) -> DataFrame:
    """Assign each set to a tile with every ``other`` block that may contain a match not implied by existing edges.

    Among a leader's unresolved followers, disconnected (``stray``) sets are paired with all size-compatible blocks, and
    connected sets only with size-compatible blocks of disconnected sets. Sets with different leaders must share a
    prefix token.
    """
    unresolved = blocked_sets.filter("stray IS NOT NULL")
    block_bounds = unresolved.groupBy("leader", "stray", F.col("block").alias("other"))
    block_bounds = block_bounds.agg(
        F.min("n_shingles").alias("smallest"), F.max("reach").alias("widest")
    )
    compatible_flags = F.expr("explode(if(stray, array(true, false), array(true)))")
    same_leader = attach(
        unresolved,
        block_bounds.withColumn("stray", compatible_flags),
        ["leader", "stray"],
    )
    same_leader = same_leader.filter(
        "smallest <= reach AND n_shingles <= widest"
    ).select("set_no", "block", "other")

    postings = blocked_sets.select(
        "set_no", "leader", "block", F.explode("prefix").alias("token")
    )
    block_tokens = postings.select("token", "leader", "block").distinct()
    token_matches = (
        block_tokens.drop("block")
        .distinct()
        .join(block_tokens.toDF("token", "other_leader", "other"), "token")
    )
    token_matches = token_matches.filter("leader != other_leader").join(
        block_tokens, ["token", "leader"]
    )
    block_pairs = token_matches.groupBy("block", "other").agg(
        F.collect_set("token").alias("lists")
    )
    cross_leader = attach(blocked_sets, block_pairs, ["block"]).filter(
        F.arrays_overlap("prefix", "lists")
    )
    assignments = same_leader.union(cross_leader.select(*same_leader.columns))
    tile_expr = "xxhash64(least(block, other), greatest(block, other)) AS tile"
    return assignments.selectExpr(
        "set_no",
        tile_expr,
        "if(block = other, set_no, block) AS side",
        "false AS divided",
    ).distinct()


def _join_tiles(
    seats: DataFrame, members: DataFrame, similarity: MinHashSettings
) -> DataFrame:
    """Run the similarity join within each tile and return a ``root`` for each tile assignment.

    `seats` holds the assignments (``set_no``, ``tile``, ``side``). The ``root`` is the most central set in the row's
    connected component within its tile, and ``leader`` is the most central set in the whole tile. Rows flagged
    ``divided`` also get ``novel``, the hashes of their shingles that are not in the leader's set.
    """

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("centrality", "descending"), ("set_no", "descending")])
        shingle_sets = EncodedShingleSets(tile["text"], similarity)
        set_ids = tile["set_no"]
        novel_shingles = (
            shingle_sets.beyond(0)
            if tile["divided"][0].as_py()
            else pa.nulls(len(tile), pa.list_(pa.int64()))
        )
        columns = {
            "set_no": set_ids,
            "tile": tile["tile"],
            "root": set_ids.take(link_tile(tile, shingle_sets, similarity)),
        }
        return pa.table(
            columns
            | {
                "leader": pa.repeat(set_ids[0], len(tile)),
                "n_shingles": shingle_sets.sizes,
                "novel": novel_shingles,
            }
        )

    schema = "set_no bigint, tile bigint, root bigint, leader bigint, n_shingles bigint, novel array<bigint>"
    tiles = seats.join(members, "set_no").repartition(
        task_count(seats.sparkSession), "tile"
    )
    return materialize(tiles.groupBy("tile").applyInArrow(process_tile, schema))
