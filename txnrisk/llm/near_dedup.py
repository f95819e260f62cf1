"""Group near-duplicate documents using an inverted index on the coordinates of their MinHash signatures.

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is indexed under every (coordinate, value) of its signature. Two nodes that collide in `T` of `K`
   coordinates must share one of the `K - T + 1` shortest posting lists of each, so only those prefixes are joined.
3. Each posting list is assigned to its most central member, its hub. All lists of one hub form a neighbourhood, so a
   text is shuffled once per hub rather than once per list or per pair.
4. A task merges a neighbourhood's posting lists, counts collisions, and verifies the pairs that reach `T` by exact
   Jaccard similarity. It skips pairs that are already connected, and emits one root per node instead of the pairs.
5. A large neighbourhood is partitioned into blocks, with the hub replicated to each. Only members left unconnected to
   the hub are then compared with the other blocks, so no edge is lost and task size is independent of group size.
6. When many members remain unconnected, as with pages built from one template, the shingles exclusive to each member
   are counted first. This gives an exact upper bound on every overlap, which prunes most members without comparison.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm import binomial
from txnrisk.llm.documents import document_key, shuffle_cleanup, get_unused_column_name
from txnrisk.llm.text import (
    Words,
    iter_chunks,
    to_list_array,
    splitmix64,
    group_offsets,
    make_text_udf,
    sum_by_group,
)
from txnrisk.operators.graph import connected_components
from txnrisk.operators.skew import Lookup
from txnrisk.sources.storage import checkpoint_as_table

# Up to this many blocks of unconnected members, comparing across blocks is cheaper than counting exclusive shingles.
_SMALL_BLOCK_COUNT = 2


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash settings. Documents match when the Jaccard similarity of their shingle sets is at least `min_percent`.

    A pair exactly at the threshold is missed with probability at most `miss_probability`, and a more similar pair far
    less often. The two block sizes limit memory per task and do not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 96
    miss_probability: float = 1e-6
    block_documents: int = 1_000
    block_shingles: int = 1_000_000

    @property
    def min_collisions(self) -> int:
        critical_value = binomial.find_critical_value(
            self.coordinates, self.min_percent / 100, self.miss_probability
        )
        return max(critical_value + 1, 1)


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id`, `kept` flag and `document` key.

    Text is tokenised on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle counts as one shingle,
    and null or blank texts never match. `component_id` is the minimum id in the document's connected component, and
    the document with that id is kept. Non-null ids take precedence over null. Duplicate rows get the same result.
    """
    with shuffle_cleanup(docs.sparkSession):
        sketches = docs.select(
            document_key(), _compute_minhash_sketch(settings).alias("sketch")
        ).select("document", "sketch.*")
        sketches = checkpoint_as_table(sketches)
        nodes = checkpoint_as_table(_deduplicate_shingle_sets(sketches))
        edges = _build_similarity_edges(
            _find_candidates(nodes, docs, settings), settings
        )
        grouped = _get_canonical_ids(nodes, connected_components(edges)).join(
            sketches, "document", "left"
        )
    doc_id = F.col("document.doc_id")
    component = F.coalesce("least_id", doc_id)
    is_canonical = doc_id.eqNullSafe(component)
    return grouped.select(
        doc_id,
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the canonical documents with all their columns, deduplicated by id and text."""
    key = get_unused_column_name(docs)
    duplicates = (
        find_near_duplicate_groups(docs, settings)
        .filter(~F.col("kept"))
        .select(F.col("document").alias(key))
    )
    return (
        docs.withColumn(key, document_key())
        .dropDuplicates([key])
        .join(duplicates, key, "left_anti")
        .drop(key)
    )


def _compute_minhash_sketch(settings: MinHashSettings) -> Column:
    multipliers = splitmix64(
        np.arange(1, settings.coordinates + 1, dtype=np.uint64)
    ) | np.uint64(1)

    def compute_sketches(texts: list[bytes]) -> dict[str, object]:
        shingle_sets = _build_shingle_sets(texts, settings.shingle_words)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets], np.int64)
        shingles = np.concatenate(shingle_sets)
        starts = group_offsets(sizes)[:-1][sizes > 0]
        min_hashes = np.stack(
            [np.minimum.reduceat(shingles * factor, starts) for factor in multipliers],
            axis=1,
        )
        return {
            "n_shingles": sizes,
            "digest": [
                hashlib.blake2b(shingle_set, digest_size=16).digest()
                for shingle_set in shingle_sets
            ],
            "signature": to_list_array(
                min_hashes.ravel().view(np.int64), (sizes > 0) * settings.coordinates
            ),
        }

    return make_text_udf(
        "n_shingles long, digest binary, signature array<long>", compute_sketches
    )("text")


def _build_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.of(texts)
    shingles = np.split(
        words.shingles(shingle_words)[2],
        np.cumsum(np.maximum(words.counts - shingle_words + 1, 0))[:-1],
    )
    text_digests = words.digests(words.bounds)
    shingle_sets = []
    for index, count in enumerate(words.counts):
        hashes = (
            text_digests[index : index + 1]
            if 0 < count < shingle_words
            else np.sort(shingles[index])
        )
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct shingle set. The empty set's `least_id` is null, so its documents stay ungrouped."""
    return (
        sketches.groupBy("digest")
        .agg(
            F.min(F.when(F.col("n_shingles") > 0, F.col("document.doc_id"))).alias(
                "least_id"
            ),
            F.count("*").alias("copies"),
            F.min("document").alias("document"),
            F.first("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidates(
    nodes: DataFrame, docs: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the nodes whose prefix overlaps another node's, each with its `hubs`, text and sketch."""
    postings = nodes.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select("node", F.xxhash64("coordinate", "value").alias("list"))
    lists_by_length = F.sort_array(F.collect_list(F.struct("length", "list")))["list"]
    centrality = F.sum("length").alias("centrality")
    shared_lists = (
        _filter_shared_postings(postings)
        .groupBy("node")
        .agg(lists_by_length.alias("lists"), centrality)
    )
    # Singleton lists sort first and yield no candidates, so the T - 1 lists excluded from the prefix are all shared.
    prefix = F.slice(
        "lists", 1, F.greatest(F.size("lists") - settings.min_collisions + 1, F.lit(0))
    )
    prefixes = checkpoint_as_table(
        shared_lists.select("node", "centrality", F.explode(prefix).alias("list"))
    )

    members = _filter_shared_postings(
        prefixes, F.max(F.struct("centrality", "node"))["node"].alias("hub")
    )
    hubs = members.groupBy("node").agg(F.collect_set("hub").alias("hubs"))
    candidate_lookup = Lookup.of(
        hubs.join(nodes.select("node", "document"), "node"), "document"
    )
    texts = candidate_lookup.join(
        docs.select(document_key(), "text"), "document"
    ).dropDuplicates(["document"])
    sketches = texts.withColumn("sketch", _compute_minhash_sketch(settings))
    return checkpoint_as_table(
        sketches.select("node", "hubs", "text", "sketch.n_shingles", "sketch.signature")
    )


def _filter_shared_postings(postings: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep the postings of lists with more than one node, adding each list's `length` and aggregates."""
    shared_lists = (
        postings.groupBy("list")
        .agg(F.count("*").alias("length"), *aggregates)
        .filter(F.col("length") > 1)
    )
    return Lookup.of(shared_lists, "list", uses="length").join(postings, "node")


def _build_similarity_edges(
    candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges with the same connected components as the graph of all verified pairs."""
    members = candidates.withColumns({"hub": F.explode("hubs"), "root": F.col("node")})
    hub_sizes = _aggregate_by_hub(
        members, _count_blocks(F.lit(True), settings).alias("blocks")
    )
    hub_blocks = F.when(
        F.col("node") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    tile = F.explode(hub_blocks.otherwise(F.array(_assign_block("blocks"))))
    roots = checkpoint_as_table(
        _connect_tiles(
            hub_sizes.join(members, "node").withColumn("tile", tile), settings
        )
    )

    multi_block = (
        roots.filter(F.col("blocks") > 1)
        .distinct()
        .withColumn("seeking", F.col("root") != F.col("hub"))
    )
    unresolved_hubs = _find_unresolved_hubs(multi_block, settings)
    large_hubs = unresolved_hubs.rows.filter(
        F.col("seeking_blocks") > _SMALL_BLOCK_COUNT
    ).select("hub", "members")
    if unresolved_hubs.size and not large_hubs.isEmpty():
        flagged = Lookup.of(large_hubs, "hub", uses="members").join(
            multi_block, "node", "left"
        )
        in_large_hub = F.col("members").isNotNull()
        to_prune, remaining = (
            flagged.filter(condition).select(multi_block.columns)
            for condition in (in_large_hub, ~in_large_hub)
        )
        multi_block = _prune_candidate_members(to_prune, candidates, settings).union(
            remaining
        )
        unresolved_hubs = _find_unresolved_hubs(multi_block, settings)
    if unresolved_hubs.size:
        members = unresolved_hubs.join(multi_block, "node").join(
            candidates.select("node", "text", "signature"), "node"
        )
        roots = roots.union(
            _connect_tiles(_replicate_to_block_pairs(members), settings)
        )
    return roots.select("node", F.col("root").alias("neighbour")).distinct()


def _aggregate_by_hub(
    members: DataFrame, *aggregates: Column, having: Column | str = "true"
) -> Lookup:
    totals = members.groupBy("hub").agg(F.count("*").alias("members"), *aggregates)
    return Lookup.of(totals.filter(having), "hub", uses="members")


def _count_blocks(condition: Column, settings: MinHashSettings) -> Column:
    """Return an aggregate expression for the number of blocks needed by the members matching `condition`."""
    by_count = F.count_if(condition) / settings.block_documents
    by_size = F.sum(F.when(condition, F.col("n_shingles"))) / settings.block_shingles
    return F.least(F.ceil(F.greatest(by_count, by_size)), F.count_if(condition))


def _assign_block(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count))


def _find_unresolved_hubs(members: DataFrame, settings: MinHashSettings) -> Lookup:
    """Return the hubs whose `seeking` members must probe other blocks, with their probe and passive block counts."""
    probe_blocks = _count_blocks(F.col("seeking"), settings).alias("seeking_blocks")
    passive_blocks = F.greatest(
        _count_blocks(~F.col("seeking"), settings), F.lit(1)
    ).alias("waiting_blocks")
    return _aggregate_by_hub(
        members, probe_blocks, passive_blocks, having=F.col("seeking_blocks") > 0
    )


def _replicate_to_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member once per `tile`, a pair of distinct blocks with at least one probe (`seeking`) block."""
    is_probe = F.col("seeking")
    probe_blocks = F.col("seeking_blocks")
    block_id = F.when(is_probe, _assign_block("seeking_blocks")).otherwise(
        probe_blocks + _assign_block("waiting_blocks")
    )
    n_target_blocks = probe_blocks + F.when(
        is_probe, F.col("waiting_blocks")
    ).otherwise(0)
    return (
        members.withColumn(
            "other", F.explode(F.sequence(F.lit(0), n_target_blocks - 1))
        )
        .filter(F.col("other") != block_id)
        .withColumn("tile", F.sort_array(F.array(block_id, "other")))
    )


def _prune_candidate_members(
    members: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep the members that can still match, with `seeking` set on at least one endpoint of every possibly missing edge.

    A pair's overlap cannot include either member's exclusive shingles. The smaller set of a matching pair is therefore
    `open`: it has enough shared shingles to match a set of its own size. Members that could not match even the smallest
    open set are dropped. Every missing edge has an endpoint unconnected to the hub and an open endpoint, so only the
    smaller of those two groups needs to probe other blocks.

    Shingles are exclusive only among these members, so the bound does not apply to their edges under other hubs.
    """

    def can_reach_threshold(size_col: str) -> Column:
        max_overlap = F.col("n_shingles") - F.coalesce("private", F.lit(0))
        return 100 * max_overlap >= settings.min_percent * (
            F.col("n_shingles") + F.col(size_col) - max_overlap
        )

    texts = candidates.select("node", "text").join(members, "node", "left_semi")
    with_bounds = members.join(
        _count_exclusive_shingles(texts, settings.shingle_words), "node", "left"
    )
    with_bounds = checkpoint_as_table(
        with_bounds.withColumn("open", can_reach_threshold("n_shingles"))
    )
    min_sizes = _aggregate_by_hub(
        with_bounds,
        F.min(F.when(F.col("open"), F.col("n_shingles"))).alias("smallest_open"),
    )
    eligible = (
        min_sizes.join(with_bounds, "node")
        .filter(can_reach_threshold("smallest_open"))
        .drop("members")
    )
    probe_side = _aggregate_by_hub(
        eligible, (F.count_if("open") < F.count_if("seeking")).alias("fewer_open")
    )
    is_probe = F.when(F.col("fewer_open"), F.col("open")).otherwise(F.col("seeking"))
    return (
        probe_side.join(eligible, "node")
        .withColumn("seeking", is_probe)
        .select(members.columns)
    )


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count each node's shingles that occur in no other input text, as `private`. Nodes with none are omitted."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for chunk in iter_chunks(batch["text"]):
                shingle_sets, (chunk_nodes, nodes) = _build_shingle_sets(
                    chunk, shingle_words
                ), np.split(nodes, [len(chunk)])
                shingles, first_index, counts = np.unique(
                    np.concatenate(shingle_sets), return_index=True, return_counts=True
                )
                first_node = np.repeat(chunk_nodes, list(map(len, shingle_sets)))[
                    first_index
                ]
                yield pa.record_batch(
                    {
                        "shingle": shingles.view(np.int64),
                        "node": first_node,
                        "holders": counts,
                    }
                )

    partial_counts = texts.mapInArrow(
        count_shingles, "shingle long, node long, holders long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(
        F.min("node").alias("node"), F.sum("holders").alias("holders")
    )
    return (
        frequencies.filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )


def _connect_tiles(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Assign one `root` to each component of verified pairs within a `hub` and `tile`, preferring the hub as root."""
    results = members.select("hub", "node", "n_shingles", "blocks", "root")
    passthrough_cols = results.columns[:-1]
    min_collisions = settings.min_collisions

    def assign_roots(tile: pa.Table) -> pa.Table:
        chunks = iter_chunks(tile["text"].combine_chunks())
        shingle_sets = [
            shingle_set
            for chunk in chunks
            for shingle_set in _build_shingle_sets(chunk, settings.shingle_words)
        ]
        index = _BlockPairIndex(
            tile["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shingle_sets), -1),
            shingle_sets,
        )
        roots = tile["root"].to_numpy().copy()
        hub = tile["hub"][0].as_py()
        for member in range(1, len(shingle_sets)):
            candidates = index.colliding(
                member, roots[:member] != roots[member], min_collisions
            )
            # Verify the top candidate first: it usually connects the member to most others, which can then be skipped.
            for batch in (candidates[:1], candidates[1:]):
                matches = index.confirmed(
                    member, batch[roots[batch] != roots[member]], settings.min_percent
                )
                if len(matches):
                    roots_to_merge = roots[np.append(matches, member)]
                    roots[np.isin(roots, roots_to_merge, kind="sort")] = (
                        hub if hub in roots_to_merge else roots_to_merge.min()
                    )
        return tile.select(passthrough_cols).append_column("root", pa.array(roots))

    tiles = members.select(*results.columns, "tile", "signature", "text").groupBy(
        "hub", "tile"
    )
    return tiles.applyInArrow(assign_roots, results.schema.toNullable())


class _BlockPairIndex:
    """In-memory inverted index and full shingle sets for the members of one tile."""

    def __init__(self, signatures: np.ndarray, shingle_sets: list[np.ndarray]):
        coordinates = signatures.shape[1]
        keys = (signatures + np.arange(coordinates)).ravel()
        _, list_ids, self.lengths = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        self.lists_of = list_ids.reshape(signatures.shape)
        self.posted, self.starts = np.argsort(list_ids) // coordinates, group_offsets(
            self.lengths
        )

        self.sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self.sets = np.split(shingle_ids, np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(len(shingles), bool)

    def colliding(
        self, member: int, eligible: np.ndarray, min_collisions: int
    ) -> np.ndarray:
        """Return the eligible earlier members with at least `min_collisions`, by descending collision count.

        Only the member's short posting lists are merged. The long ones are just probed for the resulting candidates.
        """
        list_ids = self.lists_of[member]
        prefix, suffix = np.split(
            np.argsort(self.lengths[list_ids]), [len(list_ids) - min_collisions + 1]
        )
        postings = [
            self.posted[self.starts[list_id] : self.starts[list_id + 1]]
            for list_id in list_ids[prefix].tolist()
        ]
        counts = np.bincount(np.concatenate(postings))[:member]
        candidates = np.flatnonzero((counts > 0) & eligible)
        collisions = counts[candidates] + (
            self.lists_of[candidates][:, suffix] == list_ids[suffix]
        ).sum(axis=1)
        return candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= min_collisions)]
        ]

    def confirmed(
        self, member: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to the member is at least `min_percent`."""
        if not len(candidates):
            return candidates
        self.marks[self.sets[member]] = True
        is_shared = self.marks[
            np.concatenate([self.sets[candidate] for candidate in candidates])
        ]
        self.marks[self.sets[member]] = False
        overlap = sum_by_group(is_shared, group_offsets(self.sizes[candidates]))
        return candidates[
            100 * overlap
            >= min_percent * (self.sizes[member] + self.sizes[candidates] - overlap)
        ]


def _get_canonical_ids(nodes: DataFrame, components: DataFrame) -> Lookup:
    """Return a lookup from `digest` to its component's `least_id`, for shingle sets with duplicates or edges."""
    node_components = nodes.select("node", "digest", "least_id", "copies").join(
        components, "node", "left"
    )
    grouped = node_components.filter(
        (F.col("copies") > 1) | F.col("component").isNotNull()
    )
    grouped = checkpoint_as_table(
        grouped.withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = grouped.groupBy("component").agg(
        F.min("least_id").alias("least_id"), F.count("*").alias("nodes")
    )
    canonical_ids = Lookup.of(min_ids, "component", uses="nodes").join(
        grouped.drop("least_id"), "node"
    )
    return Lookup.of(
        canonical_ids.select("digest", "least_id", "copies"), "digest", uses="copies"
    )
