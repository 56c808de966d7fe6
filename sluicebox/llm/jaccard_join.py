"""Exact Jaccard similarity join on documents' word shingle sets, and the connected components of its matches.

1. Identical texts are deduplicated into one *node*, whose segment signatures are counted across the corpus.
2. Most sets have enough unique segments to rule out any match. The rest are *probe sets*: they allocate
   their units based on those counts and query the inverted index (see ``pigeonhole``).
3. Probe sets with high overlap form a *cluster*, identified by its most representative member, the *hub*.
   The entries of the posting lists they hit are its *candidates*. No posting list is expanded into pairs.
4. Probe sets and candidates are verified exactly. When computing groups, each is first compared with the
   hub only; just those that do not match the hub are then compared with the other members.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnull,
    lit,
    log1p,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from sluicebox.llm.frames import (
    UNCOMPRESSED_PARQUET_OPTIONS,
    unnest_input_columns,
    doc_id,
    nest_input_columns,
    low_footprint_conf,
    split_by_bloom_filter,
    text_digest,
    text_or_empty,
)
from sluicebox.llm.pigeonhole import SignatureScheme
from sluicebox.llm.verification import verify_candidate_links
from sluicebox.operators.components import connected_components
from sluicebox.operators.frames import with_pushdown_barrier, alias_columns, union_all
from sluicebox.operators.joins import anti_join_null_safe, join_dimension
from sluicebox.workspace import ScratchTables, staged

# A probe set is assigned to a hub only if they share at least this fraction of its segments.
_MIN_CLUSTER_SHARE = 0.25
_MAX_BITMAP_WORDS = 2**21
# Signatures are counted in this many passes to reduce the disk space needed by the largest shuffle.
_NUM_PASSES = 2


def find_similar_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_shingles: int = 2**17,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and the text ``digest`` per row.

    Two documents match if their Jaccard similarity is at least ``min_percent`` percent, and ``component_id``
    is the smallest id in the connected component. There are no false negatives or positives at any text length.

    A null, empty or blank text has no shingles and matches nothing. Each row is evaluated on its own text,
    even if its id is duplicated. Rows with a null id match like any other, but ``component_id`` is null only
    if every id in the component is null. Other columns are dropped.
    """
    with _generate_candidates(
        docs, SignatureScheme(shingle_words, min_percent), tile_shingles
    ) as join:
        return staged(
            join.groups().select(
                "doc_id", col("size").alias("n_shingles"), "component_id", "digest"
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_shingles: int = 2**17,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts and a document-to-text mapping, matching as in ``find_similar_groups``.

    The first DataFrame holds the node ids ``a < b`` of each pair; the second maps each row's ``doc_id`` to
    the ``node`` of its text. The number of pairs is quadratic in the number of mutually similar texts.
    """
    with _generate_candidates(
        docs, SignatureScheme(shingle_words, min_percent), tile_shingles
    ) as join:
        return staged(join.all_links()), staged(join.members.select("doc_id", "node"))


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_shingles: int = 2**17,
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_similar_groups``, with all its columns.

    Rows with the same id and text are deduplicated. Texts without words match nothing, so they are kept.
    """
    dedup_keys = ["doc_id", "digest"]
    with _generate_candidates(
        docs, SignatureScheme(shingle_words, min_percent), tile_shingles
    ) as join:
        row_counts = join.groups().groupBy(*dedup_keys, "leads").count()
        duplicates = staged(row_counts.where("NOT leads OR count > 1"))
    maybe_duplicates, unique_rows = split_by_bloom_filter(
        nest_input_columns(docs, doc_id(), text_digest()), duplicates, ["doc_id"]
    )
    deduplicated = anti_join_null_safe(
        maybe_duplicates, duplicates.where("NOT leads"), dedup_keys
    ).dropDuplicates(dedup_keys)
    return unnest_input_columns(deduplicated.unionByName(unique_rows))


@dataclass(frozen=True)
class _CandidateJoin:
    """Candidate clusters awaiting exact verification.

    ``members`` maps every row to its node. ``families`` holds the clusters as ``hub``, ``node``, ``size`` and ``probing``.
    """

    scratch: ScratchTables
    scheme: SignatureScheme
    tile_shingles: int
    members: DataFrame
    families: DataFrame
    texts: DataFrame

    def all_links(self) -> DataFrame:
        edges = self._verified(
            self.families.selectExpr("hub AS group", "node", "size", "probing AS left"),
            False,
        )
        return (
            edges.where("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    def groups(self) -> DataFrame:
        """Return the members with their ``component_id`` and a ``leads`` flag marking the component's representative."""
        components = self.scratch.staged(
            connected_components(self._connecting_links(), self.scratch)
        )
        assigned = join_dimension(self.members, components, "node", "left")
        assigned = self.scratch.staged(
            assigned.withColumn("component", coalesce("component", "node"))
        )
        sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "digest")
        representatives = self.scratch.staged(
            assigned.where("size > 0")
            .groupBy("component")
            .agg(F.min(sort_key).alias("leader"))
        )
        representative = coalesce("leader", sort_key)
        joined = join_dimension(assigned, representatives, "component", "left")
        return joined.withColumns(
            {
                "component_id": representative["doc_id"],
                "leads": representative == sort_key,
            }
        )

    def _connecting_links(self) -> DataFrame:
        """Return enough edges to preserve the connected components, skipping pairs whose nodes both match their hub."""
        spokes = (
            self.families.where("node <> hub")
            .selectExpr("hub AS group", "node", "size")
            .distinct()
        )
        hubs = spokes.selectExpr("group", "group AS node", "0L AS size").distinct()
        hub_candidates = hubs.withColumn("left", lit(True)).union(
            spokes.withColumn("left", lit(False))
        )
        hub_edges = self.scratch.staged(self._verified(hub_candidates, False))

        hub_matches = hub_edges.selectExpr("a AS hub", "b AS node", "true AS reached")
        flagged = self.families.where("node <> hub").join(
            hub_matches, ["hub", "node"], "left"
        )
        # Compare probe sets that did not match the hub with all candidates, and the rest with unmatched candidates only.
        subgroups_sql = """CASE WHEN probing THEN array(reached IS NULL)
                        WHEN reached THEN array(true) ELSE array(true, false) END"""
        remaining = flagged.withColumn("stray_probers", explode(expr(subgroups_sql)))
        remaining = remaining.selectExpr(
            "2 * hub + int(stray_probers) AS group", "node", "size", "probing AS left"
        )
        return hub_edges.union(
            self._verified(self.scratch.staged(remaining), True)
        ).select("a", "b")

    def _verified(self, candidates: DataFrame, spanning: bool) -> DataFrame:
        return verify_candidate_links(
            candidates,
            self.texts,
            self.scheme,
            self.tile_shingles,
            self.scratch,
            spanning=spanning,
        )


@contextmanager
def _generate_candidates(
    docs: DataFrame, scheme: SignatureScheme, tile_shingles: int
) -> Iterator[_CandidateJoin]:
    if scheme.n_words < 1 or not 0 < scheme.percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must be from 1 to 100 percent"
        )
    texts = docs.select(doc_id(), text_digest(), text_or_empty())
    with low_footprint_conf(docs.sparkSession), ScratchTables() as scratch:
        signatures = texts.mapInArrow(
            scheme.profiles,
            "doc_id long, digest binary, size long, own array<long>, above array<long>",
        )
        rows = scratch.staged(
            signatures.withColumn("row", monotonically_increasing_id()),
            **UNCOMPRESSED_PARQUET_OPTIONS,
        )
        duplicate_digests = (
            rows.groupBy("digest")
            .agg(*alias_columns(first=F.min("row"), copies=count("*")))
            .where("copies > 1")
        )
        members = rows.drop("own", "above").join(
            scratch.staged(duplicate_digests), "digest", "left"
        )
        members = scratch.staged(
            members.selectExpr(
                "* EXCEPT (first, copies)", "coalesce(first, row) AS node"
            )
        )
        nodes = members.where("row = node AND size > 0").drop("row")
        duplicate_rows = members.where("row <> node").select("row")
        maybe_duplicates, unique_rows = split_by_bloom_filter(
            rows, duplicate_rows, ["row"]
        )
        sets = (
            maybe_duplicates.join(duplicate_rows, "row", "left_anti")
            .unionByName(unique_rows)
            .withColumnRenamed("row", "node")
        )

        shared = scratch.staged(_select_probe_sets(sets, scheme, scratch))
        probe_texts = _with_text(
            shared.select("node", "shared").join(nodes, "node"), texts
        )
        probes = probe_texts.select("node", "shared", "text").mapInArrow(
            scheme.probes, "node long, keys array<long>"
        )
        probes = scratch.staged(probes.select("node", explode("keys").alias("key")))
        postings = scratch.staged(
            _build_postings(sets, nodes, texts, probes, scheme, scratch)
        )
        scratch.release(rows)

        clusters = scratch.staged(
            _cluster_candidates(shared, probes, postings, scheme, scratch)
        )
        cluster_nodes = clusters.select(
            explode(array("hub", "node")).alias("node")
        ).distinct()
        cluster_texts = _with_text(
            scratch.staged(nodes.join(cluster_nodes, "node")), texts
        ).select("node", "text")
        yield _CandidateJoin(
            scratch,
            scheme,
            tile_shingles,
            members,
            clusters,
            scratch.staged(cluster_texts),
        )


def _explode_segment_keys(sets: DataFrame) -> DataFrame:
    return sets.select("node", "size", explode(concat("own", "above")).alias("key"))


def _select_probe_sets(
    sets: DataFrame, scheme: SignatureScheme, scratch: ScratchTables
) -> DataFrame:
    """Return the sets with too few unique segments to cover all their units, each with its ``shared`` segments."""
    shared_keys = (
        _explode_segment_keys(sets)
        .groupBy("key")
        .agg((count("*") - 1).alias("others"))
        .where("others > 0")
    )
    key_counts = union_all(
        scratch.staged(shared_keys.where(f"pmod(key, {_NUM_PASSES}) = {bucket}"))
        for bucket in range(_NUM_PASSES)
    )
    segments = sets.selectExpr(
        "node", "size", "size(own) AS n_segments", "posexplode(own) AS (segment, key)"
    )
    shared = (
        split_by_bloom_filter(segments, key_counts, ["key"])[0]
        .join(key_counts, "key")
        .groupBy("node", "size", "n_segments")
        .agg(collect_list(struct("segment", "key", "others")).alias("shared"))
    )
    required_units = expr(
        f"2 * size * {100 - scheme.percent} div {100 + scheme.percent} + 1"
    )
    return shared.where(col("n_segments") - size("shared") < required_units)


def _build_postings(
    sets: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    probes: DataFrame,
    scheme: SignatureScheme,
    scratch: ScratchTables,
) -> DataFrame:
    """Build the inverted index for the probed keys. Other entries are generated but prefiltered before the shuffle."""
    probe_keys = scratch.staged(probes.select("key").distinct())

    def filter_to_probe_keys(entries: DataFrame) -> DataFrame:
        return split_by_bloom_filter(entries, probe_keys, ["key"])[0].join(
            probe_keys, "key", "left_semi"
        )

    neighbourhood_fn = partial(
        scheme.neighbourhoods, asked=_build_key_bitmap(probe_keys)
    )
    neighbourhoods = texts.drop("doc_id").mapInArrow(
        neighbourhood_fn, "digest binary, keys array<long>"
    )
    neighbour_postings = (
        filter_to_probe_keys(
            neighbourhoods.select("digest", explode("keys").alias("key"))
        )
        .distinct()
        .join(nodes, "digest")
    )
    return filter_to_probe_keys(_explode_segment_keys(sets)).unionByName(
        neighbour_postings.select("key", "node", "size")
    )


def _build_key_bitmap(probe_keys: DataFrame) -> np.ndarray:
    """Build a bitmap of at most 2**21 words over the keys' low bits, to drop most unprobed entries before they reach Spark."""
    n_words = min(1 << probe_keys.count().bit_length(), _MAX_BITMAP_WORDS)
    keys_by_word = probe_keys.groupBy(expr(f"shiftright(key, 6) & {n_words - 1}"))
    word_indices, bits = (
        keys_by_word.agg(expr("bit_or(shiftleft(1L, int(key & 63)))")).toArrow().columns
    )
    bitmap = np.zeros(n_words, "<i8")
    bitmap[word_indices.to_numpy()] = bits.to_numpy()
    return bitmap.view(np.uint8)


def _cluster_candidates(
    shared: DataFrame,
    probes: DataFrame,
    postings: DataFrame,
    scheme: SignatureScheme,
    scratch: ScratchTables,
) -> DataFrame:
    """Cluster the probe sets that have index hits, and their candidates, by hub. Hub choice affects only performance.

    Each posting list is assigned to the most common hub among its probe sets, and all of those sets join that
    cluster. The output therefore has no more rows than probes and postings combined, however long the lists are.
    """
    matched_probes = probes.join(
        scratch.staged(postings.select("key").distinct()), "key", "left_semi"
    )
    matched_probes = scratch.staged(
        matched_probes.join(_assign_hubs(shared, scratch), "node")
    )
    hub_votes = matched_probes.groupBy("key", "hub").agg(
        *alias_columns(probers=count("*"), least=F.min("size"), most=F.max("size"))
    )
    top_hub = F.max(struct("probers", "hub"))["hub"]
    key_hubs = scratch.staged(
        hub_votes.groupBy("key").agg(
            *alias_columns(hub=top_hub, least=F.min("least"), most=F.max("most"))
        )
    )
    probe_members = (
        matched_probes.drop("hub")
        .join(key_hubs, "key")
        .withColumn("probing", lit(True))
    )
    candidates = postings.join(key_hubs, "key").where(
        f"size <= most AND 100 * size >= {scheme.percent} * least"
    )
    members = probe_members.unionByName(candidates.withColumn("probing", lit(False)))
    return members.select("hub", "node", "size", "probing").distinct()


def _assign_hubs(shared: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Assign each probe set a hub by vote, falling back to the set itself if no hub gets enough votes.

    Each shared segment votes for the probe set with the highest ``typicality`` that contains it.
    """
    weight = aggregate(
        "shared", lit(0.0), lambda acc, segment: acc + log1p(segment["others"])
    )
    scored = shared.withColumn(
        "typicality", with_pushdown_barrier(weight / col("n_segments"))
    )
    node_keys = scored.select(
        "node", "size", "n_segments", "typicality", explode("shared.key").alias("key")
    )
    key_hubs = scratch.staged(
        node_keys.groupBy("key").agg(
            F.max(struct("typicality", "node"))["node"].alias("hub")
        )
    )
    votes = (
        node_keys.join(key_hubs, "key")
        .groupBy("node", "size", "n_segments", "hub")
        .count()
    )
    top_hub = F.max(
        when(
            col("count") >= _MIN_CLUSTER_SHARE * col("n_segments"),
            struct("count", "hub"),
        )
    )["hub"]
    return votes.groupBy("node", "size").agg(coalesce(top_hub, "node").alias("hub"))


def _with_text(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each node to the text of its row. A Bloom filter drops most other rows during the scan."""
    prefiltered = split_by_bloom_filter(texts, nodes, ["doc_id"])[0].withColumnsRenamed(
        {"doc_id": "row_id", "digest": "row_digest"}
    )
    join_condition = [
        col("doc_id").eqNullSafe(col("row_id")),
        col("digest") == col("row_digest"),
    ]
    return nodes.join(prefiltered, join_condition).dropDuplicates(["node"])
