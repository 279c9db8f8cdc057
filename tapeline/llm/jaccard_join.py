"""Exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., 2017).

The shingle hash space is range-partitioned into fragments, which splits each set into segments.
The overlap of two sets is computed per fragment from their segments and then summed per pair, so
no task needs both full sets.

Overlaps are only computed for pairs that can meet the threshold: the sets must share one of their
rarest shingles and have enough shingles remaining after it (the prefix and positional filters of
Xiao et al., 2008).

A document's set contains its distinct n-grams of ``words`` words; a shorter document forms a single
shingle. Text that is null or has no words gives an empty set and matches nothing. Duplicate rows
count once, and rows with a null id are ignored. Shingles are compared as 63-bit hashes, and
similarities as exact fractions.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.jaccard_sets import (
    group_identical_sets,
    find_candidate_sets,
    with_min_doc_id,
)
from tapeline.llm.repeats import deduplicate_by_doc_id
from tapeline.llm.words import select_id_and_text
from tapeline.scaling.components import symmetrize_edges, connected_components
from tapeline.scaling.scratch import materialize, create_scratch_folder, scratch_scope
from tapeline.scaling.sizing import broadcast_if_small

# Sets that share a prefix shingle are distributed across tasks in blocks of roughly this size.
BLOCK_SETS = 256


@dataclass(frozen=True, eq=False)
class JaccardJoin:
    """A corpus indexed for a Jaccard self-join.

    ``members`` maps each ``doc_id`` to ``n_shingles`` and its ``representative``, the smallest id
    with an identical set. Only representatives are paired, so exact duplicates add no pairs.

    Sets are *equivalent* if they have the same size and differ only in shingles found in no other
    set, e.g. pages from one template. They match the same other sets, and within an equivalence
    class either all pairs match or none do. ``twins`` maps every ``doc_id`` in a class except the
    smallest to that smallest id, its ``partner``.
    """

    members: DataFrame
    segments: DataFrame
    prefixes: DataFrame
    twins: DataFrame
    similarity: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        words: int = 5,
        similarity: float = 0.8,
        fragments: int = 8,
    ) -> JaccardJoin:
        """Index ``doc_id`` and ``text`` to find matches at or above ``similarity``."""
        if not (words >= 1 and 0 < similarity <= 1 and fragments >= 1):
            raise ValueError(
                "words and fragments must be positive, and similarity in (0, 1]"
            )
        threshold = Fraction(similarity).limit_denominator(10**6)
        texts = select_id_and_text(docs).filter(F.isnotnull("doc_id"))
        members = materialize(group_identical_sets(texts, words))
        sets = materialize(find_candidate_sets(texts, members, words, threshold))
        prefixes = materialize(_build_prefix_index(sets, threshold))
        signatures = materialize(prefixes.select("doc_id", "core").distinct())
        equivalents = (
            with_min_doc_id(signatures, "core", "partner")
            .filter("doc_id != partner")
            .drop("core")
        )
        return cls(
            members,
            _build_segments(sets, fragments),
            prefixes,
            materialize(equivalents),
            threshold,
        )

    def pairs(self) -> DataFrame:
        """Return all matching representative pairs: ``high``, ``low``, ``overlap``, ``similarity``.

        Near-duplicates of one text all match each other. Use ``components`` to group them.
        """
        return self._links(
            _find_candidate_pairs(self.prefixes.withColumn("group", F.col("doc_id")))
        )

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents each one matches."""
        class_members = materialize(
            _with_component_label(self.members, "representative", self.twins, "node")
        )
        class_sizes = materialize(
            class_members.groupBy(F.col("node").alias("neighbour")).count()
        )
        candidates = _find_candidate_pairs(
            self._first_twins().withColumn("group", F.col("doc_id"))
        )
        self_loops = self._links(self._second_twins()).select("low", "low")
        edges = (
            symmetrize_edges(self._links(candidates))
            .union(self_loops)
            .join(class_sizes, "neighbour")
        )
        totals = edges.groupBy("node").agg(
            F.sum("count").alias("reached"),
            F.expr("bool_or(node = neighbour) AS reaches_itself"),
        )
        duplicate_counts = materialize(self.members.groupBy("representative").count())
        with_counts = class_members.join(materialize(totals), "node", "left").join(
            duplicate_counts, "representative"
        )
        n_links = F.expr(
            "coalesce(reached, 0) + if(reaches_itself, 0, count) - 1 AS n_links"
        )
        return with_counts.select(*self.members.columns, n_links)

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest id in each connected component.

        The first pass compares each set with only its two most likely candidates, which connects
        a near-duplicate cluster without enumerating its pairs. The second pass compares only
        candidates that are not yet connected, since no other edge could change a component.
        """
        prefixes = self._first_twins()
        intra_class_pairs = self._second_twins()
        initial_edges = self._links(
            _find_likely_candidates(prefixes).unionByName(intra_class_pairs)
        )
        initial_components = materialize(
            connected_components(materialize(initial_edges))
        )
        labelled_prefixes = materialize(
            _with_component_label(prefixes, "doc_id", initial_components, "group")
        )
        cross_edges = self._links(_find_candidate_pairs(labelled_prefixes)).select(
            "high", "low"
        )
        edges = materialize(
            cross_edges.union(initial_components.filter("node > component"))
        )
        merged_components = materialize(connected_components(edges))

        equivalents = self.twins.toDF("twin", "node").join(
            broadcast_if_small(merged_components), "node"
        )
        components = materialize(
            merged_components.union(equivalents.select("twin", "component")).distinct()
        )
        return _with_component_label(
            self.members, "representative", components, "component_id"
        )

    def _first_twins(self) -> DataFrame:
        """Return the ``prefixes`` rows for the smallest id in each equivalence class."""
        return self.prefixes.join(broadcast_if_small(self.twins), "doc_id", "left_anti")

    def _second_twins(self) -> DataFrame:
        """Return one pair per equivalence class, enough to test whether its sets match each other."""
        return self.twins.groupBy("partner").agg(F.min("doc_id").alias("doc_id"))

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Sum fragment overlaps per (``doc_id``, ``partner``) and keep pairs that meet the threshold."""
        candidates = materialize(candidates)
        partners = materialize(candidates.select("partner").distinct())
        right_segments = self.segments.toDF(
            "partner", "partner_size", "fragment", "partner_segment"
        )
        right_segments = right_segments.join(
            broadcast_if_small(partners), "partner", "left_semi"
        )
        left_segments = self.segments.join(broadcast_if_small(candidates), "doc_id")
        partial_overlaps = left_segments.join(
            right_segments, ["partner", "fragment"]
        ).select(
            F.greatest("doc_id", "partner").alias("high"),
            F.least("doc_id", "partner").alias("low"),
            (F.col("size") + F.col("partner_size")).alias("sizes"),
            F.size(F.array_intersect("segment", "partner_segment")).alias("overlap"),
        )
        overlap = F.col("overlap")
        union = F.col("sizes") - F.col("overlap")
        return (
            partial_overlaps.groupBy("high", "low", "sizes")
            .agg(F.sum(overlap).alias("overlap"))
            .filter(
                overlap * self.similarity.denominator
                >= union * self.similarity.numerator
            )
            .select("high", "low", "overlap", (overlap / union).alias("similarity"))
        )


def find_near_duplicate_groups(
    docs: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Compute ``JaccardJoin.components`` for ``docs``, leaving only the result in scratch space."""
    output_folder = create_scratch_folder(docs.sparkSession, "near-duplicates")
    with scratch_scope():
        groups = JaccardJoin.of(docs, words, similarity).components()
        output_folder.write(groups)
    return docs.sparkSession.read.schema(groups.schema).parquet(output_folder.path)


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per near-duplicate group, preserving all columns.

    Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(docs, words, similarity)
    duplicate_ids = materialize(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    is_duplicate = docs["doc_id"] == duplicate_ids["doc_id"]
    return deduplicate_by_doc_id(
        docs.join(broadcast_if_small(duplicate_ids), is_duplicate, "left_anti")
    )


def _build_segments(sets: DataFrame, fragments: int) -> DataFrame:
    """Split each set by hash range into rows of ``doc_id``, ``size``, ``fragment`` and ``segment``."""

    def build_segment(fragment: int) -> Column:
        start, end = (
            2**63 * boundary // fragments for boundary in (fragment, fragment + 1)
        )
        return F.filter("shingles", lambda shingle: shingle.between(start, end - 1))

    exploded = F.posexplode(F.array(*map(build_segment, range(fragments)))).alias(
        "fragment", "segment"
    )
    return sets.select("doc_id", "size", exploded).filter(F.size("segment") > 0)


def _build_prefix_index(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return a row for each ``shingle`` that could be the rarest one a set shares with a match.

    In that case only this shingle and the ones after it can overlap, which gives ``reach``, an
    upper bound on the other set's size. ``typicality`` is the mean document frequency of a set's
    shingles, and ``core`` is a hash of its size and the shingles it shares with other sets.
    """
    postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    doc_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingle")
    full_doc_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numerator, denominator = similarity.as_integer_ratio()
    return (
        postings.join(materialize(shared_shingles), "shingle")
        .withColumns(
            {
                "rest": F.row_number().over(doc_window).cast("long"),
                "typicality": F.sum("holders").over(full_doc_window) / F.col("size"),
                "shared_bits": F.bit_xor("shingle").over(full_doc_window),
            }
        )
        .filter(F.col("rest") * denominator >= F.col("size") * numerator)
        .withColumn(
            "reach", F.expr(f"rest * {numerator + denominator} div {numerator} - size")
        )
        .withColumn("core", F.xxhash64("size", "shared_bits"))
        .select("shingle", "doc_id", "size", "reach", "typicality", "core")
    )


def _passes_positional_filter(partner: Column) -> Column:
    return (F.col("reach") >= partner["size"]) & (partner["reach"] >= F.col("size"))


def _find_likely_candidates(prefixes: DataFrame) -> DataFrame:
    """Return up to two candidate ``partner`` rows for each ``doc_id``.

    A shingle's ``leader`` is the set with the highest ``typicality`` in its posting list. Each set
    is paired with the leader of its rarest prefix shingle and with its highest-``typicality`` leader.
    """
    posting = F.struct("typicality", "doc_id", "size", "reach")
    leaders = materialize(
        prefixes.groupBy("shingle").agg(F.max(posting).alias("leader"))
    )
    leader = F.col("leader")
    return (
        prefixes.join(leaders, "shingle")
        .filter(
            (F.col("doc_id") != leader["doc_id"]) & _passes_positional_filter(leader)
        )
        .groupBy("doc_id")
        .agg(
            F.array(F.max_by(leader, "reach"), F.max(leader))["doc_id"].alias(
                "partners"
            )
        )
        .select("doc_id", F.explode(F.array_distinct("partners")).alias("partner"))
    )


def _find_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return the (``doc_id``, ``partner``) pairs that pass the filters and differ in ``group``.

    For each shingle, the largest group is excluded from the probe side of the join. The cost thus
    scales with the number of postings outside that group, regardless of its size.
    """
    group_counts = prefixes.groupBy("shingle", "group").count()
    cross_group_shingles = (
        group_counts.groupBy("shingle")
        .agg(
            F.count("*").alias("groups"),
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.ceil(F.sum("count") / BLOCK_SETS).alias("blocks"),
        )
        .filter("groups > 1")
    )
    postings = materialize(
        prefixes.join(broadcast_if_small(materialize(cross_group_shingles)), "shingle")
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    probe_side = postings.filter("group != largest").withColumn("block", all_blocks)
    index_side = postings.select(
        "shingle",
        F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"),
        F.struct("doc_id", "size", "reach", "group").alias("found"),
    )
    candidate = F.col("found")
    # When both sets are on the probe side, emit the pair in one direction only.
    should_emit = (candidate["group"] == F.col("largest")) | (
        candidate["group"] < F.col("group")
    )
    return (
        probe_side.join(index_side, ["shingle", "block"])
        .filter(should_emit & _passes_positional_filter(candidate))
        .select(
            F.greatest("doc_id", candidate["doc_id"]),
            F.least("doc_id", candidate["doc_id"]),
        )
        .toDF("doc_id", "partner")
        .distinct()
    )


def _with_component_label(
    rows: DataFrame, node_col: str, components: DataFrame, label_col: str
) -> DataFrame:
    """Add the component of ``node_col`` as ``label_col``. An isolated node is its own component."""
    joined = rows.join(
        broadcast_if_small(components).toDF(node_col, label_col), node_col, "left"
    )
    return joined.select(
        *rows.columns, F.coalesce(label_col, node_col).alias(label_col)
    )
