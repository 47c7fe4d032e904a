"""Near-duplicate clustering by Jaccard similarity of word shingles, with no false negatives.

1. Documents with identical shingle sets collapse into one node, identified by the smallest id.
2. Nodes get PartEnum signatures, and each keeps the rarest shared ones that cover all its matches.
3. Nodes connected by those signatures form a candidate cluster. No similar pair spans two clusters.
4. A cluster that fits in one task is compared exactly there. A larger one is split into blocks, and
   each block is compared with its members' anchors, their best-connected neighbours. This resolves
   a large group of near duplicates in linear time. Nodes are compared across pairs of blocks only
   where a signature still spans two groups.
5. Where that would involve many blocks, as for templated pages just below the threshold, those
   nodes are prefix-filtered on their rarest shingles and compared only if they share one.

Only edges that merge groups are written, never all pairs within a group.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    try_element_at,
    when,
    xxhash64,
)

from ridgeline.llm import arrays
from ridgeline.llm.buckets import apply_in_buckets
from ridgeline.llm.corpus import (
    ROW_KEY,
    apply_text_udf,
    materialise,
    select_text_rows,
    without,
)
from ridgeline.llm.partenum import PartEnum
from ridgeline.llm.words import NON_SPACE, TokenizedTexts
from ridgeline.operators.components import connected_components
from ridgeline.operators.joins import lookup_join, measured
from ridgeline.runtime.scratch import checkpoint, staging_folder
from ridgeline.runtime.session import shuffle_partitions

BLOCK_SHINGLES = 1_000_000

# Fixed overhead added to each node's shingle count, so the number of nodes per block is bounded too.
_NODE_WEIGHT = 150
_PIECES_PER_BLOCK = 8
_NODE_BYTES = 64
# Block weight is capped at _FAIR_SHARES times the average weight per shuffle partition, but the cap
# never drops below block_shingles / _MOST_SHRINKING.
_FAIR_SHARES, _MOST_SHRINKING = 2, 100
_FEW_BLOCKS = 2

# Role bit flags: two nodes sharing a signature are compared if together they have both flags.
# _STRAY: the node's label differs from that of the highest-ranked node with the signature.
# _VOUCHER: the node's signature would be shared by a similar, larger set.
_STRAY, _VOUCHER = 1, 2
_BOTH_ROLES = _STRAY | _VOUCHER

_SIGNATURE_SCHEMA = pa.schema(
    {
        "signature": pa.int64(),
        "doc_id": pa.int64(),
        "slot": pa.int32(),
        "slack": pa.int32(),
    }
)
_POSTING_SCHEMA = "signature long, node long, slot int, slack int, holders long"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents, linking each pair whose Jaccard similarity is at least `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and
    `copy_of` (the smallest id with an identical shingle set). A-Z are lower-cased, words are split
    on ASCII whitespace, and shingles are compared by their 64-bit hashes. A text with fewer than
    `shingle_words` words is a single shingle. Null texts and texts with no words are never linked.

    `count_links` adds `n_links`, the number of other ids that a document is linked to. This
    requires comparing every candidate pair, so cost is quadratic in near-duplicate group size.

    Rows with a null id are not compared and have no component. If rows share an id, the text with
    the smallest hash represents them all. Other columns are ignored, and empty input gives empty
    output. A task sorts about `block_shingles` signatures at a time, or compares up to twice as
    many shingles; this setting does not affect the result.
    """
    return _compute_clusters(
        docs, shingle_words, threshold, count_links, block_shingles
    ).drop("text_key")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each `cluster_near_duplicates` component.

    All columns are preserved. Rows with a null id are kept, as are all rows that share a
    component's smallest id.
    """
    clusters = _compute_clusters(docs, shingle_words, threshold)
    return without(docs, clusters.filter(col("doc_id") != col("component_id")))


def _compute_clusters(
    docs: DataFrame,
    width: int,
    threshold: float,
    count_links: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    if width < 1:
        raise ValueError("A shingle has at least one word")
    scheme = PartEnum(threshold)
    texts = select_text_rows(docs)
    rows = checkpoint(_collapse_exact_duplicates(texts, width))
    with staging_folder(docs.sparkSession) as staging_dir:
        similarity_join = _SimilarityJoin(
            scheme, width, block_shingles, staging_dir, texts, rows
        )
        labels = checkpoint(similarity_join.labels())
        link_counts = (
            checkpoint(similarity_join.link_counts(rows)) if count_links else None
        )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("smallest"))
    labelled = similarity_join.attach(
        rows, similarity_join.attach(labels, component_ids, ["label"]), ["node"], "left"
    )
    result = labelled.select(
        *ROW_KEY,
        "n_shingles",
        coalesce("smallest", "node").alias("component_id"),
        col("node").alias("copy_of"),
    )
    if link_counts is None:
        return result
    return lookup_join(
        result, link_counts.toDF("copy_of", "n_links"), ["copy_of"]
    ).fillna({"n_links": 0})


def _collapse_exact_duplicates(texts: DataFrame, width: int) -> DataFrame:
    """Map rows with identical shingle sets to the same `node`.

    Returns every row with `n_shingles`, its `node`, the node's id count (`copies`), and whether
    the row is the node's representative (`leads`).
    """
    digest_cols = ["n_shingles", "high", "low"]
    digest = apply_text_udf(
        partial(_compute_digests, width), "n_shingles long, high long, low long"
    )
    rows = checkpoint(
        texts.select(*ROW_KEY, digest.alias("set")).select(*ROW_KEY, "set.*")
    )
    doc_digests = (
        rows.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        .groupBy("doc_id")
        .agg(
            F.min("text_key").alias("chosen"),
            *(min_by(c, "text_key").alias(c) for c in digest_cols),
        )
    )
    distinct_sets = doc_digests.groupBy(*digest_cols).agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    members = lookup_join(
        doc_digests, distinct_sets.filter(col("copies") > 1), digest_cols
    ).select("doc_id", "chosen", "copies", coalesce("first", "doc_id").alias("node"))
    is_representative = (col("doc_id") == col("node")) & (
        col("text_key") == col("chosen")
    )
    return rows.join(members, "doc_id", "left").select(
        *ROW_KEY,
        "n_shingles",
        coalesce("node", "doc_id").alias("node"),
        coalesce("copies", lit(1)).alias("copies"),
        is_representative.eqNullSafe(True).alias("leads"),
    )


class _SimilarityJoin:
    """Similarity self-join over distinct shingle sets, with intermediate tables in `staging_dir`."""

    def __init__(
        self,
        scheme: PartEnum,
        width: int,
        block_shingles: int,
        staging_dir: str,
        texts: DataFrame,
        rows: DataFrame,
    ):
        spark = texts.sparkSession
        self.scheme = scheme
        self.width = width
        self.block_shingles = block_shingles
        self.folder = staging_dir
        distinct_texts = without(texts, rows.filter(~col("leads"))).select(
            "doc_id", "text"
        )
        self.postings = self._keep(
            "postings", self._rarest(self._shared(distinct_texts))
        )

        weight = (col("n_shingles") + _NODE_WEIGHT).alias("weight")
        representatives = rows.filter("leads").select(
            "node", *ROW_KEY, "copies", weight
        )
        clustered = self._keep(
            "clusters", self._clusters().join(representatives, "node")
        )
        weight_per_partition = (
            clustered.agg(F.sum("weight")).first()[0] or 0
        ) / shuffle_partitions(spark)
        min_block_weight = block_shingles / _MOST_SHRINKING
        self.block_weight = min(
            max(_FAIR_SHARES * weight_per_partition, min_block_weight), block_shingles
        )
        self.nodes = self._keep("nodes", self._in_blocks(clustered, ["cluster"]))
        multi_block_count = count_if(col("blocks") > 1)
        self.node_count, self.large_count = self.nodes.agg(
            count("*"), multi_block_count
        ).first()

        candidate_texts = self.attach(
            texts, self.nodes.select(*ROW_KEY, "node", "rank"), ROW_KEY
        )
        self.texts = self._keep(
            "texts", candidate_texts.drop(*ROW_KEY).dropDuplicates(["node"])
        )

    def attach(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run `lookup_join` against a lookup table with at most one small row per candidate node."""
        return lookup_join(rows, lookup, keys, how, self.node_count * _NODE_BYTES)

    def labels(self) -> DataFrame:
        """Return a `label` for each candidate `node` that identifies its connected component."""
        anchor_assignments = self.nodes.filter(col("blocks") > 1).select(
            "anchor", "block"
        )
        block_labels = self._compare(
            self.nodes.select("node", "block").union(anchor_assignments).distinct()
        )
        if not self.large_count:
            return block_labels.drop("block")

        block_labels = self._keep("links", block_labels)
        labelled = self.nodes.join(block_labels, ["node", "block"])
        multi_block_nodes = self._keep("large", labelled.filter(col("blocks") > 1))
        cross_block = self._compare(self._meetings(multi_block_nodes))
        within_block = block_labels.join(
            multi_block_nodes.select("block").distinct(), "block"
        )
        edges = within_block.select("node", "label").union(
            cross_block.select("node", "label")
        )
        single_block_labels = labelled.filter(col("blocks") == 1).select(
            "node", "label"
        )
        return single_block_labels.union(connected_components(edges.toDF("a", "b")))

    def link_counts(self, rows: DataFrame) -> DataFrame:
        """For each node with links, count the other ids that each of its ids is linked to."""
        scheme, width = self.scheme, self.width

        def count_block_links(block: pa.Table) -> pa.Table:
            similar_to = scheme.comparer(*_block_shingle_sets(width, block))
            source_blocks = block["home"].to_numpy()
            copies = block["copies"].to_numpy()
            # For a pair of blocks, skip pairs within either block; those are counted separately.
            is_single_block = (source_blocks == source_blocks[0]).all()
            counts = [
                copies @ (similar_to(i) & (is_single_block | (source_blocks != source)))
                for i, source in enumerate(source_blocks)
            ]
            return pa.table(
                {"node": block["node"], "links": counts - is_single_block * copies}
            )

        node_blocks = self.nodes.select("node", col("block").alias("home"), "copies")
        block_postings = self.attach(
            self.postings, self.nodes.select("node", "block"), ["node"]
        )
        all_pairs_postings = block_postings.withColumn("role", lit(_BOTH_ROLES))
        assignments = self.attach(
            _assign_block_pairs(all_pairs_postings), node_blocks, ["node"]
        )
        near_counts = self._blocks(assignments).applyInArrow(
            count_block_links, "node long, links long"
        )
        exact_counts = rows.filter(col("leads") & (col("copies") > 1)).select(
            "node", col("copies") - 1
        )
        return near_counts.union(exact_counts).groupBy("node").agg(F.sum("links"))

    def _keep(self, name: str, rows: DataFrame) -> DataFrame:
        return materialise(rows, f"{self.folder}/{name}")

    def _shared(self, texts: DataFrame) -> DataFrame:
        """Return postings for signatures shared by multiple nodes, with the count in `holders`."""
        signature_fn = partial(_compute_signatures, self.scheme, self.width)
        bucket_size = self.block_shingles
        postings = apply_in_buckets(
            texts,
            signature_fn,
            _SIGNATURE_SCHEMA,
            bucket_size,
            _filter_shared_signatures,
            _POSTING_SCHEMA,
        )
        postings = self._keep("shared", postings)
        split_postings = postings.filter(col("holders").isNull()).drop("holders")
        frequencies = split_postings.groupBy("signature").agg(
            count("*").alias("holders")
        )
        counted = lookup_join(
            split_postings,
            frequencies.filter(col("holders") > 1),
            ["signature"],
            "inner",
        )
        return postings.filter(col("holders").isNotNull()).unionByName(counted)

    def _rarest(self, shared_postings: DataFrame) -> DataFrame:
        """Keep the postings that could be the rarest signature a node shares with a similar node.

        If a pair's rarest shared signature is more frequent than these, it shares too few
        signatures to be similar. A node's `rank` increases with its number of candidate matches.
        """
        frequency_desc = [desc("holders"), "signature"]
        slot_position = row_number().over(
            Window.partitionBy("node", "slot").orderBy(*frequency_desc)
        )
        discount = try_element_at(lit(self.scheme.discounts()), slot_position)
        band_window = Window.partitionBy("node", col("slot") % 2).orderBy(
            *frequency_desc
        )
        rare_postings = (
            shared_postings.repartition("node")
            .withColumn("discount", discount)
            .withColumn("discounts", F.sum("discount").over(band_window))
            .filter(col("discounts") >= col("slack"))
        )
        log_candidates = log(F.sum("holders").over(Window.partitionBy("node")))
        rank = floor(log_candidates * 2**16) * 2**40 + pmod(
            xxhash64("node"), lit(2**40)
        )
        return rare_postings.select("signature", "node", rank.alias("rank"))

    def _clusters(self) -> DataFrame:
        """Return the `rank`, `cluster` and highest-ranked `anchor` of each node with a candidate."""
        hubs = self.postings.groupBy("signature").agg(
            max_by("node", "rank").alias("hub"),
            F.max("rank").alias("hub_rank"),
            (F.min("node") != F.max("node")).alias("meeting"),
        )
        hub_edges = lookup_join(
            self.postings, hubs.filter("meeting"), ["signature"], "inner"
        )
        hub_edges = self._keep(
            "spokes", hub_edges.select("node", "rank", "hub", "hub_rank").distinct()
        )
        clusters = connected_components(hub_edges.select("node", "hub").toDF("a", "b"))
        anchors = hub_edges.groupBy("node", "rank").agg(
            max_by("hub", "hub_rank").alias("anchor")
        )
        return anchors.join(clusters.toDF("node", "cluster"), "node")

    def _in_blocks(self, nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Hash-partition each `keys` group, adding a `block` id and the group's count of `blocks`.

        Nodes with the same anchor share a block unless their total weight requires salting.
        """

        def add_split_count(
            rows: DataFrame,
            group_cols: Sequence[str],
            target_weight: float,
            count_col: str,
        ) -> DataFrame:
            split_counts = nodes.groupBy(*group_cols).agg(
                ceil(F.sum("weight") / target_weight).alias(count_col)
            )
            return lookup_join(
                rows, split_counts.filter(col(count_col) > 1), group_cols
            ).fillna({count_col: 1})

        with_counts = add_split_count(
            nodes, ["anchor"], self.block_weight / _PIECES_PER_BLOCK, "pieces"
        )
        with_counts = add_split_count(with_counts, keys, self.block_weight, "blocks")
        salted_anchor = xxhash64("anchor", pmod(xxhash64("node"), "pieces"))
        return with_counts.withColumn(
            "block", xxhash64(*keys, pmod(salted_anchor, "blocks"))
        ).drop("pieces")

    def _meetings(self, nodes: DataFrame) -> DataFrame:
        """Assign nodes to the block pairs needed to compare candidates with different labels.

        Nodes whose label differs from their anchor's get separate blocks, so an already resolved
        group is shuffled once per block of unmatched nodes and never compared with itself.
        """
        anchors = nodes.select("node", "label").toDF("anchor", "anchor_label")
        flagged = self.attach(nodes.drop("block", "blocks"), anchors, ["anchor"])
        flagged = flagged.withColumn("adrift", col("label") != col("anchor_label"))
        node_blocks = self._in_blocks(flagged, ["cluster", "adrift"])
        node_blocks = self._keep(
            "placed", node_blocks.select("node", "cluster", "label", "block")
        )

        postings = self.postings.withColumn("role", lit(_VOUCHER))
        candidates = self._keep(
            "parties",
            _find_cross_label_postings(self.attach(postings, node_blocks, ["node"])),
        )
        unmatched = candidates.filter(col("role") == _BOTH_ROLES)
        if unmatched.isEmpty():
            return unmatched.select("node", "block")
        block_counts = unmatched.groupBy("cluster").agg(
            count_distinct("block").alias("stray_blocks")
        )
        unresolved_clusters, size_bytes = measured(
            block_counts.filter(col("stray_blocks") > _FEW_BLOCKS)
        )
        if not size_bytes:
            return _assign_block_pairs(candidates)

        flagged = lookup_join(
            candidates, unresolved_clusters, ["cluster"], lookup_bytes=size_bytes
        )
        has_few_blocks = col("stray_blocks").isNull()
        prefixes = self._prefixes(
            flagged.filter(~has_few_blocks).select("node", "cluster").distinct()
        )
        prefix_candidates = self._keep(
            "again",
            _find_cross_label_postings(self.attach(prefixes, node_blocks, ["node"])),
        )
        return _assign_block_pairs(
            flagged.filter(has_few_blocks).drop("stray_blocks").union(prefix_candidates)
        )

    def _prefixes(self, nodes: DataFrame) -> DataFrame:
        """Return prefix-filter postings: shingles that could be the rarest a similar pair shares.

        Every shingle in the pair's intersection is at least as frequent as that one. For threshold
        t, the intersection covers at least a fraction t of either set, and 2t / (1 + t) of the
        smaller one (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
        detection", 2008). A page with too much unique content therefore never gets the `_VOUCHER`
        flag on its template's shingles.
        """
        shingles = apply_text_udf(partial(_shingle_lists, self.width), "array<long>")
        shingle_sets = self.attach(self.texts, nodes, ["node"]).withColumn(
            "set", shingles
        )
        postings = shingle_sets.withColumns(
            {"size": size("set"), "shingle": explode("set")}
        )
        signature = xxhash64("cluster", "shingle").alias("signature")
        postings = self._keep(
            "shingles", postings.select(signature, "node", "rank", "size")
        )
        frequencies = postings.groupBy("signature").agg(count("*").alias("holders"))
        shared_postings = lookup_join(
            postings, frequencies.filter(col("holders") > 1), ["signature"], "inner"
        )

        frequency_window = Window.partitionBy("node").orderBy(
            desc("holders"), "signature"
        )
        ranked = shared_postings.withColumn(
            "overlap", row_number().over(frequency_window).cast("long")
        )
        overlap = col("overlap")
        scaled_min_overlap = col("size").cast("long") * self.scheme.shared
        in_index_prefix = (
            overlap * (self.scheme.whole + self.scheme.shared) >= 2 * scaled_min_overlap
        )
        role = when(in_index_prefix, _VOUCHER).otherwise(0).alias("role")
        prefixes = ranked.filter(overlap * self.scheme.whole >= scaled_min_overlap)
        return self._keep(
            "prefixes", prefixes.select("signature", "node", "rank", role)
        )

    def _blocks(self, assignments: DataFrame) -> GroupedData:
        return assignments.join(self.texts.hint("merge"), "node").groupBy("block")

    def _compare(self, assignments: DataFrame) -> DataFrame:
        """Label each (`node`, `block`) with the highest-ranked node connected to it in that block."""
        scheme, width = self.scheme, self.width

        def label_block(block: pa.Table) -> pa.Table:
            block = block.sort_by([("rank", "descending"), ("node", "ascending")])
            labels = block["node"].take(
                scheme.components(*_block_shingle_sets(width, block))
            )
            return block.select(["node", "block"]).append_column("label", labels)

        return self._blocks(assignments).applyInArrow(
            label_block, "node long, block long, label long"
        )


def _find_cross_label_postings(postings: DataFrame) -> DataFrame:
    """Return postings for signatures that span multiple labels, setting `_STRAY` where it applies."""
    signature_labels = postings.groupBy("signature").agg(
        max_by("label", "rank").alias("lead"),
        (F.min("label") != F.max("label")).alias("disputed"),
    )
    role = col("role") + when(col("label") != col("lead"), _STRAY).otherwise(0)
    cross_label = lookup_join(
        postings, signature_labels.filter("disputed"), ["signature"], "inner"
    )
    return cross_label.select(
        "signature", "node", "cluster", "block", role.alias("role")
    )


def _assign_block_pairs(postings: DataFrame) -> DataFrame:
    """Pair each node's block with its candidates' blocks; return `node` and the pair id as `block`."""
    roles = lit(list(range(_BOTH_ROLES + 1)))
    complementary_roles = F.filter(
        roles, lambda other_role: other_role.bitwiseOR(col("role")) == _BOTH_ROLES
    )
    signature_blocks = postings.select(
        "signature", col("block").alias("host"), "role"
    ).distinct()
    target_blocks = signature_blocks.withColumn("role", explode(complementary_roles))
    pair_id = xxhash64(least("block", "host"), greatest("block", "host"))
    paired = lookup_join(postings, target_blocks, ["signature", "role"], "inner")
    return paired.select("node", pair_id.alias("block")).distinct()


def _block_shingle_sets(width: int, block: pa.Table) -> tuple[np.ndarray, ...]:
    texts = block["text"]
    chunk_sets = [
        _shingle_sets(width, texts[chunk]) for chunk in arrays.text_chunks(texts)
    ]
    return tuple(map(np.concatenate, zip(*chunk_sets)))


def _shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return TokenizedTexts(texts, NON_SPACE, lower=True).shingle_sets(width)


def _shingle_lists(width: int, texts: pa.Array) -> pa.ListArray:
    sizes, shingles = _shingle_sets(width, texts)
    return arrays.build_list_array(sizes, shingles.view(np.int64))


def _compute_digests(width: int, texts: pa.Array) -> pa.StructArray:
    sizes, shingles = _shingle_sets(width, texts)
    high, low = (
        arrays.run_sums(hashes, arrays.run_offsets(sizes), np.uint64).view(np.int64)
        for hashes in (shingles, arrays.splitmix64(shingles))
    )
    return arrays.records(n_shingles=sizes, high=high, low=low)


def _compute_signatures(
    scheme: PartEnum, width: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, pa.RecordBatch]:
    signatures = scheme.signatures(*_shingle_sets(width, batch["text"]))
    nodes = batch["doc_id"].take(signatures["owner"])
    columns = [
        signatures["signature"].view(np.int64),
        nodes,
        signatures["slot"],
        signatures["slack"],
    ]
    return signatures["signature"], pa.record_batch(columns, schema=_SIGNATURE_SCHEMA)


def _filter_shared_signatures(bucket: pa.Table) -> pa.Table:
    """Keep records whose signature occurs more than once, with the count in `holders`.

    Records of a signature split across buckets are all kept, with a null count.
    """
    signatures = bucket["signature"].to_numpy()
    order = np.argsort(signatures)
    first, last = arrays.runs(arrays.run_start_mask(signatures[order]))
    frequencies = np.repeat(last - first + 1, last - first + 1)
    is_split = bucket["split"].to_numpy()[order]
    keep_mask = (frequencies > 1) | is_split
    postings = (
        bucket.select(_SIGNATURE_SCHEMA.names)
        .take(order[keep_mask])
        .rename_columns({"doc_id": "node"})
    )
    return postings.append_column(
        "holders", pa.array(frequencies[keep_mask], mask=is_split[keep_mask])
    )
