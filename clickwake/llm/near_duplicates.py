"""Near-duplicate detection using MinHash sketches, LSH banding and exact verification.

1. Compute a sketch for every document. Documents with identical shingle sets are linked
   immediately, and only one representative proceeds to the next step.
2. Bucket documents by LSH band. Buckets with the same minimum id (the *leader*) are merged into a
   candidate group, so every candidate pair belongs to at least one group.
3. Split groups into blocks of bounded size. Each task compares the full shingle sets in one block
   and emits one edge per document instead of all pairs. Nearly all groups fit in a single block.
4. An oversized group is resolved if step 3 connected all its members, as it does for a large
   cluster of near duplicates. Otherwise, exact filters prune documents that only share a template.
   The rest are compared across block pairs, skipping pairs within the largest component.

No candidate is lost, and per-task input does not grow with the corpus. The last step is quadratic
only in the number of documents whose pairwise similarity is just below the threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwake.llm.frames import (
    ROW_KEY,
    force_shuffle_join,
    apply_document_udf,
    row_key,
    small_arrow_batches,
    with_struct_fields,
    with_lookup_columns,
)
from clickwake.llm.similarity import MinHashSimilarity
from clickwake.llm.words import to_utf8_bytes
from clickwake.operators.components import connected_components
from clickwake.plans.lineage import Materializer, materialize, temporary_tables
from clickwake.plans.skew import join_with_aggregate

DOCUMENTS_PER_BLOCK = 500

# Each document uses one slot in a block, plus one more per this many shingles.
_SHINGLES_PER_PLACE = 1000

_SUMMARY_SCHEMA = "n_shingles bigint, digest binary, bands array<bigint>"


def group_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    documents_per_block: int = DOCUMENTS_PER_BLOCK,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept``.

    Two documents are linked if the Jaccard similarity of their full shingle sets, after ASCII
    lowercasing, is at least ``similarity.percent`` (inclusive). ``kept`` flags the minimum id of
    each component. ``documents_per_block`` bounds task memory and does not affect the result.

    Null or blank text has no shingles and no edges. Rows with the same id are treated as one
    document with the edges of all their texts. A row with a null id cannot be linked: it is kept
    with a null component. Existing columns with the three output names are overwritten.
    """
    components = _find_duplicate_components(
        docs, similarity, documents_per_block, id_col, text_col
    )
    doc_id = F.col(id_col)

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "n_shingles": match["n_shingles"],
            "component_id": F.coalesce(match["root"], doc_id),
            "kept": match["root"].isNull(),
        }

    return with_lookup_columns(
        docs, row_key(id_col, text_col), components, build_output_columns
    )


def keep_one_per_group(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    documents_per_block: int = DOCUMENTS_PER_BLOCK,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, unchanged.

    Rows with the same id and text are deduplicated.
    """
    components = _find_duplicate_components(
        docs, similarity, documents_per_block, id_col, text_col
    )
    rows = docs.select(*row_key(id_col, text_col), F.struct("*").alias("row"))
    row_num = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(F.hash(F.to_json("row")))
    )
    deduped = rows.withColumn("copy_no", row_num).where("copy_no = 1")
    # An anti join would be pushed below the window and shuffle the texts a second time.
    joined = deduped.join(
        force_shuffle_join(components.where("root is not null")), ROW_KEY, "left"
    )
    return joined.where("root is null").select("row.*")


def _find_duplicate_components(
    docs: DataFrame,
    similarity: MinHashSimilarity,
    block_size: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each ``ROW_KEY`` with ``n_shingles`` and, if connected to a smaller id, ``root``."""
    texts = docs.select(
        *row_key(id_col, text_col),
        F.col(id_col).alias("id"),
        to_utf8_bytes(text_col).alias("text")
    )
    spark = docs.sparkSession
    with temporary_tables(spark, "near-duplicates") as store, small_arrow_batches(
        spark
    ):
        summary = apply_document_udf(
            lambda: similarity.summary, _SUMMARY_SCHEMA, "text"
        )
        sketches = store(with_struct_fields(texts, summary).drop("text"))
        eligible = sketches.where("id is not null and n_shingles > 0")
        duplicates = store(_find_shared_keys(eligible, "digest").where("id != leader"))
        representatives = eligible.join(
            force_shuffle_join(duplicates), ["id", "digest"], "anti"
        )

        buckets = representatives.select("id", F.explode("bands").alias("band"))
        members = store(
            _find_shared_keys(buckets, "band").select("leader", "id").distinct()
        )
        shingles = apply_document_udf(
            lambda: similarity.shingles, "array<bigint>", "text"
        )
        candidates = (
            texts.drop(*ROW_KEY)
            .join(force_shuffle_join(members), "id", "semi")
            .distinct()
        )
        sets = with_struct_fields(candidates, F.struct(shingles.alias("shingles")))
        sets = store(sets.select("id", "shingles", F.size("shingles").alias("size")))

        edges = _CandidateVerifier(sets, similarity, block_size, store).links(members)
        roots = connected_components(edges.union(duplicates.select("id", "leader")))
        rows = sketches.select(
            *ROW_KEY, "n_shingles", F.col("id").alias("node")
        ).distinct()
        return materialize(
            rows.join(roots, "node", "left").drop("node"), "near-duplicates"
        )


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``key``, ``id`` and the minimum id as ``leader`` for keys shared by multiple ids."""
    id_ranges = df.groupBy(key).agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    leaders = id_ranges.where("leader != last").drop("last")
    return join_with_aggregate(df.select(key, "id"), leaders, key, "inner")


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("leader", "id"), F.col(n_blocks_col))


def _first(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), n_blocks - 1)


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidate groups exactly, using each member's ``id``, ``shingles`` and ``size``."""

    sets: DataFrame
    similarity: MinHashSimilarity
    block_size: int
    stored: Materializer

    def links(self, members: DataFrame) -> DataFrame:
        """Return edges that yield the same components as comparing all pairs in each group."""
        sizes = (
            self._weighed(members)
            .groupBy("leader")
            .agg(F.ceil(F.sum("load")).alias("blocks"))
        )
        sizes = self.stored(sizes)
        # Replicate the leader to every block so that blocks of near duplicates end up connected.
        blocks = F.when(F.col("id") == F.col("leader"), _first(F.col("blocks")))
        blocks = blocks.otherwise(F.array(_assign_block("blocks")))
        edges = self._compare(
            members.join(sizes, "leader").withColumn("tile", F.explode(blocks))
        )

        oversized = sizes.where("blocks > 1")
        if oversized.isEmpty():
            return edges
        unresolved = self._unsettled(members.join(oversized, "leader", "semi"), edges)
        return edges.union(self._compare(self._block_pairs(self._thinned(unresolved))))

    def _weighed(self, members: DataFrame) -> DataFrame:
        """Add ``load``, the fraction of a block's capacity that each member uses."""
        load = (1 + F.col("size") / _SHINGLES_PER_PLACE) / self.block_size
        return members.join(self.sets.select("id", load.alias("load")), "id")

    def _unsettled(self, members: DataFrame, edges: DataFrame) -> DataFrame:
        """Add each member's current ``root`` and keep groups that span multiple components."""
        roots = connected_components(edges).withColumnRenamed("node", "id")
        labeled = members.join(roots, "id", "left").withColumn(
            "root", F.coalesce("root", "id")
        )
        groups = labeled.groupBy("leader").agg(
            (F.min("root") != F.max("root")).alias("split")
        )
        return self.stored(
            join_with_aggregate(labeled, groups.where("split"), "leader", "semi")
        )

    def _thinned(self, members: DataFrame) -> DataFrame:
        """Split oversized groups into smaller ones that still cover every missing edge.

        The endpoints of an edge either share a rare shingle or both consist mostly of frequent
        shingles. The few documents containing a rare shingle form a new group. Only members with
        mostly frequent shingles remain in their original group.
        """
        documents = self.sets.join(members.select("id", "root").distinct(), "id")
        postings = documents.select(
            "id", "root", "size", F.explode("shingles").alias("shingle")
        )
        stats = postings.groupBy("shingle").agg(
            F.when(F.count("*") <= self.block_size // 8, F.min("id")).alias("leader"),
            (F.min("root") != F.max("root")).alias("crosses"),
        )
        cross_component = join_with_aggregate(
            postings, stats.where("crosses"), "shingle", "inner"
        )
        shared = self.stored(
            cross_component.groupBy("leader", "id", "root", "size").count()
        )

        high_overlap = 100 * F.col("count") >= self.similarity.percent * F.col(
            "size"
        ).cast("long")
        retained = members.join(
            shared.where(F.col("leader").isNull() & high_overlap), "id", "semi"
        )
        by_rare_shingle = shared.where("leader is not null").select(*members.columns)
        return self.stored(retained.unionByName(by_rare_shingle).distinct())

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Assign members to one ``tile`` per block pair, except within the largest component."""
        loads = (
            self._weighed(members)
            .groupBy("leader", "root")
            .agg(F.sum("load").alias("load"))
        )
        layouts = loads.groupBy("leader").agg(
            F.max_by("root", "load").alias("core"),
            F.ceil(F.max("load")).alias("inner"),
            F.ceil(F.sum("load") - F.max("load")).alias("outer"),
        )
        with_layout = members.join(
            self.stored(layouts.where(F.col("outer") > 0)), "leader"
        )

        in_core = F.col("root") == F.col("core")
        inner = F.col("inner")
        outer = F.col("outer")
        block = F.when(in_core, outer + _assign_block("inner")).otherwise(
            _assign_block("outer")
        )
        paired_blocks = _first(F.when(in_core, outer).otherwise(outer + inner))
        tile = F.least(block, "partner") * (outer + inner) + F.greatest(
            block, "partner"
        )
        return with_layout.withColumn("partner", F.explode(paired_blocks)).withColumn(
            "tile", tile
        )

    def _compare(self, assignments: DataFrame) -> DataFrame:
        """Compare full shingle sets per ``leader`` and ``tile``, and return a spanning forest."""
        similarity = self.similarity

        def find_edges(tile: pa.Table) -> pa.Table:
            ids = tile["id"]
            shingles = tile["shingles"].combine_chunks().flatten().to_numpy()
            roots = similarity.groups(
                shingles, tile["size"].to_numpy().astype(np.int64)
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            return pa.table(
                {"id": ids.take(non_roots), "leader": ids.take(roots[non_roots])}
            )

        tiles = force_shuffle_join(assignments.select("leader", "tile", "id")).join(
            self.sets, "id"
        )
        schema = assignments.select("id", "leader").schema.toNullable()
        return self.stored(
            tiles.groupBy("leader", "tile").applyInArrow(find_edges, schema)
        )
