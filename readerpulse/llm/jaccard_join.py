"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Convert each text to a count vector, and group equal shingle sets into equivalence classes.
2. Partition classes into cells by their rarest shingles and set size, so that any two similar
   classes share a cell. Split large cells into blocks; a task handles a pair of blocks (a tile).
3. Generate candidate pairs in each tile using an R-tree over the count vectors.
4. Shuffle only the candidates' texts to the tile, and verify the pairs on the full shingle sets.
5. Emit a link count and one edge per class from each tile, then compute connected components.

Memory per task is bounded by the tile size, and pairs are never materialized as rows. Counting
links requires checking every pair of distinct texts near or above the threshold. Computing only
the components does not, since texts already known to be connected need not be compared.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from readerpulse.llm.count_tree import (
    COUNT_DTYPE,
    CountTree,
    to_common_dimension,
    build_count_vectors,
    meets_jaccard_threshold,
)
from readerpulse.llm.documents import (
    KEY_TYPE,
    filter_kept_documents,
    row_key,
    prefilter_by_keys,
    join_documents_by_key,
    select_texts,
)
from readerpulse.llm.ragged import Ragged
from readerpulse.llm.shingles import (
    estimate_frequency_levels,
    intersection_sizes,
    select_prefix_tokens,
    shingle_sets,
)
from readerpulse.llm.tasks import Chunk, Columns, map_chunks, map_groups
from readerpulse.llm.tiles import (
    TILE_KEYS,
    build_all_tiles,
    build_cell_assignments,
    build_remaining_tiles,
    build_pivot_tiles,
)
from readerpulse.operators.graphs import connected_components
from readerpulse.operators.joins import join_lookup
from readerpulse.sources.workspace import materialize

BLOCK_SIZE = 512

_KEY_FIELD = f"key {KEY_TYPE}"
_CLASS_COLUMNS = ("digest", "n_shingles", "key")


def similarity_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns each row's ``key``, shingle set size (``n_shingles``), the smallest id in its connected
    component (``component_id``) and the number of other rows linked to it (``n_links``).
    Texts without words are never linked. Rows that share an id are a single graph node. A row
    with a null id only matches identical shingle sets; if none of those rows has an id, its
    component is null.
    """
    search = _SimilaritySearch(docs, width, threshold)
    tile_links = search.links(
        build_all_tiles(
            search.classes, build_cell_assignments(search.cells, block_size)
        )
    )
    link_counts = tile_links.groupBy("key").agg(F.sum("links").alias("links"))
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    classes_with_counts = search.classes.join(link_counts, "key", "left").select(
        *_CLASS_COLUMNS, n_links
    )
    result = search.verdicts(
        classes_with_counts, connected_components(_build_edges(tile_links))
    )
    return result.withColumn("n_links", F.zeroifnull("n_links"))


def similarity_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the rows of ``similarity_classes`` without ``n_links``, far faster on dense clusters.

    In a multi-block cell, a few pivots are first compared with all classes, which connects most
    of a near-duplicate cluster. Only classes outside the cell's largest component are then
    compared with all others, so the cost is linear rather than quadratic in the cluster size.
    Cells whose texts are similar but rarely linked leave many classes outside and benefit little.
    """
    search = _SimilaritySearch(docs, width, threshold)
    assignments = materialize(build_cell_assignments(search.cells, block_size))
    components = connected_components(
        _build_edges(search.links(build_pivot_tiles(search.classes, assignments)))
    )
    multi_block = assignments.where(F.array_max("visits.blocks") > 1)
    if not multi_block.isEmpty():
        remaining_links = search.links(
            build_remaining_tiles(search.classes, multi_block, components, block_size)
        )
        if not remaining_links.isEmpty():
            components = connected_components(
                _build_edges(remaining_links).union(components)
            )
    return search.verdicts(search.classes.select(*_CLASS_COLUMNS), components)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the smallest id in each component."""
    components = similarity_components(docs, width, threshold)
    is_representative = F.col("key.doc_id").eqNullSafe(F.col("component_id"))
    return filter_kept_documents(docs, components.withColumn("kept", is_representative))


class _SimilaritySearch:
    """Groups equal shingle sets into ``classes`` and assigns them to ``cells`` for comparison."""

    def __init__(self, docs: DataFrame, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "need a width of at least 1 and a threshold above 0 and at most 1"
            )
        self._width = width
        self._least = Fraction(threshold).limit_denominator(10**6)
        self._texts = select_texts(docs)
        # Assign cells by a surrogate row id, since multiple texts may share a doc_id.
        has_id = F.col("key.doc_id").isNotNull()
        row_id = F.when(has_id, F.monotonically_increasing_id())
        profiles = _profiles(self._texts, width, self._least)
        self._profiles = materialize(profiles.withColumn("number", row_id))
        self.classes = materialize(
            self._profiles.groupBy("digest", "n_shingles").agg(
                F.min(F.when(has_id, F.col("key"))).alias("key"),
                F.min("number").alias("number"),
                F.count("*").alias("copies"),
                F.first("point").alias("point"),
            )
        )
        self.cells = materialize(
            _assign_cells(self._profiles, self.classes, self._least)
        )

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return the verified links in ``tiles``, dropping most non-candidate texts pre-shuffle."""
        candidates = materialize(_find_candidates(tiles, self._least))
        with_texts = join_documents_by_key(
            prefilter_by_keys(self._texts, candidates), candidates
        )
        return materialize(_verified(with_texts, self._width, self._least))

    def verdicts(self, classes: DataFrame, components: DataFrame) -> DataFrame:
        """Return every row with its ``component_id`` and any extra columns from its class."""
        id_col = F.col("key.doc_id")
        extra_cols = classes.drop(*_CLASS_COLUMNS).columns
        class_components = (
            classes.where(F.col("n_shingles") > 0)
            .join(components, id_col == F.col("node"), "left")
            .select(
                "digest",
                F.coalesce("component", id_col).alias("component"),
                *extra_cols,
            )
        )
        return join_lookup(self._profiles, class_components, "digest").select(
            "key",
            "n_shingles",
            F.coalesce("component", id_col).alias("component_id"),
            *extra_cols,
        )


def _profiles(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    frequency_levels = texts.sparkSession.sparkContext.broadcast(
        estimate_frequency_levels(texts, width)
    )

    def profile_chunk(chunk: Chunk) -> Columns:
        shingles = shingle_sets(chunk["text"], width)
        prefixes = select_prefix_tokens(shingles, frequency_levels.value, threshold)
        return (
            chunk["key"],
            shingles.sizes,
            [xxh3_128_digest(tokens) for tokens in shingles],
            build_count_vectors(shingles).to_bytes(),
            prefixes.holding(prefixes.values.view(np.int64)).to_lists(),
        )

    schema = f"{_KEY_FIELD}, n_shingles long, digest binary, point binary, rarest array<long>"
    return map_chunks(texts.select(row_key(), "text"), profile_chunk, schema)


def _assign_cells(
    profiles: DataFrame, classes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per class and ``cell``, with ``home`` marking the class's own size bucket.

    Each shared prefix token maps to an anchor, the first row with that token in its prefix, so
    near-duplicates land in only a few cells despite sharing many tokens. Cells are split into
    power-of-two size buckets, and a class is replicated to lower buckets that could hold a match.
    """
    postings = profiles.select("number", F.explode("rarest").alias("token")).dropna()
    shared_tokens = (
        postings.groupBy("token")
        .agg(F.min("number").alias("anchor"), F.count("*").alias("listings"))
        .where(F.col("listings") > 1)
    )
    anchors = (
        join_lookup(postings, shared_tokens, "token", "inner")
        .groupBy("number")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    size = F.col("n_shingles")
    min_match_size = F.floor(size * threshold.numerator / threshold.denominator)
    return (
        classes.join(anchors, "number")
        .withColumn("anchor", F.explode("anchors"))
        .withColumn(
            "power",
            F.explode(F.sequence(_size_bucket(min_match_size), _size_bucket(size))),
        )
        .select(
            "key",
            size,
            F.xxhash64("anchor", "power").alias("cell"),
            (F.col("power") == _size_bucket(size)).alias("home"),
        )
    )


def _size_bucket(size: Column) -> Column:
    return F.floor(F.log2(F.greatest(size, F.lit(1))))


def _find_candidates(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each tile's candidate classes, listing ``partners`` by tile-local index (``seat``)."""

    def search_tiles(chunk: Chunk, offsets: np.ndarray) -> Columns:
        points = Ragged.of_bytes(chunk["point"], COUNT_DTYPE)
        earlier_cells = Ragged.of_lists(chunk["earlier"])
        block, low, high = (chunk[name].to_numpy() for name in ("block", "low", "high"))
        side_masks = np.stack([block == low, block == high])
        tile_results = []
        for start, end in pairwise(offsets):
            pairs = _find_tile_pairs(
                points.between(start, end), side_masks[:, start:end], threshold
            )
            # Deduplicate across cells: keep a pair only in the first cell both classes share.
            pairs = pairs[
                :, intersection_sizes(earlier_cells.between(start, end), pairs) == 0
            ]
            candidate_rows = np.flatnonzero(np.bincount(pairs.ravel()))
            left, right = np.searchsorted(candidate_rows, pairs)
            counts = np.bincount(left, minlength=len(candidate_rows))
            tile_results.append(
                (start + candidate_rows, np.arange(len(candidate_rows)), right, counts)
            )
        rows, local_indices, partners, counts = map(np.concatenate, zip(*tile_results))
        passthrough_cols = (
            chunk.select([*TILE_KEYS, "key", "copies"]).take(rows).columns
        )
        return (
            *passthrough_cols,
            local_indices,
            Ragged.of_sizes(partners, counts).to_lists(),
        )

    schema = f"cell long, low int, high int, {_KEY_FIELD}, copies long, seat int, partners array<int>"
    return map_groups(tiles, TILE_KEYS, "key", search_tiles, schema)


def _find_tile_pairs(
    points: Ragged, side_masks: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return sorted candidate pairs between a tile's two blocks, which may be the same block."""
    if not side_masks.any(axis=1).all():
        return np.empty((2, 0), np.int64)
    tree = CountTree(to_common_dimension(points), threshold)
    left = tree.load(np.flatnonzero(side_masks[0]))
    right = left if side_masks.all() else tree.load(np.flatnonzero(side_masks[1]))
    pairs = tree.candidates(left, right)
    return pairs[:, pairs[0].argsort()]


def _verified(candidates: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return the ``links`` count and smallest reachable id (``root``) per tile and linked class."""

    def verify_tiles(chunk: Chunk, offsets: np.ndarray) -> Columns:
        shingles = shingle_sets(chunk["text"], width)
        partners = Ragged.of_lists(chunk["partners"])
        edges = []
        for start, end in pairwise(offsets):
            tile_shingles = shingles.between(start, end)
            tile_partners = partners.between(start, end)
            pairs = np.stack([tile_partners.rows, tile_partners.values])
            is_match = meets_jaccard_threshold(
                intersection_sizes(tile_shingles, pairs),
                tile_shingles.sizes[pairs].sum(axis=0),
                threshold,
            )
            edges += [start + pairs[:, is_match], start + pairs[::-1, is_match]]
        sources, targets = np.concatenate(edges, axis=1)
        link_counts = np.zeros(len(chunk), np.int64)
        np.add.at(link_counts, sources, chunk["copies"].to_numpy()[targets])
        roots = (
            chunk["key"]
            .field("doc_id")
            .take(_label_components(len(chunk), sources, targets))
        )
        return (
            chunk["key"].filter(link_counts > 0),
            link_counts[link_counts > 0],
            roots.filter(link_counts > 0),
        )

    input_df = candidates.select(
        *TILE_KEYS, "seat", "key", "copies", "partners", "row.text"
    )
    return map_groups(
        input_df,
        TILE_KEYS,
        "seat",
        verify_tiles,
        f"{_KEY_FIELD}, links long, root long",
    )


def _label_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with its component's smallest node. Requires edges in both directions."""
    roots = np.arange(num_nodes)
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, sources, roots[targets])
        roots = roots[roots]
    return roots


def _build_edges(tile_links: DataFrame) -> DataFrame:
    return tile_links.select("key.doc_id", "root").toDF("source", "target")
