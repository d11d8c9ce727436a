"""Partition the cells of the Jaccard join into tiles that each fit in one task.

The classes in a cell are hash-partitioned into blocks of bounded size. A tile is a pair of
blocks, ``low`` and ``high``. Each class is replicated to every tile of its ``block``, along with
a list of its ``earlier`` cells, so that a pair is compared only in the first cell it shares.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.columns import max_struct, hash_salt
from readerpulse.operators.joins import join_lookup, bloom_semi_join
from readerpulse.sources.workspace import materialize

TILE_KEYS = ("cell", "low", "high")
# Long texts use more block capacity: one weight unit per this many shingles.
SHINGLES_PER_WEIGHT_UNIT = 1024
# Approximate number of pivots: classes in a large cell that are compared with all others first.
# Fewer are used if they would overflow a block.
NUM_PIVOTS = 32


def build_cell_assignments(cells: DataFrame, block_size: int) -> DataFrame:
    """Collect ``visits`` per ``key``: its cells that can yield a pair, with class and block counts."""
    class_count = F.count("*")
    cell_stats = (
        cells.groupBy("cell")
        .agg(
            class_count.alias("crowd"),
            _block_count(F.sum(_class_weight()), class_count, block_size).alias(
                "blocks"
            ),
            ((class_count > 1) & F.bool_or("home")).alias("useful"),
        )
        .where("useful")
    )
    return (
        join_lookup(cells, cell_stats, "cell", "inner")
        .groupBy("key")
        .agg(F.collect_set(F.struct("cell", "crowd", "blocks")).alias("visits"))
    )


def build_all_tiles(classes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of classes in a cell exactly once."""
    return _replicate_to_tiles(
        _explode_assignments(classes, assignments),
        hash_salt(F.col("blocks"), "key"),
        F.col("blocks"),
    )


def build_pivot_tiles(classes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Build tiles pairing a cell's pivots with all its classes. In one-block cells, all are pivots."""
    num_blocks = F.col("blocks")
    block = F.when(_is_pivot(), 0).otherwise(1 + hash_salt(num_blocks, "key"))
    fanout = F.when(_is_pivot() & (num_blocks > 1), 1 + num_blocks).otherwise(1)
    return _replicate_to_tiles(
        _explode_assignments(classes, assignments), block, fanout
    )


def build_remaining_tiles(
    classes: DataFrame, assignments: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles for all non-pivot pairs, except those within a cell's largest component.

    ``components`` maps each id linked so far (``node``) to its connected ``component``. Classes
    outside the largest component are assigned to the cell's first blocks.
    """
    doc_id = F.col("key.doc_id")
    members = materialize(
        _explode_assignments(bloom_semi_join(classes, assignments, "key"), assignments)
        .where(~_is_pivot())
        .join(components, doc_id == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", doc_id))
    )
    size_cols = ("places", "crowd")
    main_sizes = [F.col("main")[name] for name in size_cols]
    minor_sizes = [F.col(name) - F.col("main")[name] for name in size_cols]
    layouts = (
        members.groupBy("cell", "component")
        .agg(F.sum(_class_weight()).alias("places"), F.count("*").alias("crowd"))
        .groupBy("cell")
        .agg(
            max_struct(*size_cols, "component").alias("main"),
            *(F.sum(name).alias(name) for name in size_cols),
        )
        .select(
            "cell",
            F.col("main.component").alias("main_component"),
            _block_count(*main_sizes, block_size).alias("main_blocks"),
            _block_count(*minor_sizes, block_size).alias("stray_blocks"),
        )
        .where(F.col("stray_blocks") > 0)
    )
    is_minor = F.col("component") != F.col("main_component")
    minor_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    block = F.when(is_minor, hash_salt(minor_blocks, "key")).otherwise(
        minor_blocks + hash_salt(main_blocks, "key")
    )
    fanout = F.when(is_minor, minor_blocks + main_blocks).otherwise(minor_blocks)
    return _replicate_to_tiles(
        join_lookup(members, layouts, "cell", "inner"), block, fanout
    )


def _class_weight() -> Column:
    return F.ceil(F.col("n_shingles") / SHINGLES_PER_WEIGHT_UNIT)


def _block_count(total_weight: Column, class_count: Column, block_size: int) -> Column:
    return F.least(F.ceil(total_weight / block_size), class_count).cast("int")


def _is_pivot() -> Column:
    stride = F.greatest("blocks", F.ceil(F.col("crowd") / NUM_PIVOTS))
    return (F.col("blocks") == 1) | (hash_salt(stride, "key", "cell") == 0)


def _explode_assignments(classes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per class and assigned cell."""
    cells = F.col("visits.cell").alias("cells")
    return (
        classes.join(assignments, "key")
        .select("key", "n_shingles", "copies", "point", cells, F.inline("visits"))
        .withColumn("earlier", F.filter("cells", lambda cell: cell < F.col("cell")))
        .drop("cells")
    )


def _replicate_to_tiles(members: DataFrame, block: Column, fanout: Column) -> DataFrame:
    """Replicate each member to the tiles pairing its ``block`` with blocks 0 to ``fanout - 1``."""
    return (
        members.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), fanout - 1)))
        .select(
            "cell",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            "key",
            "copies",
            "point",
            "earlier",
        )
    )
