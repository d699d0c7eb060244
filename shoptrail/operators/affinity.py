"""Product co-occurrence in orders (cross-selling) and in sessions (substitutes)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from shoptrail.functions.arithmetic import safe_divide, integer_divide
from shoptrail.functions.columns import first_by, stack_rows
from shoptrail.operators.selection import (
    filter_not_null,
    filter_by_event_type,
    filter_has_product,
    filter_has_session,
)
from shoptrail.runtime import checkpoint_reliably, get_parallelism
from shoptrail.schemas import PRODUCT_VIEW


def build_basket_tiles(
    df: DataFrame, basket_col: str, tile_size: int = 64
) -> DataFrame:
    """Split each basket's distinct products into sorted, numbered tiles of at most ``tile_size``.

    Rows are deduplicated before the shuffle, so each basket is bounded by the catalogue size.
    """
    position = row_number().over(Window.partitionBy("basket").orderBy("product_id")) - 1
    return checkpoint_reliably(
        df.select(col(basket_col).alias("basket"), "product_id")
        .distinct()
        .withColumn("tile", integer_divide(position, tile_size))
        .groupBy("basket", "tile")
        .agg(sort_array(collect_list("product_id")).alias("products"))
        .withColumn("last_tile", F.max("tile").over(Window.partitionBy("basket")))
    )


def basket_counts(tiles: DataFrame) -> DataFrame:
    """Count the baskets containing each product."""
    products = tiles.select(explode("products").alias("product_id"))
    return products.groupBy("product_id").agg(count("*").alias("baskets"))


def count_cooccurrences(tiles: DataFrame) -> DataFrame:
    """For each co-occurring product pair, count the baskets containing both and containing each.

    This is a block multiplication of the sparse basket matrix with its transpose. A block is two
    tiles of one basket, which bounds the work per block and distributes large baskets across the
    cluster. Identical blocks are multiplied once, with a weight, and counts are partially
    aggregated before the shuffle. No basket is skipped or truncated.
    """
    tile, other_tile = col("tile"), col("other")
    block_row = least(tile, other_tile)
    block_col = greatest(tile, other_tile)
    is_single_tile = col("last_tile") == 0
    multi_tile_blocks = (
        tiles.filter(~is_single_tile)
        .withColumn("other", explode(sequence(lit(0), "last_tile")))
        .groupBy("basket", block_row.alias("row"), block_col.alias("column"))
        .agg(
            min_by("products", tile).alias("left"),
            max_by("products", tile).alias("right"),
        )
        .select("left", "right")
    )
    blocks = (
        multi_tile_blocks.union(
            tiles.filter(is_single_tile).select("products", "products")
        )
        .groupBy("left", "right")
        .count()
        .repartition(get_parallelism(tiles.sparkSession), xxhash64("left", "right"))
    )
    higher_ids = F.filter("right", lambda product: product > col("product_a"))
    pairs = (
        blocks.withColumn("product_a", explode("left"))
        .select("product_a", explode(higher_ids).alias("product_b"), "count")
        .groupBy("product_a", "product_b")
        .agg(F.sum("count").alias("baskets_both"))
    )
    counts = basket_counts(tiles)
    for side in "ab":
        pairs = pairs.join(
            counts.toDF(f"product_{side}", f"baskets_{side}"), f"product_{side}"
        )
    return pairs


def bought_together(order_lines: DataFrame) -> DataFrame:
    """Return product pairs ordered together, with lift and confidence in both directions."""
    tiles = build_basket_tiles(
        filter_not_null(order_lines, "order_id", "product_id"), "order_id"
    )
    total_orders = (
        tiles.filter(col("tile") == 0).agg(count("*").cast("double")).scalar()
    )
    count_both = col("baskets_both")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return count_cooccurrences(tiles).select(
        "product_a",
        "product_b",
        count_both.alias("orders_both"),
        count_a.alias("orders_a"),
        count_b.alias("orders_b"),
        safe_divide(count_both, count_a).alias("confidence_a_to_b"),
        safe_divide(count_both, count_b).alias("confidence_b_to_a"),
        safe_divide(total_orders * count_both, count_a.cast("double") * count_b).alias(
            "lift"
        ),
    )


def affinity_groups(history: DataFrame) -> DataFrame:
    """Link each viewed product to its nearest neighbour and group by connected component.

    Products are compared by the Jaccard similarity of the sessions that viewed them. Each group is
    identified by its smallest product id.
    """
    views = filter_has_product(
        filter_has_session(filter_by_event_type(history, PRODUCT_VIEW))
    )
    nearest = checkpoint_reliably(
        _find_nearest_products(build_basket_tiles(views, "session_id"))
    )
    roots = find_chain_roots(nearest)
    groups = roots.groupBy("root").agg(
        F.min("product_id").alias("group_id"), count("*").alias("group_size")
    )
    return nearest.join(roots.join(groups, "root").drop("root"), "product_id")


def _find_nearest_products(tiles: DataFrame) -> DataFrame:
    count_both = col("baskets_both")
    jaccard = safe_divide(count_both, col("baskets_a") + col("baskets_b") - count_both)
    both_directions = stack_rows(
        [("product_a", "product_b"), ("product_b", "product_a")]
    )
    nearest = (
        count_cooccurrences(tiles)
        .select(
            both_directions.alias("product_id", "rival"), jaccard.alias("similarity")
        )
        .groupBy("product_id")
        .agg(
            first_by("rival", -col("similarity"), "rival").alias("nearest_product"),
            F.max("similarity").alias("similarity"),
        )
    )
    return basket_counts(tiles).select("product_id").join(nearest, "product_id", "left")


def find_chain_roots(nearest: DataFrame) -> DataFrame:
    """Find the ``root`` of each product's nearest-neighbour chain by pointer jumping.

    Similarity is symmetric and ties are broken by smallest id, so every chain ends in a pair of
    mutual nearest neighbours; the smaller id is the root. Each iteration doubles the distance a
    pointer covers, so a chain of length n takes log n iterations.
    """
    product = col("product_id")
    root = col("root")
    next_root = col("onward")

    def advance_pointers(pointers: DataFrame, target: Column) -> DataFrame:
        next_hops = pointers.select(product.alias("root"), root.alias("onward"))
        return checkpoint_reliably(
            pointers.join(next_hops, "root").select(
                product, target.alias("root"), (target != root).alias("moved")
            )
        )

    edges = nearest.select(product, coalesce("nearest_product", product).alias("root"))
    pointers = advance_pointers(
        edges, when(next_root == product, least(product, root)).otherwise(root)
    )
    while not pointers.filter("moved").isEmpty():
        pointers = advance_pointers(pointers, next_root)
    return pointers.drop("moved")
