"""Item co-occurrence counts that avoid enumerating all pairs in the largest baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.groups import aggregate_by_group, with_group_aggregates
from coursepulse.sources.folders import checkpoint_to_shared_storage

_ITEMS_PER_BLOCK = 256


def find_cooccurring_pairs(owner_items_df: DataFrame) -> DataFrame:
    """Find pairs `item_a` < `item_b` with 2 or more `owners` in distinct (`owner`, `item`) rows.

    This is an exact overlap join with a prefix filter (Chaudhuri et al., "A Primitive Operator
    for Similarity Joins in Data Cleaning", 2006). Each item's `main` owner is the one with the
    largest basket. Of two common owners, the smaller is main for neither item, so candidate
    generation can skip main owners. An account that owns every item adds only linear cost.
    """
    baskets_df = with_group_aggregates(
        owner_items_df, ["owner"], size=F.count("*")
    ).where("size > 1")
    baskets_df = checkpoint_to_shared_storage(baskets_df)
    main_owners_df = aggregate_by_group(
        baskets_df, ["item"], main=F.max(F.struct("size", "owner"))
    )
    prefix_df = baskets_df.join(main_owners_df, "item").where("owner != main.owner")
    candidates_df = _count_candidate_pairs(prefix_df)

    # The only common owner that may still be uncounted is the smaller of the two main owners.
    a_is_smaller = F.col("main_a") < F.col("main_b")
    probe_df = candidates_df.withColumns(
        {
            "owner": F.least("main_a", "main_b")["owner"],
            "item": F.when(a_is_smaller, F.col("item_b")).otherwise(F.col("item_a")),
        }
    )
    joined_df = probe_df.join(baskets_df, ["owner", "item"], "left")
    owner_count = F.col("proposers") + F.col("size").isNotNull().cast("int")
    return joined_df.select("item_a", "item_b", owner_count.alias("owners")).where(
        "owners >= 2"
    )


def _count_candidate_pairs(prefix_df: DataFrame) -> DataFrame:
    """Count non-main owners per pair. A blocked self-join spreads large baskets across tasks."""
    num_blocks = F.ceil(F.col("size") / _ITEMS_PER_BLOCK)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    item_block = F.pmod(F.xxhash64("item"), num_blocks)
    left_df = prefix_df.select("owner", all_blocks, "item", "main")
    right_df = prefix_df.select("owner", item_block, "item", "main")
    pairs_df = left_df.toDF("owner", "block", "item_a", "main_a").join(
        right_df.toDF("owner", "block", "item_b", "main_b"), ["owner", "block"]
    )
    by_pair = pairs_df.where("item_a < item_b").groupBy(
        "item_a", "item_b", "main_a", "main_b"
    )
    return by_pair.agg(F.count("*").alias("proposers"))
