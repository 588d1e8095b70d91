"""Similarity search over returns, and entity resolution for tickers that refer to the same instrument."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    map_keys,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    trunc,
    xxhash64,
    zeroifnull,
)

from afterbell.operators.components import connected_components
from afterbell.operators.neighbours import find_nearest_neighbours
from afterbell.sources.scratch import broadcast_if_small, checkpoint, snapshot

MIN_DAYS = 60
# Two tickers are treated as the same instrument if they share at least this many identical bars.
MIN_SHARED_BARS = 10
SAME_BAR = ("trade_date", "open_price", "high_price", "low_price", "close_price")


def build_monthly_vectors(days: DataFrame) -> DataFrame:
    """Return each ticker as `id` with an L2-normalised `vector` of its monthly overnight log returns."""
    sparse_vectors = snapshot(
        days.groupBy("ticker", trunc("trade_date", "month").alias("month"))
        .agg(F.count("*").alias("days"), F.sum("log_overnight").alias("growth"))
        .groupBy("ticker")
        .agg(
            F.sum("days").alias("days"),
            sqrt(F.sum(col("growth") ** 2)).alias("length"),
            map_from_entries(collect_list(struct("month", "growth"))).alias("growths"),
        )
        .filter((col("days") >= MIN_DAYS) & (col("length") > 1e-9))
    )
    months = sorted(
        row[0]
        for row in sparse_vectors.select(explode(map_keys("growths")))
        .distinct()
        .collect()
    )
    vector = transform(
        lit(months).cast("array<date>"),
        lambda month: zeroifnull(col("growths")[month]) / col("length"),
    )
    return sparse_vectors.select(col("ticker").alias("id"), vector.alias("vector"))


def find_similar_tickers(
    days: DataFrame, count: int = 5, recall: float = 0.9
) -> DataFrame:
    """Find each ticker's nearest neighbours by cosine similarity of monthly overnight returns."""
    peers = find_nearest_neighbours(build_monthly_vectors(days), count, recall)
    return peers.toDF("ticker", "peer_ticker", "similarity")


def _find_shared_bars(bars: DataFrame) -> DataFrame:
    """Return one row per ticker and `bar` for the bars that appear under multiple tickers.

    `holders` is the number of tickers with that bar, and `crowd`, the blocking key, is a 64-bit hash of those tickers.
    Bars with no high-low range are excluded because halted instruments can match on round prices by chance.
    """
    ranged_bars = bars.filter(col("high_price") > col("low_price")).select(
        "ticker", *SAME_BAR
    )
    duplicate_bars = ranged_bars.groupBy(*SAME_BAR).count().filter(col("count") > 1)
    bar_ids = broadcast_if_small(
        duplicate_bars.select(*SAME_BAR, monotonically_increasing_id().alias("bar"))
    )
    ticker_bars = checkpoint(
        ranged_bars.distinct().join(bar_ids, list(SAME_BAR)).select("ticker", "bar")
    )
    blocks = ticker_bars.groupBy("bar").agg(
        F.count("*").alias("holders"), bit_xor(xxhash64("ticker")).alias("crowd")
    )
    return ticker_bars.join(blocks.filter(col("holders") > 1), "bar")


def _build_ticker_histories(bars: DataFrame, min_shared: int) -> DataFrame:
    """Collect the shared `bars` and blocks (`crowds`, smallest first) of tickers with at least `min_shared` shared bars.

    `rare` is the prefix length for prefix filtering: two linked tickers must share a bar outside their most common
    ones, so they co-occur in one of their first `rare` blocks.
    A ticker has at most one bar per date, so array sizes are bounded by the number of dates.
    """
    sorted_bars = sort_array(collect_list(struct("holders", "crowd", "bar"))).alias(
        "held"
    )
    histories = (
        _find_shared_bars(bars)
        .groupBy("ticker")
        .agg(sorted_bars)
        .filter(size("held") >= min_shared)
    )
    prefix_blocks = array_distinct(
        F.slice("held.crowd", 1, size("held") - min_shared + 1)
    )
    return snapshot(
        histories.select(
            "ticker",
            col("held.bar").alias("bars"),
            array_distinct("held.crowd").alias("crowds"),
            size(prefix_blocks).alias("rare"),
        )
    )


def _filter_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Keep members of blocks that span multiple components, adding the component (`group`) and its size in the block (`share`)."""
    labelled = members.join(
        components.withColumnRenamed("node", "ticker"), "ticker", "left"
    ).select("crowd", "ticker", "later", coalesce("root", "ticker").alias("group"))
    component_sizes = labelled.groupBy("crowd", "group").agg(
        F.count("*").alias("share")
    )
    unresolved_blocks = (
        component_sizes.groupBy("crowd").count().filter(col("count") > 1)
    )
    unresolved_members = labelled.join(
        component_sizes.hint("merge"), ["crowd", "group"]
    ).join(unresolved_blocks.hint("merge"), "crowd", "left_semi")
    return checkpoint(unresolved_members)


def _split_candidate_blocks(members: DataFrame, histories: DataFrame) -> DataFrame:
    """Split blocks by their members' `later` blocks when that produces fewer rows than comparing the members would.

    A block that its first leader did not resolve has too few bars to establish a link on its own. Two linked
    tickers that first co-occur in it must therefore co-occur again in a later block.
    """
    minority_count = F.count("*") - F.max("share")
    split_flags = members.groupBy("crowd").agg(
        (minority_count > avg("later")).alias("divides")
    )
    members = members.join(checkpoint(split_flags).hint("merge"), "crowd")
    later_blocks = F.slice("crowds", size("crowds") - col("later") + 1, col("later"))
    sub_blocks = (
        members.filter("divides")
        .join(histories.select("ticker", "crowds").hint("merge"), "ticker")
        .select("crowd", "ticker", explode(later_blocks).alias("second"))
        .select(
            xxhash64("crowd", "second").alias("crowd"), "ticker", lit(0).alias("later")
        )
    )
    return sub_blocks.unionByName(
        members.filter(~col("divides")).select(*sub_blocks.columns)
    )


def _candidates(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Pair each `leader` with every `ticker` in its block that belongs to a different component."""
    block_leaders = leaders.select(
        "crowd", col("ticker").alias("leader"), col("group").alias("leader_group")
    )
    pairs = members.join(block_leaders.hint("merge"), "crowd").filter(
        col("group") != col("leader_group")
    )
    return pairs.select("ticker", "leader").distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, histories: DataFrame, min_shared: int
) -> DataFrame:
    """Keep the candidate pairs whose full lists of shared bars overlap in at least `min_shared` bars."""
    ticker_bars = histories.select("ticker", "bars")
    return (
        candidates.join(ticker_bars.hint("merge"), "ticker")
        .join(ticker_bars.toDF("leader", "leader_bars").hint("merge"), "leader")
        .filter(size(array_intersect("bars", "leader_bars")) >= min_shared)
        .select("ticker", "leader")
    )


def _find_linked_components(histories: DataFrame, min_shared: int) -> DataFrame:
    """Find the connected components of the graph of linked tickers.

    Duplicated histories compress so well that Spark underestimates their size, so merge hints prevent broadcast joins.
    """
    components = histories.select(
        col("ticker").alias("node"), col("ticker").alias("root")
    ).limit(0)
    prefix_blocks = posexplode(F.slice("crowds", 1, col("rare"))).alias(
        "place", "crowd"
    )
    members = histories.select(
        "ticker", size("crowds").alias("crowd_count"), prefix_blocks
    )
    members = _filter_unresolved_members(
        members.withColumn("later", col("crowd_count") - col("place") - 1), components
    )
    leaders_per_block = 1
    while not members.isEmpty():
        # Pick one leader per hash bucket with an aggregate, so a large block is never collected in a single task.
        buckets = members.groupBy(
            "crowd", pmod(xxhash64("ticker"), lit(leaders_per_block))
        )
        leaders = buckets.agg(
            F.min(struct("share", "ticker", "group")).alias("leader")
        ).select("crowd", "leader.*")
        components = connected_components(
            _verify_candidate_pairs(
                _candidates(members, leaders), histories, min_shared
            ).union(components)
        )
        members = _filter_unresolved_members(
            members.join(leaders.hint("merge"), ["crowd", "ticker"], "left_anti"),
            components,
        )
        if leaders_per_block == 1 and not members.isEmpty():
            members = _filter_unresolved_members(
                _split_candidate_blocks(members, histories), components
            )
        leaders_per_block *= 4
    return components


def group_linked_tickers(
    bars: DataFrame, min_shared: int = MIN_SHARED_BARS
) -> DataFrame:
    """Group tickers that share identical bars, directly or transitively. `bars` may contain duplicates.

    The result is exact, but blocking avoids an all-pairs comparison. The tickers that share a bar form a block,
    and bars with the same tickers map to the same block. Each iteration compares only a block's leaders with its
    other members and then removes the leaders; the block is resolved once the remaining members are in one
    component. A block of duplicates is therefore resolved by its first leader, while a block of unrelated tickers
    is split into sub-blocks that also share a second block. Unresolved blocks get up to four times as many leaders
    in each subsequent iteration, chosen from their smallest components.
    """
    components = _find_linked_components(
        _build_ticker_histories(bars, min_shared), min_shared
    ).toDF("ticker", "root")
    tickers = bars.select("ticker").distinct().join(components, "ticker", "left")
    non_root_counts = components.groupBy(col("root").alias("group_ticker")).agg(
        F.count("*").alias("followers")
    )
    return (
        tickers.withColumn("group_ticker", coalesce("root", "ticker"))
        .join(non_root_counts, "group_ticker", "left")
        .select(
            "ticker", "group_ticker", (zeroifnull("followers") + 1).alias("group_size")
        )
    )
