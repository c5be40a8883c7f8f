"""Label propagation of polarity from lexicon words over a word co-occurrence graph (Zhu and Ghahramani, 2002)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guestlex.functions.columns import (
    null_to_zero,
    safe_divide,
    array_of_structs,
    total,
)
from guestlex.methods import POLARITY
from guestlex.operators.layout import repartition_by_review, join_skewed
from guestlex.operators.reports import count_by
from guestlex.operators.scoring import get_voting_words
from guestlex.operators.tokens import filter_content_words, look_up, tokenize
from guestlex.sources.word_lists import WordLists
from guestlex.storage import checkpoint, stage

N_ITERATIONS = 10
# A hub is a word with more than 1/MAX_HUBS of all edges, so there are fewer than MAX_HUBS hubs.
MAX_HUBS = 100_000


def build_word_edges(reviews: DataFrame, word_lists: WordLists) -> DataFrame:
    """Build undirected edges between distinct, consecutive content words.

    ``low`` sorts before ``high``, and ``weight`` is the number of times the pair occurs.
    """
    word = F.col("word")
    next_word = F.col("following")
    content_words = filter_content_words(
        tokenize(repartition_by_review(reviews)), word_lists.stop_words
    )
    return (
        content_words.withColumn(
            "following",
            F.lead(word).over(Window.partitionBy("review_id").orderBy("pos")),
        )
        .filter(word != next_word)
        .groupBy(
            F.least(word, next_word).alias("low"),
            F.greatest(word, next_word).alias("high"),
        )
        .agg(F.count("*").alias("weight"))
    )


def propagate_polarity(
    reviews: DataFrame,
    word_lists: WordLists,
    n_iterations: int = N_ITERATIONS,
    max_hubs: int = MAX_HUBS,
) -> DataFrame:
    """Assign every word in the graph a ``polarity`` from 0 to 1, without using ratings.

    Seeds (words in the lexicon) are fixed at their mean vote. All other words start neutral and
    are updated to the weighted mean of their neighbours in each iteration.

    Seed contributions are constant, so they are summed once. The remaining edges are partitioned once
    by source. To avoid skew, edges from hubs are not repartitioned and the hub values are broadcast instead.
    """
    edges = stage(build_word_edges(reviews, word_lists))
    nodes = stage(_assign_node_ids(edges, word_lists))
    directed_edges = stage(_build_directed_edges(edges, nodes))
    weight = F.col("weight")
    seed_contribution = total(weight * F.col("source_seed")).alias("from_seeds")
    non_seed_nodes = stage(
        directed_edges.groupBy("node").agg(
            seed_contribution, F.sum(weight).alias("link_weight")
        )
    )

    non_seed_edges = directed_edges.filter(F.col("source_seed").isNull()).drop(
        "source_seed"
    )
    hubs = F.broadcast(
        stage(
            count_by(non_seed_edges, "source")
            .filter(F.col("n") * max_hubs > non_seed_edges.count())
            .drop("n")
        )
    )
    hub_edges = stage(non_seed_edges.join(hubs, "source", "left_semi"))
    # If a cached partition is lost, it is recomputed from the staged edges.
    non_hub_edges = (
        non_seed_edges.join(hubs, "source", "left_anti")
        .repartition("source")
        .sortWithinPartitions("source")
        .persist()
    )
    estimates = non_seed_nodes.select(
        F.col("node").alias("source"), F.lit(POLARITY.neutral).alias("estimate")
    )
    try:
        for _ in range(n_iterations):
            hub_estimates = F.broadcast(estimates.join(hubs, "source", "left_semi"))
            messages = hub_edges.join(hub_estimates, "source").union(
                non_hub_edges.join(estimates, "source")
            )
            neighbour_sums = messages.groupBy("node").agg(
                F.sum(weight * F.col("estimate")).alias("from_others")
            )
            estimate = (F.col("from_seeds") + null_to_zero("from_others")) / F.col(
                "link_weight"
            )
            updated = non_seed_nodes.join(neighbour_sums, "node", "left").select(
                "node", estimate
            )
            estimates = checkpoint(updated.toDF("source", "estimate"))
    finally:
        non_hub_edges.unpersist()
    return nodes.join(estimates.toDF("node", "estimate"), "node", "left").select(
        "word",
        F.col("seed").isNotNull().alias("is_seed"),
        "link_weight",
        F.coalesce("seed", "estimate").alias("polarity"),
    )


def _assign_node_ids(edges: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return each word in the graph with its ``seed`` value, if any, and a numeric ``node`` id for cheaper joins."""
    seeds = get_voting_words(word_lists, POLARITY).select(
        "word", safe_divide("points", "n_votes").alias("seed")
    )
    endpoints = edges.select(F.explode(F.array("low", "high")).alias("word"), "weight")
    words = endpoints.groupBy("word").agg(F.sum("weight").alias("link_weight"))
    return look_up(words, seeds).withColumn("node", F.monotonically_increasing_id())


def _build_directed_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Expand each edge into both directions (``source`` to ``node``), omitting edges into seeds, which are fixed."""
    endpoint_pairs = ("low", "high"), ("high", "low")
    for endpoint, other_endpoint in endpoint_pairs:
        node_lookup = nodes.select("word", "node", "seed").toDF(
            endpoint, f"{endpoint}_node", f"{endpoint}_seed"
        )
        edges = join_skewed(edges, node_lookup, [endpoint], by=other_endpoint)
    directions = array_of_structs(
        {
            "node": F.when(F.col(f"{target}_seed").isNull(), F.col(f"{target}_node")),
            "source": F.col(f"{source}_node"),
            "source_seed": F.col(f"{source}_seed"),
        }
        for target, source in endpoint_pairs
    )
    return edges.select(F.inline(directions), "weight").dropna(subset="node")
