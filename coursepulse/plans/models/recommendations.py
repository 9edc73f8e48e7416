"""Generate course recommendations for each learner.

The model links two courses when a learner's first views of them are consecutive. A course's score
is its mean link strength to the learner's courses, plus a small popularity term. Unlike
co-occurrence pairs, links grow linearly with views, even for an account that views every course.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.times import DAY
from coursepulse.operators.groups import (
    aggregate_by_group,
    repeat_rows,
    top_per_group,
    with_group_aggregates,
)
from coursepulse.operators.ordered import (
    sliced_by_range,
    slice_by_time,
    with_previous,
    with_running_sums,
)
from coursepulse.operators.recency import lookback_cutoff
from coursepulse.plans.activity import course_views
from coursepulse.plans.lookups import read_course_names
from coursepulse.sources.folders import checkpoint_to_shared_storage
from coursepulse.sources.tables import Tables

# Added to a course's transition count so that a small sample cannot produce a strong link.
SHRINKAGE = 5
POPULARITY_WEIGHT = 0.1

# Initial link strength threshold (fewer than 100 links per course can meet it) and candidates per
# recommendation. Each iteration lowers the threshold and raises the candidate count by a factor of
# THRESHOLD_DIVISOR, until a user's top-k list is guaranteed to be exact.
INITIAL_MIN_STRENGTH = 0.01
CANDIDATE_MULTIPLIER = 3
THRESHOLD_DIVISOR = 10

# Scores are rounded to this precision so that ties do not depend on summation order.
_EPSILON = 1e-12


def build_course_links(user_courses: DataFrame) -> DataFrame:
    """Return `course_id`, `linked` and `strength`, a smoothed share of the course's transitions."""
    transitions = with_previous(
        slice_by_time(user_courses, "first_view", DAY),
        ["user_id"],
        ["first_view", "course_id"],
    ).where("previous is not null")
    bidirectional_pairs = transitions.selectExpr(
        "stack(2, course_id, previous.course_id, previous.course_id, course_id)"
        " as (course_id, linked)"
    )
    pair_counts = bidirectional_pairs.groupBy("course_id", "linked").count()
    strength = F.col("count") / (F.col("steps") + SHRINKAGE)
    counts_with_totals = with_group_aggregates(
        pair_counts, ["course_id"], steps=F.sum("count")
    )
    return counts_with_totals.select("course_id", "linked", strength.alias("strength"))


def recommend(
    views: DataFrame, count: int, first_strength: float = INITIAL_MIN_STRENGTH
) -> DataFrame:
    """Return each user's top `count` courses among those viewed only by other users.

    Expanding every link of every user's courses would approach users x courses rows. Instead,
    generate candidates from strong links, rerank them using all links, and widen the search for
    users whose lowest-ranked result could still be displaced. The result is the exact top-k.
    """
    user_courses = checkpoint_to_shared_storage(
        views.groupBy("user_id", "course_id").agg(
            F.min("viewed_at").alias("first_view")
        )
    )
    order_by = [F.desc("viewers"), "course_id"]
    viewer_counts = user_courses.groupBy("course_id").agg(F.count("*").alias("viewers"))
    popularity_ranks = checkpoint_to_shared_storage(
        with_running_sums(
            sliced_by_range(viewer_counts, order_by),
            [],
            order_by,
            position=F.lit(1),
            reach=F.col("viewers"),
        ).selectExpr(
            "course_id as linked", "position", "viewers / reach_total as popularity"
        )
    )
    links = checkpoint_to_shared_storage(build_course_links(user_courses))

    results = []
    min_strength = first_strength
    num_candidates = CANDIDATE_MULTIPLIER * count
    while not results or not user_courses.isEmpty():
        candidates = _generate_candidates(
            user_courses, links, popularity_ranks, min_strength, num_candidates
        )
        top_courses = checkpoint_to_shared_storage(
            _rerank_candidates(candidates, user_courses, links, count)
        )
        results.append(top_courses.where("proven").drop("proven"))
        user_courses = user_courses.join(
            top_courses.where("not proven"), "user_id", "semi"
        )
        min_strength = min_strength / THRESHOLD_DIVISOR
        num_candidates = num_candidates * THRESHOLD_DIVISOR
    return reduce(DataFrame.union, results)


def _score() -> Column:
    score = F.col("strength") / F.col("courses") + POPULARITY_WEIGHT * F.col(
        "popularity"
    )
    return F.rint(score / _EPSILON) * _EPSILON


def _generate_candidates(
    user_courses: DataFrame,
    links: DataFrame,
    popularity_ranks: DataFrame,
    min_strength: float,
    count: int,
) -> DataFrame:
    """Return each user's top `count` candidates, scored using strong links and popularity.

    The candidate at rank `count` carries `ceiling`, an upper bound on any non-candidate's score.
    Courses without a strong link differ only in popularity, so for a user with n courses it is
    enough to check the n + `count` most popular. Weak links add at most `slack` to a score.
    """
    is_strong = F.col("strength") >= min_strength
    max_weak_strengths = aggregate_by_group(
        links.where(~is_strong), ["course_id"], strongest=F.max("strength")
    )
    user_stats = aggregate_by_group(
        user_courses.join(max_weak_strengths, "course_id", "left"),
        ["user_id"],
        courses=F.count("*"),
        slack=F.sum("strongest") / F.count("*"),
    )
    linked_courses = user_courses.join(links.where(is_strong), "course_id").select(
        "user_id", "linked", "strength"
    )
    search_depths = user_stats.select(
        "user_id", (F.col("courses") + count).alias("depth")
    )
    popular_courses = repeat_rows(search_depths, "depth", "position").join(
        popularity_ranks, "position"
    )
    # Mark already viewed courses with a null strength so they are filtered out after aggregation.
    candidates = (
        linked_courses.union(popular_courses.select("user_id", "linked", F.lit(0.0)))
        .union(user_courses.select("user_id", "course_id", F.lit(None)))
        .groupBy("user_id", "linked")
        .agg(
            F.sum("strength").alias("strength"),
            F.bool_or(F.isnull("strength")).alias("own"),
        )
        .where("not own")
    )
    scores = (
        candidates.join(user_stats, "user_id")
        .join(popularity_ranks, "linked")
        .withColumn("score", _score())
    )
    top_candidates = top_per_group(
        scores, ["user_id"], [F.desc("score"), "linked"], count
    )
    upper_bound = F.when(
        F.col("place") == count, F.col("score") + F.col("slack") + 2 * _EPSILON
    )
    return top_candidates.select(
        "user_id", "linked", "courses", "popularity", upper_bound.alias("ceiling")
    )


def _rerank_candidates(
    candidates: DataFrame, user_courses: DataFrame, links: DataFrame, count: int
) -> DataFrame:
    """Rescore candidates using all links and return each user's top `count`.

    `proven` is true when the user's results are guaranteed to outrank all other courses.
    """
    user_window = Window.partitionBy("user_id")
    scores = (
        user_courses.join(candidates, "user_id")
        .join(links, ["course_id", "linked"], "left")
        .groupBy(candidates.columns)
        .agg(F.coalesce(F.sum("strength"), F.lit(0.0)).alias("strength"))
        .withColumns({"score": _score(), "ceiling": F.max("ceiling").over(user_window)})
    )
    top_courses = top_per_group(scores, ["user_id"], [F.desc("score"), "linked"], count)
    is_exact = F.isnull("ceiling") | (
        F.min("score").over(user_window) > F.col("ceiling")
    )
    return top_courses.select("user_id", "place", "linked", "score", is_exact).toDF(
        "user_id", "place", "course_id", "score", "proven"
    )


def course_recommendations(
    spark: SparkSession, data_dir: str, count: int = 5, held_out_days: int = 28
) -> DataFrame:
    """Recommend unseen catalog courses to each learner, holding out recent views for evaluation."""
    tables = Tables(spark, data_dir)
    views = course_views(tables.read("learning_events"))
    views = views.join(read_course_names(tables), "course_id", "semi")
    cutoff = lookback_cutoff(views, "viewed_at", held_out_days * DAY)
    return recommend(views.where(F.col("viewed_at") < cutoff), count)
