"""Customer segmentation: RFM features from sessions, k-means from fixed seeds or from the
library's own initialisation, and marketing segment labels."""

from __future__ import annotations

import hashlib
import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clock import seconds_between
from ..runtime import attach_row
from ..sources.sinks import read_small_text, write_small_text

FEATURES = ("recency", "frequency", "monetary")

# Starting centroids (cluster, recency, frequency, monetary) of the seeded k-means run.
SEED_CENTROIDS = (
    (0, 0.10, 0.60, 0.70),
    (1, 0.25, 0.30, 0.30),
    (2, 0.70, 0.40, 0.40),
    (3, 0.15, 0.08, 0.05),
)

# Segment name and strategy by rank of (F + M - R); ranks past the end repeat the last entry.
SEGMENTS = (
    ("Champions", "VIP programs, loyalty rewards"),
    ("Potential Loyalists", "Personalized recommendations, upgrade incentives"),
    ("At Risk", "Win-back campaigns, special offers"),
    ("New/Casual", "Welcome series, educational content"),
)


def scaled_rfm(last: Column, count: Column, revenue: Column, latest: Column,
               scales=(90.0, 50.0, 5000.0), decimals: int | None = 6) -> dict[str, Column]:
    """The three features of a user whose last session ended at ``last``, seen a day after
    ``latest``: fractional days over ``scales[0]``, sessions over ``scales[1]`` and revenue over
    ``scales[2]``; each capped at 1 and rounded half up to ``decimals``."""
    days = (seconds_between(last, latest) + 86400) / 86400.0
    capped = [F.least(x / scale, F.lit(1.0)) for x, scale in zip((days, count, revenue), scales)]
    if decimals is not None:
        capped = [F.round(x, decimals) for x in capped]
    return {name: x.cast("double") for name, x in zip(FEATURES, capped)}


def per_user(sessions: DataFrame, revenue: Column) -> DataFrame:
    """``_last`` session end, number ``_n`` of sessions and ``_rev`` of every user."""
    return sessions.groupBy("user_id").agg(
        F.max("end_time").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum(revenue), F.lit(0.0)).alias("_rev"))


def rfm_features(sessions: DataFrame, latest: DataFrame | None = None,
                 scales=(90.0, 50.0, 5000.0), decimals: int | None = 6) -> DataFrame:
    """Recency, frequency and revenue of all sessions per user (``scaled_rfm``).

    ``latest`` is a one-row table with the latest session end, which the events tell without building
    sessions. Without it the sessions are computed a second time for it.
    """
    users = per_user(sessions, F.col("total_revenue"))
    latest = users.agg(F.max("_last")) if latest is None else latest
    features = scaled_rfm(F.col("_last"), F.col("_n"), F.col("_rev"), F.col("_t"), scales, decimals)
    return attach_row(users, latest.toDF("_t")).select(
        "user_id", *[x.alias(name) for name, x in features.items()])


def rfm_features_converted_only(sessions: DataFrame, latest: DataFrame | None = None,
                                scales=(90.0, 50.0, 5000.0)) -> DataFrame:
    """Per user: whole calendar days from the latest session date to the global latest date
    over ``scales[0]``, sessions over ``scales[1]`` and revenue of converted sessions over
    ``scales[2]``; capped at 1, not rounded. ``latest`` is as for ``rfm_features``."""
    users = per_user(sessions, F.when(F.col("converted"), F.col("total_revenue")))
    latest = users.agg(F.max("_last")) if latest is None else latest
    values = (F.datediff(F.to_date("_t"), F.to_date("_last")), F.col("_n"), F.col("_rev"))
    return attach_row(users, latest.toDF("_t")).select("user_id", *[
        F.least(x / scale, F.lit(1.0)).cast("double").alias(name)
        for name, x, scale in zip(FEATURES, values, scales)])


def monthly_features(sessions: DataFrame) -> DataFrame:
    """Each user's features as they stood at the end of every month, from their first month on.

    The months are those in which any session ends. Sessions are summed up per user and month once;
    running totals then give the state at each month's end, which holds until the user's next active
    month. No month computes sessions or features of its own from the start.
    """
    month = F.trunc(F.to_date("end_time"), "month").alias("month")
    active = sessions.groupBy("user_id", month).agg(
        F.max("end_time").alias("_last"), F.count(F.lit(1)).alias("_n"), F.sum("total_revenue").alias("_rev"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calendar = (sessions.groupBy(month).agg(F.max("end_time").alias("latest"))
                .withColumn("latest", F.max("latest").over(so_far))
                .agg(F.collect_list(F.struct("month", "latest")).alias("calendar")))
    user = Window.partitionBy("user_id").orderBy("month")
    running = user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = active.withColumns({
        "_last": F.max("_last").over(running), "_n": F.sum("_n").over(running),
        "_rev": F.sum("_rev").over(running), "_next": F.lead("month").over(user)})
    valid = F.filter("calendar", lambda m: (m["month"] >= F.col("month"))
                     & (F.col("_next").isNull() | (m["month"] < F.col("_next"))))
    at = attach_row(state, calendar).select("user_id", "_last", "_n", "_rev", F.inline(valid))
    features = scaled_rfm(F.col("_last"), F.col("_n"), F.col("_rev"), F.col("latest"))
    return at.select("user_id", "month", *[x.alias(name) for name, x in features.items()])


def segment_moves(monthly: DataFrame, centroids: list[tuple], segments: dict[int, str]) -> DataFrame:
    """Users per month, segment in the month before (null if they were not there yet) and segment.

    ``segments`` names the clusters to choose from, each by the segment it stands for.
    """
    nearest = assign_nearest(monthly, [c for c in centroids if c[0] in segments])
    names = F.create_map(*[F.lit(x) for pair in segments.items() for x in pair])
    named = nearest.select("user_id", "month", names[F.col("cluster")].alias("to_segment"))
    before = F.lag("to_segment").over(Window.partitionBy("user_id").orderBy("month"))
    return named.withColumn("from_segment", before).groupBy("month", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("users"))


def _nearest(centroids, cols=FEATURES) -> Column:
    """``struct(distance, cluster)`` of the nearest centroid; the lowest id wins ties.

    Centroids are model-sized literals, so assignment is a projection with no join.
    """
    options = []
    for cid, *center in centroids:
        sq = sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, center))
        options.append(F.struct(F.sqrt(sq).alias("distance"), F.lit(int(cid)).alias("cluster")))
    return F.array_min(F.array(*options))


def assign_nearest(points: DataFrame, centroids=SEED_CENTROIDS, cols=FEATURES) -> DataFrame:
    """Add ``cluster`` and ``distance`` of each point's nearest centroid."""
    best = _nearest(centroids, cols)
    return points.withColumns(
        {"cluster": best["cluster"].cast("int"), "distance": best["distance"]}
    )


def kmeans_step(
    points: DataFrame, centroids=SEED_CENTROIDS, cols=FEATURES, decimals: int = 6
) -> DataFrame:
    """One Lloyd update: assign, then move each centroid to its members' mean (rounded).

    The aggregate is partial per task, so only k rows per task are shuffled. Clusters without
    members keep their position with 0 users.
    """
    assigned = assign_nearest(points, centroids, cols)
    means = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("users"), *[F.avg(c).alias(f"_m_{c}") for c in cols]
    )
    seeds = points.sparkSession.createDataFrame(
        [(int(c[0]), *map(float, c[1:])) for c in centroids],
        T.StructType(
            [T.StructField("cluster", T.IntegerType())]
            + [T.StructField(f"_s_{c}", T.DoubleType()) for c in cols]
        ),
    )
    joined = seeds.join(F.broadcast(means), "cluster", "left")
    return joined.select(
        "cluster",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        *[
            F.coalesce(F.round(f"_m_{c}", decimals), F.col(f"_s_{c}")).cast("double").alias(c)
            for c in cols
        ],
    )


ROUND_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("users", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURES],
        T.StructField("movement", T.DoubleType()),
    ]
)


@dataclass
class SeededRun:
    """Result of a seeded k-means run: the final centroids and the per-round history."""

    centroids: list[tuple]
    history: DataFrame
    rounds: int


def _round_file(state_dir: str, r: int) -> str:
    return f"{state_dir}/round-{r:04d}.json"


def _load_rounds(spark: SparkSession, state_dir: str, k: int) -> dict[int, list]:
    """Finished rounds stored under ``state_dir`` (one small JSON file per round, k rows)."""
    done, r = {}, 1
    while True:
        text = read_small_text(spark, _round_file(state_dir, r))
        if text is None:
            break
        rows = json.loads(text)
        if len(rows) != k:
            break
        done[r] = rows
        r += 1
    return done


def kmeans_seeded(
    points: DataFrame,
    state_dir: str,
    seeds=SEED_CENTROIDS,
    cols=FEATURES,
    max_iter: int = 15,
    tol: float = 0.001,
    decimals: int = 6,
    materialise: bool = True,
    on_empty: str = "keep",
) -> SeededRun:
    """K-means from fixed seed centroids, resumable.

    Each round's centroids, sizes and movements are written to a small file in ``state_dir``
    (in a folder for these seeds and settings) before the next round starts, so a
    stopped run resumes from the last finished round with the same result; the seeds
    themselves are never written over. The run stops after the first
    round whose largest movement is strictly below ``tol``, or after ``max_iter`` rounds. With
    ``materialise`` the points are cached while rounds run (pass False when they already are);
    only k centroid rows per round reach the
    driver. A cluster that loses all its members keeps its centroid (``on_empty='keep'``) or
    stops the run (``on_empty='error'``).
    """
    if on_empty not in ("keep", "error"):
        raise ValueError("on_empty must be 'keep' or 'error'")
    spark = points.sparkSession
    k = len(seeds)
    settings = json.dumps([[list(s) for s in seeds], list(cols), tol, decimals])
    state_dir = f"{state_dir}/{hashlib.sha256(settings.encode()).hexdigest()[:16]}"
    done = {r: x for r, x in _load_rounds(spark, state_dir, k).items() if r <= max_iter}
    centroids = [tuple(s) for s in seeds]
    last_move = math.inf
    for r in sorted(done):
        centroids = [(x[0], *x[2:2 + len(cols)]) for x in done[r]]
        last_move = max(x[-1] for x in done[r])
    n_done = max(done) if done else 0
    if n_done < max_iter and not last_move < tol:
        pts = points.select("user_id", *cols)
        pts = pts.persist() if materialise else pts
        try:
            for r in range(n_done + 1, max_iter + 1):
                means = {
                    x["cluster"]: x
                    for x in assign_nearest(pts, centroids, cols).groupBy("cluster").agg(
                        F.count(F.lit(1)).alias("users"),
                        *[F.round(F.avg(c), decimals).alias(c) for c in cols],
                    ).collect()
                }
                rows, new = [], []
                for cid, *old in centroids:
                    got = means.get(cid)
                    if got is None and on_empty == "error":
                        raise RuntimeError(f"cluster {cid} has no members in round {r}")
                    pos = tuple(float(got[c]) for c in cols) if got else tuple(old)
                    move = math.sqrt(sum((a - b) ** 2 for a, b in zip(pos, old)))
                    rows.append((int(cid), int(got["users"]) if got else 0, *pos, move))
                    new.append((int(cid), *pos))
                write_small_text(spark, _round_file(state_dir, r), json.dumps(rows))
                done[r] = [list(x) for x in rows]
                centroids = new
                n_done = r
                if max(x[-1] for x in rows) < tol:
                    break
        finally:
            if materialise:
                pts.unpersist()
    history = spark.createDataFrame(
        [(r, *row) for r in sorted(done) if r <= n_done for row in done[r]],
        T.StructType([T.StructField("round", T.IntegerType())] + ROUND_SCHEMA.fields),
    )
    return SeededRun(centroids=centroids, history=history, rounds=n_done)


def convergence_table(run: SeededRun) -> DataFrame:
    """One row per (round, cluster): users, centroid after the round and its movement."""
    return run.history.select("round", "cluster", "users", *FEATURES, "movement")


def segment_profiles(assigned: DataFrame, cols=FEATURES) -> DataFrame:
    """Per cluster with members: users, share of users, mean features, rank by
    ``F + M - R`` (ties to the lower id) and the segment name and strategy of that rank.

    The input is aggregated to one row per cluster (k rows) before the ranking and total
    windows run.
    """
    r, f, m = cols
    per = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(r).alias("avg_recency"),
        F.avg(f).alias("avg_frequency"),
        F.avg(m).alias("avg_monetary"),
    )
    value = F.col("avg_frequency") + F.col("avg_monetary") - F.col("avg_recency")
    ranked = per.withColumns(
        {
            "_all": F.sum("users").over(Window.partitionBy()),
            "rank": F.row_number().over(Window.orderBy(value.desc(), F.col("cluster").asc())),
        }
    )
    names = F.array(*[F.lit(n) for n, _ in SEGMENTS])
    plans = F.array(*[F.lit(s) for _, s in SEGMENTS])
    idx = F.least(F.col("rank"), F.lit(len(SEGMENTS)))
    return ranked.select(
        F.col("cluster").cast("int").alias("cluster"),
        F.col("users").cast("bigint").alias("users"),
        (100.0 * F.col("users") / F.col("_all")).alias("pct_users"),
        "avg_recency",
        "avg_frequency",
        "avg_monetary",
        F.col("rank").cast("int").alias("rank"),
        F.element_at(names, idx).alias("segment"),
        F.element_at(plans, idx).alias("strategy"),
    )


def label_points(assigned: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach each point's segment; the profile table has one row per cluster (k rows)."""
    return assigned.join(F.broadcast(profiles.select("cluster", "segment")), "cluster", "left")


def fit_kmeans_library(points: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 15,
                       tol: float = 0.001, cols=FEATURES):
    """K-means with Spark ML's own initialisation (k-means||). Returns the model and the
    points with their ``cluster``."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(points)
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features",
        predictionCol="cluster",
    ).fit(vec)
    assigned = model.transform(vec).select(
        "user_id", *cols, F.col("cluster").cast("int").alias("cluster")
    )
    return model, assigned


def kmeans_library(points: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 15,
                   tol: float = 0.001, cols=FEATURES) -> DataFrame:
    """Points with their library k-means ``cluster``."""
    return fit_kmeans_library(points, k, seed, max_iter, tol, cols)[1]


def library_convergence_report(spark: SparkSession, model, cols=FEATURES) -> DataFrame:
    """Rounds run, size and final centre of every cluster of a fitted library model (k rows,
    from the model summary)."""
    summary = model.summary
    rows = [
        (i, int(size), *[float(v) for v in center], int(summary.numIter),
         float(summary.trainingCost))
        for i, (size, center) in enumerate(zip(summary.clusterSizes, model.clusterCenters()))
    ]
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType()), T.StructField("users", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in cols]
        + [T.StructField("iterations", T.IntegerType()),
           T.StructField("training_cost", T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema)
