"""Forecasts about listeners, each checked against what they did next.

Only what was known at a point in time is used: plays that both started and arrived before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import ntz_literal
from cadence.operators.joins import broadcast_if_small, with_scalar_row
from cadence.operators.ranking import top_n_per_group
from cadence.plans.common import valid_time_plays
from cadence.sources.storage import cut_lineage

AS_OF = dt.datetime(2026, 3, 24)
AHEAD_DAYS = 7
# Days before the point in time at which the risk model looks back and learns what came next.
LEARNED_DAYS = (7, 10)


def _known(as_of: dt.datetime) -> Column:
    return (F.col("ts") < ntz_literal(as_of)) & (F.col("received_at") < ntz_literal(as_of))


def _next(as_of: dt.datetime) -> Column:
    return (F.col("ts") >= ntz_literal(as_of)) & (F.col("ts") < ntz_literal(as_of + dt.timedelta(days=AHEAD_DAYS)))


# ---------------------------------------------------------------------------
# Risk of silence.
# ---------------------------------------------------------------------------


def _habits(as_of: dt.datetime) -> list[Column]:
    """Per listener, what their known plays at a time say: how many there are in all and in the
    last week, and the days with a play as bits, yesterday's first."""
    known, ago = _known(as_of), F.datediff(ntz_literal(as_of - dt.timedelta(seconds=1)), "ts")
    days = F.bit_or(F.when(known & ago.between(0, 59), F.expr("1L") * F.pow(F.lit(2.0), ago).cast("long")))
    return [F.count_if(known & ago.between(0, 59)).alias("plays"), F.count_if(known & (ago < 7)).alias("week"), F.coalesce(days, F.lit(0)).alias("days"), F.count_if(known).alias("known")]


def _features(habits: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Measures that mean the same however long the log is: plays and active days per day of
    the log, the last week alone, and days since the last play."""
    span = F.greatest(F.datediff(ntz_literal(as_of), "first_arrival"), F.lit(1)).cast("double")
    span = F.least(span, F.lit(60.0))
    active, week = F.bit_count("days"), F.bit_count(F.col("days").bitwiseAND(127))
    # The lowest bit that is set is the last active day.
    last = F.when(F.col("days") == 0, F.lit(60)).otherwise(F.log2(F.col("days").bitwiseAND(-F.col("days")).cast("double")))
    measures = [F.log(0.02 + F.col("plays") / span), F.log1p("week"), active / span, week / F.lit(7.0), F.log1p(last)]
    return habits.withColumn("features", array_to_vector(F.array(*[m.cast("double") for m in measures])))


def churn_risk(plays: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """(user_id, risk): how likely each listener is to play nothing in the next seven days.

    A logistic model learns from the same log at earlier points in time, by what the listeners
    known then did in the seven days that followed. Listeners without a known play are absent.
    Where there is nothing to learn from, every risk is one half.
    """
    spark = plays.sparkSession
    rows = valid_time_plays(plays, require_user=True).where(_known(as_of)).select("user_id", "ts", "received_at")
    times = [as_of, *(as_of - dt.timedelta(days=d) for d in LEARNED_DAYS)]
    habits = [F.struct(*_habits(t), (F.count_if(_next(t)) == 0).cast("double").alias("silent")).alias(f"at{n}") for n, t in enumerate(times)]
    listeners = rows.groupBy("user_id").agg(*habits, F.min("received_at").alias("_from"))
    listeners = cut_lineage(listeners, spark)
    listeners = with_scalar_row(listeners.drop("_from"), listeners.agg(F.min("_from").alias("first_arrival")))
    now, *before = [_features(listeners.select("user_id", "first_arrival", f"at{n}.*"), t) for n, t in enumerate(times)]
    examples = before[0].union(before[1]).where("known > 0").select("features", F.col("silent").alias("label"))
    examples = cut_lineage(examples, spark)
    if examples.isEmpty():
        return now.select("user_id", F.lit(0.5).alias("risk"))
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(examples)
    # Sums may be added in another order on a rerun; rounding hides that.
    return model.transform(now).select("user_id", F.round(vector_to_array("probability")[1], 6).alias("risk"))


def churn_quality(risks: DataFrame, plays: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row that holds risks against the week that followed: listeners, how many were
    ``silent``, how many the risks ``expected``, and ``ranked``, the share of pairs of a silent
    and another listener in which the silent one has the higher risk (null without such pairs)."""
    active = valid_time_plays(plays, require_user=True).where(_next(as_of)).select("user_id").distinct()
    rows = risks.join(active.withColumn("_active", F.lit(0.0)), "user_id", "left")
    rows = cut_lineage(rows.select("risk", F.coalesce("_active", F.lit(1.0)).alias("label")), plays.sparkSession)
    both = rows.select("label").distinct().count() == 2
    ranked = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(rows) if both else None
    sums = rows.agg(F.count("*").alias("listeners"), F.sum("label").cast("long").alias("silent"), F.sum("risk").alias("expected"))
    return sums.withColumn("ranked", F.lit(ranked).cast("double"))


# ---------------------------------------------------------------------------
# Recommendations and what came of them.
# ---------------------------------------------------------------------------


def _ranked_songs(heard: DataFrame, catalog: DataFrame) -> DataFrame:
    """(genre, place, song_id, popularity): catalog songs by known plays within each genre."""
    counts = heard.groupBy("song_id").agg(F.sum("n").alias("popularity"))
    rows = catalog.join(broadcast_if_small(counts), "song_id", "left").fillna(0, ["popularity"])
    order = Window.partitionBy("genre").orderBy(F.desc("popularity"), "song_id")
    return rows.select("genre", F.row_number().over(order).alias("place"), "song_id", "popularity")


def _unheard(tastes: DataFrame, ranked: DataFrame, heard: DataFrame, k: int) -> DataFrame:
    """The k unheard songs with the highest taste x popularity of each listener.

    ``tastes`` (user_id, genre, taste, n_heard): one row per listener and genre. Of a genre, no
    song after the first k + n_heard can be among the k best, as k unheard ones come before it.
    The last of these in any genre also bounds the scores that are worth looking at in all.
    """
    last = ranked.select("genre", F.col("place").alias("_last"), F.col("popularity").alias("_least"))
    reach = tastes.withColumn("_last", k + F.col("n_heard")).join(broadcast_if_small(last), ["genre", "_last"], "left")
    bound = F.max(F.col("taste") * F.col("_least")).over(Window.partitionBy("user_id"))
    places = reach.withColumn("_bound", F.coalesce(bound, F.lit(0.0))).withColumn("place", F.explode(F.sequence(F.lit(1), F.col("_last").cast("int"))))
    scored = places.join(broadcast_if_small(ranked), ["genre", "place"]).withColumn("_score", F.col("taste") * F.col("popularity"))
    fresh = scored.where("_score >= _bound").select("user_id", "song_id", "_score").join(heard, ["user_id", "song_id"], "left_anti")
    return top_n_per_group(fresh, ["user_id"], [F.desc("_score"), F.asc("song_id")], k, rank_col="rank").select("user_id", F.col("rank").cast("int"), "song_id")


def recommendations(plays: DataFrame, songs: DataFrame, as_of: dt.datetime = AS_OF, k: int = 10, caution: float = 20.0) -> tuple[DataFrame, DataFrame]:
    """Two tables (user_id, rank, song_id) for every listener with a known play: the songs that
    suit the listener best, and the most popular ones, both without songs they have played.

    A song's score is its known plays times the listener's taste for its genre: the share of
    the genre in their plays over its share in all plays, where ``caution`` plays of an average
    listener are added to everyone's. A song with several genres in the catalog counts as the
    first of them.
    """
    spark = plays.sparkSession
    known = valid_time_plays(plays, require_user=True).where(_known(as_of))
    genre = F.lower(F.trim(F.coalesce("genre", F.lit(""))))
    catalog = cut_lineage(songs.where("song_id is not null").groupBy("song_id").agg(F.min(genre).alias("genre")), spark)
    counted = known.groupBy("user_id", "song_id").agg(F.count("*").alias("n"))
    counted = cut_lineage(counted.join(broadcast_if_small(catalog), "song_id", "left"), spark)
    heard = counted.where("genre is not null")
    by_genre = heard.groupBy("user_id", "genre").agg(F.sum("n").alias("n"), F.count("*").alias("n_heard"))
    shares = catalog.select("genre").distinct().join(heard.groupBy("genre").agg(F.sum("n").alias("all")), "genre", "left")
    # As many rows as there are genres.
    shares = shares.select("genre", ((F.coalesce("all", F.lit(0)) + 1) / F.sum(F.coalesce("all", F.lit(0)) + 1).over(Window.partitionBy())).alias("share"))
    listed = shares.agg(F.collect_list(F.struct("genre", "share")).alias("_genres"))
    listeners = counted.groupBy("user_id").agg(F.sum(F.when(F.col("genre").isNotNull(), F.col("n")).otherwise(0)).alias("plays"), F.count("genre").alias("all_heard"))
    listeners = cut_lineage(listeners, spark)
    rows = with_scalar_row(listeners, listed).select("user_id", "plays", F.explode("_genres").alias("_g")).select("user_id", "plays", "_g.*")
    rows = rows.join(by_genre, ["user_id", "genre"], "left").fillna(0, ["n", "n_heard"])
    taste = (F.col("n") / F.col("share") + caution) / (F.col("plays") + caution)
    tastes = rows.select("user_id", "genre", taste.alias("taste"), "n_heard")
    suited = _unheard(tastes, cut_lineage(_ranked_songs(heard, catalog), spark), heard, k)
    anyone = listeners.select("user_id", F.lit("").alias("genre"), F.lit(1.0).alias("taste"), F.col("all_heard").alias("n_heard"))
    popular = _unheard(anyone, cut_lineage(_ranked_songs(heard, catalog.withColumn("genre", F.lit(""))), spark), heard, k)
    return suited, popular


def with_outcome(recommended: DataFrame, plays: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """``recommended`` with ``played``: whether the listener played the song in the seven days
    after ``as_of``."""
    later = valid_time_plays(plays, require_user=True, require_song=True).where(_next(as_of))
    later = later.select("user_id", "song_id").distinct().withColumn("_played", F.lit(True))
    return recommended.join(later, ["user_id", "song_id"], "left").select("user_id", "rank", "song_id", F.coalesce("_played", F.lit(False)).alias("played"))


def outcome_report(suited: DataFrame, popular: DataFrame) -> DataFrame:
    """One row: the shares of recommendations that were played, ``share`` by taste and
    ``baseline_share`` by popularity alone."""
    share = F.avg(F.col("played").cast("int"))
    return with_scalar_row(suited.agg(share.alias("share")), popular.agg(share.alias("baseline_share")))
