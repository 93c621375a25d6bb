"""Output order of the report analyses, and answers that do not depend on how the
input is partitioned."""

from __future__ import annotations

import os

from cadence import jobs
from cadence.operators.joins import enrich
from cadence.plans import listening, recommend


def _tables(data_dir: str) -> str:
    return os.path.join(data_dir, "sf0.01")


def _key(v):
    # Ascending order puts a NULL id first.
    return (v is not None, v)


def test_report_orders(spark, data_dir):
    tables = _tables(data_dir)
    plays, songs = jobs.plays_table(spark, tables), jobs.songs_table(spark, tables)
    enriched = enrich(plays, songs)

    users = [r.user_id for r in listening.favorite_genre(enriched).collect()]
    assert users == sorted(users, key=lambda u: (u is not None, u))

    stats = listening.song_listen_stats(plays).collect()
    assert [(-r.play_count, _key(r.song_id)) for r in stats] == sorted((-r.play_count, _key(r.song_id)) for r in stats)

    loyal = listening.genre_loyalty(enriched, threshold=0.3).collect()
    assert [(-r.loyalty_score, r.user_id) for r in loyal] == sorted((-r.loyalty_score, r.user_id) for r in loyal)

    owls = listening.night_owls(plays).collect()
    assert [(-r.night_plays, _key(r.user_id)) for r in owls] == sorted((-r.night_plays, _key(r.user_id)) for r in owls)

    top = listening.top_songs_week(enriched).collect()
    assert [(-r.play_count, r.song_id) for r in top] == sorted((-r.play_count, r.song_id) for r in top)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    tables = _tables(data_dir)
    plays, songs = jobs.plays_table(spark, tables), jobs.songs_table(spark, tables)
    shuffled = plays.repartition(13)
    for build in (
        lambda p: listening.favorite_genre(enrich(p, songs)),
        lambda p: recommend.mood_recommendations(enrich(p, songs), p, songs),
        lambda p: recommend.weighted_song_sample(recommend.taste_weights(enrich(p, songs), songs), songs),
    ):
        a, b = build(plays), build(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
