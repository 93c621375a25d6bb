"""The draw of unheard songs in another mood: one row per song, however the keys fall."""

from __future__ import annotations

from hashlib import md5

import pyarrow as pa

from cadence.functions.keys import Md5Ends
from cadence.operators.joins import enrich
from cadence.plans import recommend
from cadence.sources.tables import PLAYS_SCHEMA, SONGS_SCHEMA


def test_a_song_with_several_titles_is_drawn_once(spark, monkeypatch):
    monkeypatch.setattr(recommend, "KEYS_PER_TASK", 100)
    titles = {f"h{n:03}": f"title {n}" for n in range(200)}
    songs = [(i, t, "a", "Pop", "Happy") for i, t in titles.items()] + [(i, "z" + t, "a", "Pop", "Happy") for i, t in titles.items()]
    songs.append(("s1", "slow", "b", "Pop", "Sad"))
    users = [f"u{n}" for n in range(30)]
    wanted, plays = set(), []
    for number, user in enumerate(users):
        drawn = sorted(titles, key=lambda i: md5(f"42|{user}|{i}".encode()).hexdigest())
        # They have heard the songs that would be drawn first, some of them nearly all.
        heard = drawn[: 199 - number] if number < 3 else drawn[:number]
        plays += [(user, song, None, 60, None) for song in heard + ["s1"] * 500]
        wanted |= {(user, song, titles[song], "a") for song in drawn[len(heard) :][:3]}
    plays, songs = spark.createDataFrame(plays, PLAYS_SCHEMA), spark.createDataFrame(songs, SONGS_SCHEMA)
    found = recommend.mood_recommendations(enrich(plays, songs), plays, songs).collect()
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_first_bits_of_many_keys():
    for texts in (["", "a", "S0000017", "é" * 9], ["S1", "S2"], ["x" * 70, "y"], []):
        ends = Md5Ends(pa.array(texts, pa.string()))
        for beginning in ("42|U1|", "42|U12|", "42|U123|", "42|U1234|", "42|" + "ü" * 20 + "|", "z" * 60):
            wanted = [int(md5((beginning + text).encode()).hexdigest()[:8], 16) for text in texts]
            assert ends.first_bits(beginning.encode()).tolist() == wanted


def test_only_small_keys_leave_the_draw(spark):
    users, songs = [f"u{n}" for n in range(40)], [f"s{n}" for n in range(500)]
    bound = 1 << 27
    frames = spark.createDataFrame([(u, bound) for u in users], "user_id string, _bound long"), spark.createDataFrame([(s,) for s in songs], "song_id string")
    found = recommend.small_keys(spark, frames[0], len(users), frames[1], len(songs), 42).collect()
    keys = {(u, s): md5(f"42|{u}|{s}".encode()).hexdigest() for u in users for s in songs}
    assert sorted(map(tuple, found)) == sorted((*pair, key) for pair, key in keys.items() if int(key[:8], 16) < bound)
