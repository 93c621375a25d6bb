"""Groups of same songs against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import unicodedata

from cadence.plans.same_songs import same_song_groups
from cadence.sources.tables import read_table


def plain(text: str) -> str:
    return "".join(c for c in text.lower() if not c.isspace() and not unicodedata.category(c).startswith("P"))


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def compared(rows: set[tuple[str, str, str]]) -> set[tuple[str, str, int]]:
    leader = {i: i for i, _, _ in rows}

    def find(i: str) -> str:
        while leader[i] != i:
            i = leader[i]
        return i

    by_artist: dict[str, list[tuple[str, str]]] = {}
    for i, artist, title in rows:
        if len(plain(title)) >= 5:
            by_artist.setdefault(plain(artist), []).append((i, plain(title)))
    linked = set()
    for songs in by_artist.values():
        for n, (i, a) in enumerate(songs):
            for j, b in songs[:n]:
                if i != j and near(a, b):
                    linked |= {i, j}
                    low, high = sorted((find(i), find(j)))
                    leader[high] = low
    groups: dict[str, list[str]] = {}
    for i in linked:
        groups.setdefault(find(i), []).append(i)
    return {(i, group, len(ids)) for group, ids in groups.items() for i in ids}


def test_made_up_catalog(spark):
    rng = random.Random(3)
    rows = []
    for n in range(400):
        title = "".join(rng.choice("ab") for _ in range(rng.randrange(3, 9)))
        rows.append((f"S{rng.randrange(350)}", rng.choice(["X", "x!", "Y é"]), rng.choice(["", " ", "'"]).join(title), None))
    rows += [("T1", "Z", "abcdé", None), ("T2", "z", "ABCD É…", None), ("T3", "z", "bacdé", None), ("T4", "", "lonely one", None), ("T5", "z", "abcd", None)]
    songs = spark.createDataFrame(rows, "song_id string, artist string, title string, genre string")
    found = same_song_groups(songs).collect()
    assert {tuple(r) for r in found} == compared({r[:3] for r in rows}) and len({r["song_id"] for r in found}) == len(found)
    assert same_song_groups(songs.limit(0)).collect() == []


def test_catalogs(spark, data_dir):
    for name in ("sf0.01", "odd"):
        songs = read_table(spark, os.path.join(data_dir, name), "songs")
        rows = {(r["song_id"], r["artist"], r["title"]) for r in songs.collect()}
        found = {tuple(r) for r in same_song_groups(songs).collect()}
        assert found == compared(rows) and (found or name == "odd")
