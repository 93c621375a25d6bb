"""Songs that the catalog lists under several ids, despite small differences in spelling.

Titles are linked by what is left when one character is taken out. Two titles that differ by a
replaced character are equal without the character at that place; a title with an inserted one
equals the other once it is taken out. So every title is filed under each of its shortened
forms, and titles that meet there are linked to one of them: no two titles are ever compared,
and the work grows with the catalog, not with its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.components import components
from cadence.operators.joins import broadcast_if_small
from cadence.sources.storage import cut_lineage

MIN_TITLE = 5


def plain_text(text: str) -> Column:
    """Lower case without white space and punctuation, in all scripts."""
    return F.regexp_replace(F.lower(text), r"[\p{IsWhite_Space}\p{IsPunctuation}]", "")


def _key(kind: str, rest: Column) -> Column:
    return F.md5(F.concat_ws("\x1f", F.lit(kind), F.length("artist"), "artist", rest))


def _filed(titles: DataFrame) -> DataFrame:
    """(key, whole, node): each title under every form with one character taken out, by place,
    for replaced characters; and under itself and the forms without their places, for
    inserted ones. ``whole``: nothing is taken out."""
    places = F.sequence(F.lit(1), F.length("title"))
    forms = F.transform(places, lambda i: F.struct(i.alias("place"), F.concat(F.substring("title", 1, i - 1), F.substring("title", i + 1, F.length("title"))).alias("rest")))
    rows = titles.select("node", "artist", "title", F.explode(forms).alias("form"))
    replaced = rows.select(_key("replaced", F.concat_ws(":", "form.place", "form.rest")).alias("key"), F.lit(True).alias("whole"), "node")
    inserted = rows.select(_key("inserted", F.col("form.rest")).alias("key"), F.lit(False).alias("whole"), "node")
    return replaced.union(inserted).union(titles.select(_key("inserted", F.col("title")), F.lit(True), "node"))


def same_song_groups(songs: DataFrame) -> DataFrame:
    """(song_id, group_id, songs) of every song id that is linked to another one.

    Two ids are linked if a catalog row of each has the same artist, and titles of at least
    five characters that are equal or differ by one inserted, deleted or replaced character.
    Case, white space and punctuation don't count. Links join ids into groups; ``group_id`` is
    the smallest id of the group and ``songs`` the number of its ids.
    """
    spark = songs.sparkSession
    rows = songs.select("song_id", plain_text("artist").alias("artist"), plain_text("title").alias("title"))
    rows = rows.where((F.length("title") >= MIN_TITLE) & F.col("artist").isNotNull() & F.col("song_id").isNotNull())
    rows = cut_lineage(rows.distinct().withColumn("node", F.md5("song_id")), spark)
    # Ids with equal titles are tied to one of them, which alone is filed.
    titles = cut_lineage(rows.groupBy("artist", "title").agg(F.min("node").alias("node"), F.count("*").alias("ids")), spark)
    repeated = broadcast_if_small(titles.where("ids > 1").select("artist", "title", F.col("node").alias("first")))
    equal = rows.join(repeated, ["artist", "title"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    filed = cut_lineage(_filed(titles), spark)
    first = filed.where("whole").groupBy("key").agg(F.min("node").alias("first"))
    near = filed.join(first, "key").select(F.col("node").alias("a"), F.col("first").alias("b"))
    ids = rows.select("song_id", "node").distinct()
    groups = ids.join(broadcast_if_small(components(equal.union(near))), "node")
    named = groups.groupBy("component").agg(F.min("song_id").alias("group_id"), F.count("*").alias("songs"))
    return groups.join(broadcast_if_small(named), "component").select("song_id", "group_id", "songs")
