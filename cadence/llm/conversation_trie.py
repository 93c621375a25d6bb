"""A prefix trie of conversations: which beginnings conversations share, and what keeping
each shared turn once would save.

A conversation is the path of its turns' digests. Paths are sorted over the whole corpus, so
that every shard holds neighbouring ones, however frequent a beginning is. A shard packs its
trie into a double array: the child of state s by turn c is BASE[s] + c, if CHECK there says
s. Walking the array gives each node's figures. Only nodes on a shard's first and last path
can go on in other shards. These upper nodes leave the shard as two paths with partial
figures, which are packed and walked again in the same way until one shard holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.frames import drop_folder, ragged, stored
from cadence.operators.joins import broadcast_if_small

# Turns of a shard, and paths of upper nodes that the last shard may hold.
SHARD_TURNS = 500_000
LAST_PATHS = 20_000
ID_BYTES = 16
FREE = -1
# Free places that are tried for siblings before they go to the array's end.
TRIES = 32
NOBODY = np.iinfo(np.int64).max
NO_ENDS = hashlib.sha256().hexdigest()

# What is known of a node: conversations, the smallest of them, children, leaves below, and
# bytes saved below.
FIGURES = ("convs", "least", "children", "leaves", "saved")
NODE = "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
PATH = "path binary, sizes binary, " + ", ".join(f"{f} array<long>" for f in FIGURES)
# Conversations that end at an upper node: the first of them, and all as text.
PIECE = "end_key binary, first_id long, ids string"


def turn_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows (conv_id, turn, role, text): each conversation's turns in
    order, as ``id`` (a digest of role and text) and ``size`` (bytes of the text).

    Rows without turn number come first; rows of equal number are ordered by digest. A null
    role or text is empty. Rows without conv_id are left out. A conversation is one value,
    so the digests of its turns, 20 bytes each, must fit in a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    turns = F.sort_array(F.collect_list(F.struct("turn", digest.alias("id"), F.octet_length(text).alias("size"))))
    rows = conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    return rows.agg(F.transform(turns, lambda t: F.struct(t["id"], t["size"])).alias("turns"))


class DoubleArray:
    """A trie whose states are places in two arrays; state 0 is the root."""

    def __init__(self, size: int):
        self.base = np.zeros(size + 1, np.int64)
        self.check = np.full(size + 1, FREE)
        self.check[0] = 0
        self.low, self.top = 1, 1  # free places are looked for from low on; from top on, all are free

    def _reach(self, size: int) -> None:
        more = max(size, 2 * len(self.check)) - len(self.check) if size > len(self.check) else 0
        if more:
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE)])

    def _free(self, count: int) -> np.ndarray:
        """The next free places."""
        window = 2 * count + 64
        while True:
            self._reach(self.low + window)
            places = self.low + np.flatnonzero(self.check[self.low : self.low + window] == FREE)[:count]
            if len(places) == count:
                return places
            window *= 2

    def _fit(self, turns: np.ndarray) -> np.ndarray:
        """Free places that are as far apart as these turns."""
        steps = turns - turns.min()
        places = self._free(TRIES)
        self._reach(max(int(places[-1]), self.top) + int(steps.max()) + 1)
        for place in [*places.tolist(), self.top]:
            if (self.check[place + steps] == FREE).all():
                break
        return place + steps

    def _take(self, states: np.ndarray, parents: np.ndarray | int) -> None:
        self.check[states] = parents
        self.top = max(self.top, int(states.max()) + 1)

    def add(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The states of new children. Those of one parent come together and all at once."""
        firsts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(np.append(firsts, len(parents)))
        states = np.empty(len(parents), np.int64)
        for first, size in zip(firsts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            family = slice(first, first + size)
            states[family] = self._fit(turns[family])
            self._take(states[family], int(parents[first]))
        alone = firsts[sizes == 1]
        if len(alone):
            states[alone] = self._free(len(alone))
            self._take(states[alone], parents[alone])
            self.low = int(states[alone[-1]]) + 1
        self.base[parents] = states - turns
        return states

    def step(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``states`` by these turns; each must exist."""
        children = self.base[states] + turns
        if (self.check[children] != states).any():
            raise KeyError("a state has no child by that turn")
        return children


class Shard:
    """The trie of neighbouring paths.

    ``rows`` are in order of ``path``, and then of ``conv_id``. A row is a conversation, or, if
    ``upper``, a path whose nodes bring figures from other shards. ``whole``: no other shard
    has any of these nodes.
    """

    def __init__(self, rows: pa.Table, upper: bool, whole: bool):
        self.rows, self.upper = rows, upper
        self.lengths = pc.binary_length(rows.column("path")).to_numpy().astype(np.int64) // ID_BYTES
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.digests = np.frombuffer(b"".join(rows.column("path").to_pylist()), f"V{ID_BYTES}")
        self.sizes = np.frombuffer(b"".join(rows.column("sizes").to_pylist()), ">i4").astype(np.int64)
        self._number_turns()
        self._pack()
        self.shared = np.zeros(len(self.trie.check), bool)
        self.edges = [] if whole else sorted({0, len(self.lengths) - 1})
        for row in self.edges:
            self.shared[self.states_of(row)] = True
        self._collect()
        self._walk()

    def _number_turns(self) -> None:
        """Dense numbers for distinct turns, depth by depth, so that siblings lie close."""
        order = np.argsort(ragged(np.zeros_like(self.lengths), self.lengths), kind="stable")
        _, first, inverse = np.unique(self.digests[order], return_index=True, return_inverse=True)
        number = np.empty(len(first), np.int64)
        number[np.argsort(first)] = np.arange(len(first))
        self.turns = np.empty(len(order), np.int64)
        self.turns[order] = number[inverse]
        self.trie = DoubleArray(len(first))

    def _pack(self) -> None:
        """Add all paths, one depth after another; neighbours share their beginnings."""
        self.levels = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]  # of each depth: states, bytes of their turns
        self.end = np.zeros(len(self.lengths), np.int64)
        active = np.arange(len(self.lengths))
        while len(active := active[self.lengths[active] >= len(self.levels)]):
            at = self.starts[active] + len(self.levels) - 1
            turns, parents = self.turns[at], self.end[active]
            fresh = (np.diff(parents, prepend=-1) != 0) | (np.diff(turns, prepend=-1) != 0)
            states = self.trie.add(parents[fresh], turns[fresh])
            self.end[active] = states[np.cumsum(fresh) - 1]
            self.levels.append((states, self.sizes[at[fresh]]))

    def states_of(self, row: int) -> np.ndarray:
        """The states along a path, from the root."""
        states = [0]
        for turn in self.turns[self.starts[row] : self.starts[row] + self.lengths[row]].tolist():
            states.append(int(self.trie.base[states[-1]]) + turn)
        return np.array(states)

    def _collect(self) -> None:
        """What the rows bring to the nodes."""
        self.figures = {f: np.full(len(self.trie.check), NOBODY if f == "least" else 0) for f in FIGURES}
        if not self.upper:
            np.add.at(self.figures["convs"], self.end, 1)
            np.minimum.at(self.figures["least"], self.end, self.rows.column("conv_id").to_numpy())
            return
        states = np.concatenate([self.states_of(row) for row in range(len(self.lengths))])
        for name, found in self.figures.items():
            brought = self.rows.column(name).combine_chunks().flatten().to_numpy()
            (np.minimum if name == "least" else np.add).at(found, states, brought)

    def _walk(self) -> None:
        """From the deepest nodes up, finish each one and add it to its parent. Nodes that other
        shards may have are left as they are."""
        figures = self.figures
        for depth in range(len(self.levels) - 1, -1, -1):
            states, sizes = self.levels[depth]
            own = ~self.shared[states]
            states, sizes = states[own], sizes[own]
            figures["leaves"][states] += figures["children"][states] == 0
            figures["saved"][states] += (figures["convs"][states] - 1) * sizes
            if depth:
                parents = self.trie.check[states]
                np.minimum.at(figures["least"], parents, figures["least"][states])
                np.add.at(figures["children"], parents, 1)
                for name in ("convs", "leaves", "saved"):
                    np.add.at(figures[name], parents, figures[name][states])

    def keys_of(self, row: int) -> list[bytes]:
        """Digests that name a path's nodes in all shards."""
        running = hashlib.md5(usedforsecurity=False)
        keys = [running.digest()]
        for digest in self.digests[self.starts[row] : self.starts[row] + self.lengths[row]]:
            running.update(digest.tobytes())
            keys.append(running.digest())
        return keys

    def _keys(self) -> np.ndarray:
        """By state, the keys of all nodes of which other shards know."""
        keys = np.full(len(self.trie.check), None, object)
        for row in range(len(self.lengths)) if self.upper else self.edges:
            keys[self.states_of(row)] = self.keys_of(row)
        return keys

    def result(self) -> Iterator[dict[str, pa.Array]]:
        """Finished nodes; upper nodes as paths; and conversations that end at upper nodes."""
        keys, figures = self._keys(), self.figures
        ends = np.full(len(self.trie.check), None if self.upper else NO_ENDS, object)
        pieces = []
        if not self.upper:
            ids = self.rows.column("conv_id").to_numpy()
            firsts = np.flatnonzero(np.diff(self.end, prepend=-1)).tolist()
            for first, last in zip(firsts, [*firsts[1:], len(ids)]):
                state, listed = self.end[first], ",".join(map(str, ids[first:last].tolist()))
                if self.shared[state]:
                    pieces.append((keys[state], ids[first], listed))
                else:
                    ends[state] = hashlib.sha256(listed.encode()).hexdigest()
        states = np.concatenate([s for s, _ in self.levels])
        depths = np.repeat(np.arange(len(self.levels)), [len(s) for s, _ in self.levels])
        own = ~self.shared[states]
        states, depths = states[own], depths[own]
        parents = self.trie.check[states]
        beyond = self.shared[parents] & (depths > 0)
        yield {
            "key": pa.array(keys[states], pa.binary()), "parent_key": pa.array(np.where(beyond, keys[parents], None), pa.binary()),
            "conv_id": pa.array(figures["least"][states]), "depth": pa.array(depths),
            "parent_conv_id": pa.array(figures["least"][parents], mask=beyond | (depths == 0)),
            "n_convs": pa.array(figures["convs"][states]), "n_children": pa.array(figures["children"][states]),
            "n_leaves": pa.array(figures["leaves"][states]), "saved_tokens": pa.array(figures["saved"][states]),
            "ends_sha256": pa.array(ends[states], pa.string()),
        }
        for row in self.edges:
            path, at = self.states_of(row), slice(row, row + 1)
            values = {name: pa.array([found[path]], pa.list_(pa.int64())) for name, found in figures.items()}
            yield {"path": self.rows.column("path")[at].combine_chunks(), "sizes": self.rows.column("sizes")[at].combine_chunks()} | values
            for name, found in figures.items():  # the other edge must not bring them again
                found[path] = NOBODY if name == "least" else 0
        if pieces:
            yield dict(zip(("end_key", "first_id", "ids"), map(pa.array, zip(*pieces))))


def _packed(rows: DataFrame, upper: bool, whole: bool) -> tuple[DataFrame, str]:
    """The results of all shards of sorted rows."""
    schema = ", ".join([NODE, PATH, PIECE])
    types = pa.schema([(f.split()[0], {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}.get(f.split()[1], pa.list_(pa.int64()))) for f in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            for part in Shard(pa.Table.from_batches(held), upper, whole).result():
                count = len(next(iter(part.values())))
                yield pa.RecordBatch.from_arrays([part[f.name].cast(f.type) if f.name in part else pa.nulls(count, f.type) for f in types], schema=types)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                turns += pc.sum(pc.binary_length(batch.column("path"))).as_py() // ID_BYTES
            if turns > SHARD_TURNS and not whole:
                yield from flush()
                held, turns = [], 0
        if held:
            yield from flush()

    return stored(rows.mapInArrow(run, schema), "trie")


def _end_checksums(pieces: DataFrame) -> DataFrame:
    """(end_key, ends): checksum of all pieces of a key in a row, read as a stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for row_key, ids in zip(batch.column("end_key").to_pylist(), batch.column("ids").to_pylist()):
                if row_key == key:
                    running.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((key, running.hexdigest()))
                key, running = row_key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([e for _, e in done], pa.string())], ["end_key", "ends"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([running.hexdigest()])], ["end_key", "ends"])

    return pieces.repartition("end_key").sortWithinPartitions("end_key", "first_id").mapInArrow(run, "end_key binary, ends string")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations (conv_id, turns), as
    :func:`turn_paths` gives them; each conv_id once.

    conv_id: the smallest conversation that begins so; depth: turns of the beginning;
    parent_conv_id: the conv_id of the beginning that is one turn shorter, null for the root;
    n_convs: conversations that begin so; n_children: beginnings one turn longer; n_leaves:
    beginnings from here on that nothing continues; saved_tokens: bytes of text saved from here
    on if every shared turn was kept once; ends_sha256: checksum of the conversations that are
    no longer than this, ascending and joined by commas. Conversations without turns end at
    the root; without conversations there are no rows.
    """
    turns = F.col("turns")
    hexed = F.array_join(F.transform(turns, lambda t: F.hex(t["id"])), "")
    sizes = F.array_join(F.transform(turns, lambda t: F.lpad(F.hex(t["size"]), 8, "0")), "")
    paths = conversations.select("conv_id", F.unhex(hexed).alias("path"), F.unhex(sizes).alias("sizes"))
    paths, scratch = stored(paths, "paths")
    # Copies of one conversation are told apart by conv_id, so they needn't share a shard.
    level, _ = _packed(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"), upper=False, whole=False)
    drop_folder(paths.sparkSession, scratch)
    names = [c.split()[0] for c in NODE.split(", ")]
    ends = _end_checksums(level.where("ids is not null").select("end_key", "first_id", "ids"))
    nodes, upper = level.where("n_convs is not null").select(names), None
    whole = False
    while not whole:
        shared = level.where("path is not null").select("path", "sizes", *FIGURES)
        count = shared.count()
        whole = count <= LAST_PATHS
        dealt = shared.coalesce(1) if whole else shared.repartitionByRange(max(1, count // 8), "path")
        level, _ = _packed(dealt.sortWithinPartitions("path"), upper=True, whole=whole)
        found = level.where("n_convs is not null").select(names)
        upper = found if upper is None else upper.union(found)
    upper = upper.join(broadcast_if_small(ends), F.col("key") == F.col("end_key"), "left")
    upper, _ = stored(upper.withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS))).select(names), "upper")
    parents = broadcast_if_small(upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent")))
    nodes = nodes.union(upper).join(parents, "parent_key", "left")
    return nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent")).select(names[2:])
