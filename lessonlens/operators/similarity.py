"""What similar users prefer, and which items share their users.

Users or items are dealt to blocks of a fixed size, and a task compares one block with another. So the
users of a popular item are spread over all tasks, and no task holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.operators.joins import broadcast_if_small
from lessonlens.session import checkpoint_dir

#: Users in a block, on average, and values compared at once in a task.
BLOCK_USERS, STEP = 1024, 1 << 20
#: Values that differ by less are equal: averages of equal values can differ in their last digit.
EQUAL = 1e-12

SCORED = "user long, item long, weighted double, weight double"


def _slices(sizes: np.ndarray, step: int) -> list[tuple[int, int]]:
    """Runs of neighbours whose sizes add up to about `step`, as (begin, end)."""
    if not len(sizes):
        return []
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // step)) + 1).tolist(), len(sizes)]
    return list(zip(cuts, cuts[1:]))


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


class Block:
    """The values of some users: numbers of users and items, and values, by user; NaN where there is none."""

    def __init__(self, users: np.ndarray, items: np.ndarray, values: np.ndarray):
        order = np.lexsort((items, users))
        self.ids, self.user = np.unique(users[order], return_inverse=True)
        self.item, self.value = items[order], values[order]
        self.known = ~np.isnan(self.value)


def correlations(left: Block, right: Block, least: float, step: int = STEP) -> tuple[np.ndarray, ...]:
    """Pairs of different users with a Pearson correlation above `least`: (left user, right user, correlation, items).

    It is taken over the items with values of both. There must be two at least, and neither
    user's values there may all be equal. `items` has the two smallest of these items, a row for each pair.
    """
    mine = np.flatnonzero(left.known)
    theirs = np.flatnonzero(right.known)
    theirs = theirs[np.argsort(right.item[theirs], kind="stable")]
    first, last = (np.searchsorted(right.item[theirs], left.item[mine], side) for side in ("left", "right"))
    shared = last - first
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 2), np.int64))]
    # A user is never cut, so all of a pair's items are at hand at once.
    for a, b in _slices(np.bincount(left.user[mine], shared, len(left.ids)), step):
        some = slice(*np.searchsorted(left.user[mine], (a, b)))
        one, other = np.repeat(mine[some], shared[some]), theirs[_spread(first[some], shared[some])]
        pair = left.user[one] * len(right.ids) + right.user[other]
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        again = pair[1:] == pair[:-1]
        # Most pairs share one item only.
        several = np.append(again, False) | np.append(False, again) if len(pair) else np.zeros(0, bool)
        pair, order = pair[several], order[several]
        if not len(pair):
            continue
        one, sides = one[order], [left.value[one[order]], right.value[other[order]]]
        cuts = np.append(0, np.flatnonzero(np.diff(pair)) + 1)
        count = np.diff(np.append(cuts, len(pair)))
        varies = np.ones(len(cuts), bool)
        for k, x in enumerate(sides):
            varies &= np.maximum.reduceat(x, cuts) - np.minimum.reduceat(x, cuts) > EQUAL
            sides[k] = x - np.repeat(np.add.reduceat(x, cuts) / count, count)
        x, y = sides
        with np.errstate(invalid="ignore", divide="ignore"):
            value = np.add.reduceat(x * y, cuts) / np.sqrt(np.add.reduceat(x * x, cuts) * np.add.reduceat(y * y, cuts))
        u, v = np.divmod(pair[cuts], len(right.ids))
        stays = varies & (left.ids[u] != right.ids[v]) & (np.nan_to_num(value) > least)
        cuts = cuts[stays]
        found.append((u[stays], v[stays], value[stays], np.stack([left.item[one[cuts]], left.item[one[cuts + 1]]], 1)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _weighted(left: Block, right: Block, u: np.ndarray, v: np.ndarray, weight: np.ndarray, step: int) -> list[tuple]:
    """For each left user and item new to them: the right users' values, weighted and added up, and the weights."""
    known = np.flatnonzero(right.known)
    begin, end = np.searchsorted(right.user[known], np.arange(len(right.ids))), np.searchsorted(right.user[known], np.arange(len(right.ids)), "right")
    items, number = np.unique(right.item, return_inverse=True)
    had = left.user * len(items) + np.minimum(np.searchsorted(items, left.item), len(items) - 1)
    had = had[np.isin(left.item, items)]
    order = np.argsort(u, kind="stable")
    u, v, weight = u[order], v[order], weight[order]
    out = []
    for a, b in _slices(np.bincount(u, (end - begin)[v], len(left.ids)), step):
        some = slice(*np.searchsorted(u, (a, b)))
        size = (end - begin)[v[some]]
        row = known[_spread(begin[v[some]], size)]
        keys, key = np.unique(np.repeat(u[some], size) * len(items) + number[row], return_inverse=True)
        each = np.repeat(weight[some], size)
        # Without any key, bincount would give integers.
        sums = [np.bincount(key, x, len(keys)).astype(float) for x in (each * right.value[row], each)]
        new = ~np.isin(keys, had)
        out.append((left.ids[keys[new] // len(items)], items[keys[new] % len(items)], sums[0][new], sums[1][new]))
    return out


def _part(a, b, parts: int, mod: Callable):
    """The part of two items, from columns or arrays alike; no product leaves 64 bits."""
    prime = 2 ** 31 - 1
    return mod(mod(mod(a, prime) * 1_103_515_245 + mod(b, prime) * 377_351_711, prime), parts)


def scores_of_new_items(values: DataFrame, least: float = 1e-9, block_users: int = BLOCK_USERS, step: int = STEP) -> DataFrame:
    """Each user's score for every item that is new to them: user, item, score.

    `values` has one row for each user and item they had: user, item (long, never null) and value,
    which may be null. A score is the mean value among the users whose correlation with the user is
    above `least`, weighted by it. Items that none of them has a value for have no score.

    A correlation takes two items that both users have values for. So users go to the parts that their
    pairs of items are dealt to, and meet only there; two who share more count in the part of
    their two smallest items. A part of many users is cut into blocks, every two of which meet in one task.
    """
    listed = F.array_sort(F.collect_list(F.struct("item", F.coalesce("value", F.lit(float("nan"))).alias("value"))))
    known = F.transform(F.filter("had", lambda x: ~F.isnan(x["value"])), lambda x: x["item"])
    users = values.groupBy("user").agg(listed.alias("had")).withColumn("known", known).withColumn("n", F.size("known").cast("long"))
    combined = F.col("n") * (F.col("n") - 1) / 2
    parts = max(1, math.ceil(2 * (users.agg(F.sum(combined)).first()[0] or 0) / block_users))
    mod = lambda x, by: F.pmod(x, F.lit(by).cast("long"))
    pairs = F.flatten(F.transform("known", lambda x, k: F.transform(F.slice("known", k + 2, F.size("known")), lambda y: _part(x, y, parts, mod))))
    # A user with more pairs than there are parts may well go to all of them.
    own_parts = F.when(combined < parts, F.array_distinct(pairs)).otherwise(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    placed = (users.where(F.col("n") > 1).select("user", F.col("had.item").alias("items"), F.col("had.value").alias("values"), F.explode(own_parts).alias("part")))
    blocks = placed.groupBy("part").agg(F.ceil(F.count("*") / block_users).alias("blocks"))
    own = F.pmod(F.xxhash64("user"), F.col("blocks")).cast("int")
    dealt = (placed.join(broadcast_if_small(blocks), "part").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
             .select("user", "items", "values", "own", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(rows: pa.Table) -> pa.Table:
        sides = []
        for number in (rows["low"][0], rows["high"][0]):
            side = rows.filter(pc.equal(rows["own"], number))
            count = pc.list_value_length(side["items"]).to_numpy()
            flat = lambda name: pc.list_flatten(side[name]).to_numpy()
            sides.append(Block(np.repeat(side["user"].to_numpy(), count), flat("items"), flat("values")))
        left, right = sides
        out = []
        if len(left.ids) and len(right.ids):
            u, v, weight, items = correlations(left, right, least, step)
            here = _part(items[:, 0], items[:, 1], parts, np.mod) == rows["part"][0].as_py()
            u, v, weight = u[here], v[here], weight[here]
            out += _weighted(left, right, u, v, weight, step)
            if rows["low"][0] != rows["high"][0]:
                out += _weighted(right, left, v, u, weight, step)
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2
        return pa.Table.from_arrays([pa.array(c) for c in columns], [c.split(" ")[0] for c in SCORED.split(", ")])

    found = dealt.groupBy("low", "high", "part").applyInArrow(compare, SCORED)
    return found.groupBy("user", "item").agg((F.sum("weighted") / F.sum("weight")).alias("score"))


def _pairs_of_items(user: np.ndarray, block: np.ndarray, place: np.ndarray, blocks: int, width: int, step: int) -> Iterator[pa.RecordBatch]:
    """What two blocks of items need to know about some users, in the shortest form.

    The pairs of a user of few items are listed as cells of the blocks' table. For a user of many, that would
    be far longer than the items themselves, so each two blocks get the user's items there.
    """
    order = np.lexsort((place, block, user))
    user, block, place = user[order], block[order], place[order]
    _, who, size = np.unique(user, return_inverse=True, return_counts=True)
    few = size[who] <= 2 * blocks
    entry = np.flatnonzero(few)
    later = np.cumsum(size)[who[entry]] - entry - 1
    for a, b in _slices(later, step):
        one, two = np.repeat(entry[a:b], later[a:b]), _spread(entry[a:b] + 1, later[a:b])
        if not len(one):
            continue
        key = (block[one] * blocks + block[two]) * width ** 2 + place[one] * width + place[two]
        tile, cell = np.divmod(np.sort(key), width ** 2)
        cuts = np.append(0, np.flatnonzero(np.diff(tile)) + 1)
        cells = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(tile)), pa.int32()), pa.array(cell, pa.int32()))
        yield _dealt(tile[cuts] // blocks, tile[cuts] % blocks, cells=cells)
    many = np.flatnonzero(~few)
    if not len(many):
        return
    _, who = np.unique(user[many], return_inverse=True)
    order = np.argsort(block[many], kind="stable")
    there, first = np.unique(block[many][order], return_index=True)
    own = [(np.bincount(who[x], minlength=who[-1] + 1), place[many[x]]) for x in np.split(order, first[1:])]
    listed = lambda some, kind: pa.array([some[k] for k in range(len(some))], pa.list_(kind))
    for k, one in enumerate(there):
        n = len(there) - k
        yield _dealt(np.full(n, one), there[k:], sizes_one=listed([own[k][0]] * n, pa.int32()), places_one=listed([own[k][1]] * n, pa.int32()),
                     sizes_two=listed([x for x, _ in own[k:]], pa.int32()), places_two=listed([x for _, x in own[k:]], pa.int32()))


DEALT = ("cells", "sizes_one", "places_one", "sizes_two", "places_two")


def _dealt(one: np.ndarray, two: np.ndarray, **lists: pa.Array) -> pa.RecordBatch:
    none = pa.nulls(len(one), pa.list_(pa.int32()))
    return pa.record_batch({"one": pa.array(one, pa.int32()), "two": pa.array(two, pa.int32()), **{c: lists.get(c, none) for c in DEALT}})


def _add_lists(shared: np.ndarray, width: int, sizes: tuple[np.ndarray, np.ndarray], places: tuple[np.ndarray, np.ndarray], step: int) -> None:
    """Count each user's items of one block with those of the other; both come by user, with their number for each."""
    theirs = sizes[1][who := np.repeat(np.arange(len(sizes[0])), sizes[0])]
    start = (np.cumsum(sizes[1]) - sizes[1])[who]
    for a, b in _slices(theirs, step):
        cells = np.repeat(places[0][a:b].astype(np.int64) * width, theirs[a:b]) + places[1][_spread(start[a:b], theirs[a:b])]
        np.add.at(shared, cells, 1)


def _most_alike(shared: np.ndarray, mine: tuple[np.ndarray, np.ndarray], theirs: tuple[np.ndarray, np.ndarray], k: int, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """For each of my items the `k` most similar of theirs, from a table of shared users; a side is (ids ascending, users)."""
    for start in range(0, len(mine[0]), rows):
        a, b = np.nonzero(shared[start:start + rows])
        both = shared[start:start + rows][a, b].astype(np.int64)
        a += start
        similarity = both / (mine[1][a] + theirs[1][b] - both)
        order = np.lexsort((-similarity, a))
        a = a[order]
        best = order[np.arange(len(a)) - np.searchsorted(a, a) < k]
        a = a[np.arange(len(a)) - np.searchsorted(a, a) < k]
        yield pa.record_batch({"item": mine[0][a], "other": theirs[0][b[best]], "shared": both[best], "similarity": similarity[best]})


def most_alike_items(pairs: DataFrame, k: int, block_items: int = 4096, slice_users: int = 1 << 16, step: int = STEP) -> DataFrame:
    """For every item the `k` others whose users are most alike: item, rank, other, shared, similarity.

    `pairs` has distinct rows of user and item (long, never null). Similarity is the share of users of both
    among those of either; equal ones go to the smaller item, and only items that share a user count.

    Items are dealt to blocks. A task adds up all users of two blocks in a table of fixed size, as
    their rows stream in, and passes on only the best of each item. So pairs of items are never
    rows, and neither a user of very many items nor an item of very many users fills a task.
    """
    checkpoint_dir(pairs.sparkSession)
    totals = pairs.groupBy("item").agg(F.count("*").alias("users")).checkpoint()
    # An approximate number does: it only sets how many users are dealt at once.
    slices = max(1, math.ceil(pairs.agg(F.approx_count_distinct("user")).first()[0] / slice_users))
    blocks = max(1, math.ceil(totals.count() / block_items))
    block = F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")
    places = totals.withColumn("block", block).withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("item")) - 1)
    width = (places.agg(F.max("place")).first()[0] or 0) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        yield from _pairs_of_items(*[rows[c].to_numpy().astype(np.int64) for c in ("user", "block", "place")], blocks, width, step)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, items = np.zeros(width * width, np.int32), {}
        for batch in batches:
            one, two = batch["one"][0].as_py(), batch["two"][0].as_py()
            np.add.at(shared, pc.list_flatten(batch["cells"]).to_numpy().astype(np.int64), 1)
            for row in np.flatnonzero(batch["places_one"].is_valid().to_numpy(zero_copy_only=False)).tolist():
                of = lambda name: batch[name][row].values.to_numpy()
                _add_lists(shared, width, (of("sizes_one"), of("sizes_two")), (of("places_one"), of("places_two")), step)
            for row in np.flatnonzero(batch["items"].is_valid().to_numpy(zero_copy_only=False)).tolist():
                items[batch["block"][row].as_py()] = tuple(batch[name][row].values.to_numpy() for name in ("items", "users"))
        shared = shared.reshape(width, width)
        if one == two:
            # Each pair counts once, whichever form it came in.
            shared = np.triu(shared, 1)
            shared += shared.T.copy()
        yield from _most_alike(shared, items[one], items[two], k)
        if one != two:
            yield from _most_alike(shared.T, items[two], items[one], k)

    numbered = pairs.join(broadcast_if_small(places.select("item", "block", "place")), "item")
    lists = "one int, two int, " + ", ".join(f"{c} array<int>" for c in DEALT)
    dealt = numbered.select("user", "block", "place", F.pmod(F.xxhash64("user"), F.lit(slices)).alias("slice")).groupBy("slice").applyInArrow(deal, lists)
    # Every two blocks also get the items that their tables stand for.
    sorted_items = F.array_sort(F.collect_list(F.struct("item", "users")))
    own = (places.groupBy("block").agg(sorted_items.alias("own")).select("block", F.col("own.item").alias("items"), F.col("own.users").alias("users"),
                                                                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
           .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")).drop("other"))
    found = dealt.unionByName(own, allowMissingColumns=True).groupBy("one", "two").applyInArrow(compare, "item long, other long, shared long, similarity double")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("similarity"), "other"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "other", "shared", "similarity")
