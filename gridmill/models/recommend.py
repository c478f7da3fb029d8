"""Recommendations from implicit feedback: what was bought, without any rating."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmill.session import shared_root, work_path
from gridmill.sources.sinks import write_table

#: Users, and items, that are multiplied at a time.
BATCH = 4096
#: Candidates for each user that wait before the best are picked from them.
WAITING = 64
#: The most users, and items, whose vectors one task holds.
USERS_IN_PART, ITEMS_IN_PART = 262_144, 2_000_000


def dense_numbers(df: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct values of ``col``, numbered from 0 without gaps in ``name``.

    Matrix factorisation takes 32-bit numbers, and ids can be larger.  Each task
    numbers its own values, and the counts of the tasks before it are added.
    """
    path = write_table(df.select(col).distinct().withColumn("_row", F.monotonically_increasing_id()),
                       work_path(df.sparkSession, "tables", "numbers"))
    rows = df.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_row", 33))
    tasks = rows.groupBy("_task").agg(F.count(F.lit(1)).alias("n"))  # one row for each task
    before = F.sum("n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    return (rows.join(F.broadcast(tasks.select("_task", before.alias("_before"))), "_task")
            .select(col, (F.col("_row") - F.shiftleft("_task", 33) + F.col("_before")).cast("int").alias(name)))


def fit_preferences(counts: DataFrame, user: str, item: str, weight: str, rank: int = 16, iterations: int = 10,
                    regularisation: float = 0.1, trust: float = 10.0, seed: int = 42) -> ALSModel:
    """Factorise the user-by-item table; ``weight`` says how often a user took an item, which strengthens the preference."""
    shared_root(counts.sparkSession)  # long runs of the solver cut their lineage there
    return ALS(userCol=user, itemCol=item, ratingCol=weight, implicitPrefs=True, rank=rank, maxIter=iterations,
               regParam=regularisation, alpha=trust, seed=seed).fit(counts)


def group_items(items: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Items grouped around ``least`` or more of their own number.

    Returns the places of these centres, each group's radius, the places of all items
    group by group, and where each group begins and ends among them.
    """
    n = len(items)
    order, count = np.argsort(-np.linalg.norm(items, axis=1), kind="stable"), min(n, max(least, 2 * math.isqrt(n)))
    # Long vectors score high for many users.  Half of the centres are the longest, the others are spread over the rest.
    half = count // 2
    centres = np.concatenate([order[:half], order[half::(n - half) // (count - half)]])
    middle = items[centres]
    group = np.concatenate([np.argmax(items[at:at + BATCH] @ middle.T - (middle ** 2).sum(axis=1) / 2, axis=1) for at in range(0, n, BATCH)])
    radius = np.zeros(len(centres), items.dtype)
    np.maximum.at(radius, group, np.linalg.norm(items - middle[group], axis=1))
    members = np.argsort(group, kind="stable")
    return centres, radius, members, np.searchsorted(group[members], np.arange(len(centres) + 1))


def best_new(users: np.ndarray, items: np.ndarray, owner: np.ndarray, owned: np.ndarray, k: int, groups: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` items with the highest product for each user, as (user, item, score); user ``owner[i]`` has item ``owned[i]`` already.

    A group's centre and radius show the most that any of its items can score.  A
    user's products are computed only for groups that can reach the ``k`` best so far.
    """
    centres, radius, members, ends = groups
    length, grouped = np.linalg.norm(users, axis=1), items[members]
    slack = 1e-5 * length * np.linalg.norm(items[centres], axis=1).max()  # sums of floats differ a little from batch to batch
    scores = items[centres] @ users.T
    most = scores + radius[:, None] * length + slack
    place = np.full(len(items), -1)
    place[centres] = np.arange(len(centres))
    central = place[owned] >= 0
    scores[place[owned[central]], owner[central]] = -np.inf
    bar = np.partition(scores, -k, axis=0)[-k] - slack if len(centres) >= k else np.full(len(users), -np.inf, users.dtype)
    has = np.sort(owner * len(items) + owned)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]

    def keep_best() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        user, item = map(np.concatenate, zip(*found))
        key = user * len(items) + item
        new = np.searchsorted(has, key, "right") == np.searchsorted(has, key)
        user, item = user[new], item[new]
        score = np.cumsum(users[user] * items[item], axis=1)[:, -1]  # added up in one order, so a score never depends on the batch
        order = np.lexsort((item, -score, user))
        user, item, score = user[order], item[order], score[order]
        rank = np.arange(len(user)) - np.searchsorted(user, user)
        bar[user[rank == k - 1]] = (score - slack[user])[rank == k - 1]
        found[:] = [(user[rank < k], item[rank < k])]
        return *found[0], score[rank < k]

    waiting = 0
    for g in range(len(centres)):
        near = np.flatnonzero(most[g] >= bar)
        for at in range(ends[g], ends[g + 1], BATCH) if len(near) else ():
            part = slice(at, min(at + BATCH, ends[g + 1]))
            products = users[near] @ grouped[part].T
            i, j = np.nonzero(products >= bar[near, None])
            found.append((near[i], members[part][j]))
            waiting += len(i)
            if waiting > WAITING * len(users):
                keep_best()
                waiting = 0
    return keep_best()


def _best_of_part(k: int):
    """A step over a part of the users and a part of the items: the users' ``k`` best new items among these."""
    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]).reshape(len(column), -1)

    def step(users: pa.Table, blocks: pa.Table) -> pa.Table:
        out = []
        if users.num_rows and blocks.num_rows:
            ids = np.concatenate([c.flatten().to_numpy() for c in blocks["items"].chunks])
            order = np.argsort(ids)
            ids, items = ids[order], np.concatenate([c.flatten().to_numpy() for c in blocks["vectors"].chunks]).reshape(len(ids), -1)[order]
            groups = group_items(items, k)
            for at in range(0, users.num_rows, BATCH):
                batch = users.slice(at, BATCH).combine_chunks()
                owned = batch["owned"].combine_chunks()
                owner, owned = np.repeat(np.arange(len(owned)), owned.value_lengths().to_numpy()), owned.flatten().to_numpy()
                spot = np.minimum(np.searchsorted(ids, owned), len(ids) - 1)
                here = ids[spot] == owned
                user, item, score = best_new(matrix(batch["features"]), items, owner[here], spot[here], k, groups)
                out.append(pa.table({"user": batch["id"].to_numpy()[user], "item": ids[item], "score": score}))
        return pa.concat_tables(out) if out else pa.table({"user": pa.array([], pa.int32()), "item": pa.array([], pa.int32()), "score": pa.array([], pa.float32())})
    return step


def top_new_items(model: ALSModel, counts: DataFrame, user: str, item: str, k: int) -> DataFrame:
    """For every user the ``k`` items with the highest ``score`` among those the user does not have, ranked from 1.

    Every part of the users meets every part of the items.  Within such a pair, whole
    groups of items that cannot be among a user's best are passed over (see
    :func:`best_new`), so the work for a user grows much more slowly than the items.
    """
    slots = counts.sparkSession.sparkContext.defaultParallelism
    n_users, n_items = model.userFactors.count(), model.itemFactors.count()
    user_parts = max(math.ceil(n_users / USERS_IN_PART), min(2 * slots, math.ceil(n_users / BATCH)))
    item_parts = math.ceil(n_items / ITEMS_IN_PART)
    # Thousands of items travel in one row, as each of them goes to every part of the users.
    blocks = (model.itemFactors.groupBy(F.pmod(F.xxhash64("id"), F.lit(item_parts * math.ceil(n_items / item_parts / BATCH))).alias("block"))
              .agg(F.collect_list(F.struct("id", "features")).alias("m"))
              .select(F.pmod("block", F.lit(item_parts)).cast("int").alias("item_part"), F.col("m.id").alias("items"), F.flatten("m.features").alias("vectors"))
              .withColumn("user_part", F.explode(F.sequence(F.lit(0), F.lit(user_parts - 1)))))
    owned = counts.groupBy(F.col(user).alias("id")).agg(F.collect_set(item).alias("owned"))
    users = (model.userFactors.join(owned, "id").withColumn("user_part", F.pmod(F.xxhash64("id"), F.lit(user_parts)).cast("int"))
             .withColumn("item_part", F.explode(F.sequence(F.lit(0), F.lit(item_parts - 1)))))
    keys = ["user_part", "item_part"]
    found = users.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(_best_of_part(k), "user int, item int, score float")
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(F.col("user").alias(user), F.col("item").alias(item), "score", "rank"))
