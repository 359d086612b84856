"""Groups of near-equal items, found without forming the pairs of a group.

Items that share a key (a hash band, a block of bits) are candidates.  In a group
of thousands of near copies, almost every pair shares some key, so the pairs are
never listed.  Instead:

1. every item is compared with one leader per key, chosen by hash, and the true
   links merge most of a group into one component;
2. only items that share a key but are still in different components are compared,
   once each, on compact signatures first.

A pair that shares a key is thus either compared or already connected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgrid.session import checkpoint_root, scratch_path


#: Ids that may be broadcast: 16 MB of longs.
BROADCAST_ROWS = 2_000_000
#: Rows of three longs that may be broadcast: 12 MB.
BROADCAST_KEYS = 500_000
#: Items of one key that a task compares with all others of the key.
PART_ITEMS = 250


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the session's shared storage and read them back: cuts lineage, and
    takes less space than a checkpoint of wide rows."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def pair_ends(pairs: DataFrame, name: str) -> DataFrame:
    """The distinct ids in pairs (a, b); each side is made distinct before the two meet."""
    sides = [pairs.select(F.col(c).alias(name)).distinct() for c in ("a", "b")]
    return sides[0].unionByName(sides[1]).distinct()


def only_ids(rows: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    """The rows whose ``on`` is among the stored ids.  A short list goes to every task, so
    that wide rows needn't move; a longer one is joined by a shuffle."""
    short = ids.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(ids) if short else ids, on, "left_semi")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges(a, b)``: one row (node, component) per node, with
    the smallest node that can be reached.  Loops and repeated edges do no harm;
    edges with a null end are ignored, and no edges give no rows.

    Every round links each node's neighbours to the smallest of them, which keeps
    components and makes them flatter, until each is a star around its smallest node.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node > to").distinct().checkpoint()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        # Larger neighbours of a node move to the smallest node that it knows.
        outward = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        outward = outward.distinct().checkpoint()
        # Then the smaller neighbours of a node, and the node itself, move to the smallest of them.
        least = outward.groupBy("node").agg(F.min("to").alias("least"))
        inward = outward.join(least, "node").select(
            F.explode(F.array(F.struct(F.col("to").alias("node"), F.col("least").alias("to")),
                              F.struct("node", F.col("least").alias("to")))).alias("e")).select("e.*")
        stars = inward.where("node > to").distinct().checkpoint()
        # Equal counts and sums of hashes: the round changed nothing.
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("to").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return stars.select("node", F.col("to").alias("component")).unionByName(roots)


def _meet(placed: DataFrame, condition: Column, how: str) -> DataFrame:
    """Join items (x) with the items of the same key (y).

    The items of a large key are parted, and each part meets all items of the key in a task of its own.
    """
    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = F.least(F.lit(tasks), F.ceil(F.col("n") / PART_ITEMS)).cast("int")
    left = placed.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).repartition(tasks, "key", "part").alias("x")
    right = placed.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).alias("y")
    return left.join(right.hint("merge"), (F.col("x.key") == F.col("y.key")) & (F.col("x.part") == F.col("y.part")) & condition, how)


def _links_met(placed: DataFrame, signatures: DataFrame, close: Callable[[str, str], Column],
               details: Callable[[DataFrame], DataFrame], linked: Callable[[Column, Column], Column]) -> DataFrame:
    """True links (a, b) between items of different components that share a key.

    placed: node, key, n (items of that key), component and signature.  Pairs are compared where
    they meet, so only links are ever written, however many pairs there are; and only items that
    have a close one under a key take their details there.
    """
    near = (F.col("x.component") != F.col("y.component")) & close("x.signature", "y.signature")
    # A pair that shares several keys is compared under the least of them.
    here = F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")
    some = stored(_meet(placed, near, "left_semi").drop("part"), "with-close-ones")
    some = some.join(signatures.select("node", "keys"), "node")
    some = stored(_meet(some, F.when(near, here), "left_semi").drop("part"), "to-compare")
    described = some.join(details(some.select("node").distinct().checkpoint()), "node")
    true = F.when(near & (F.col("x.node") < F.col("y.node")), F.when(here, linked(F.col("x.detail"), F.col("y.detail"))))
    return _meet(described, true, "inner").select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def linked_groups(items: DataFrame, n_keys: int | None, close: Callable[[str, str], Column],
                  confirm: Callable[[DataFrame], DataFrame], details: Callable[[DataFrame], DataFrame] | None = None,
                  linked: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Components of items that true links connect: (node, component), without lone items.

    items: node (long, unique), keys (array of n_keys longs; a null key is shared with
    nothing; if n_keys is None, keys are sets of any size, equal at any place) and signature, stored, as they are read several times.  close(x, y) compares the signatures in two columns cheaply and may
    err only towards true.  confirm takes distinct pairs (a, b) and keeps the true links.
    Sets of keys also need details, which takes distinct ids (node) and returns (node, detail), and
    linked, which tells from two details whether there is a true link.
    """
    checkpoint_root(items.sparkSession)
    placed = items.select("node", F.posexplode("keys").alias("place", "key")).where("key is not null")
    if n_keys is None:
        placed = placed.withColumn("place", F.lit(0))
    # Each place, or key of a set, has its own order of items, so that leaders differ by key.
    order = F.xxhash64("key" if n_keys is None else "place")
    crowded = placed.groupBy("place", "key").agg(
        F.min(F.col("node").bitwiseXOR(order)).alias("least"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select("place", "key", F.col("least").bitwiseXOR(order).alias("leader")).checkpoint()
    short = crowded.count() <= BROADCAST_KEYS
    members = stored(placed.join(F.broadcast(crowded) if short else crowded, ["place", "key"]), "members")
    signatures = stored(items.join(members.select("node").distinct(), "node"), "signatures")

    def signed(pairs: DataFrame) -> DataFrame:
        left = signatures.select(F.col("node").alias("a"), F.col("signature").alias("signature_a"))
        right = signatures.select(F.col("node").alias("b"), F.col("signature").alias("signature_b"))
        return pairs.join(left, "a").join(right, "b").where(close("signature_a", "signature_b")).select("a", "b")

    with_leaders = members.where("node != leader").select(
        F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    links = confirm(signed(with_leaders).checkpoint()).select("a", "b").checkpoint()
    components = connected_components(links)

    labelled = stored(members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")).select("node", "place", "key", "component"), "labelled")
    divided = labelled.groupBy("place", "key").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.count(F.lit(1)).alias("n")) \
        .where("lo != hi").select("place", "key", "n")
    if n_keys is None:
        met = labelled.join(divided, ["place", "key"]).join(signatures.select("node", "signature"), "node").drop("place")
        return connected_components(links.unionByName(_links_met(stored(met, "divided"), signatures, close, details, linked)))
    divided = stored(labelled.join(divided, ["place", "key"]).join(signatures, "node"), "divided")
    left, right = divided.alias("x"), divided.alias("y")
    # A pair that shares several keys is compared under the first of them.
    met_before = F.lit(False)
    for i in range(n_keys - 1):
        met_before = met_before | ((F.col("x.place") > i) & F.coalesce(
            F.get("x.keys", F.lit(i)) == F.get("y.keys", F.lit(i)), F.lit(False)))
    across = left.join(right, (F.col("x.place") == F.col("y.place")) & (F.col("x.key") == F.col("y.key"))
                       & (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
                       & close("x.signature", "y.signature") & ~met_before) \
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).checkpoint()
    return connected_components(links.unionByName(confirm(across).select("a", "b")))
