"""Balanced shards on a consistent-hash ring with bounded loads.

Each shard owns several virtual nodes on a ring of equal cells; a row's key
hashes to a cell, and the cell belongs to the next virtual node clockwise.
A shard takes rows up to its quota; what overflows continues clockwise to the
next shard with room.  Balance is thus guaranteed, and adding a shard moves
little more than what the new shard takes over.

Only row counts per ring cell reach the driver.  Rows of a cell are ranked in
several strands, so a key that holds a large part of the rows is shared out
between tasks.
"""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.staging import stage


def ring_owners(shards: int, virtual_nodes: int, cells: int) -> list[list[int]]:
    """For each cell, the shards in the order met when walking clockwise."""
    import hashlib

    nodes = sorted(
        (int.from_bytes(hashlib.sha256(f"{s}/{v}".encode()).digest()[:8], "big") % cells, s)
        for s in range(shards)
        for v in range(virtual_nodes)
    )
    places = [p for p, _ in nodes]
    owners: list[list[int]] = []
    known: dict[int, list[int]] = {}
    for cell in range(cells):
        at = bisect.bisect_left(places, cell) % len(nodes)
        if at not in known:
            order = dict.fromkeys(nodes[(at + i) % len(nodes)][1] for i in range(len(nodes)))
            known[at] = list(order)
        owners.append(known[at])
    return owners


def plan_loads(
    counts: dict[tuple[int, int], int], owners: list[list[int]], quotas: list[int]
) -> list[tuple[int, int, int, int, int, int]]:
    """Share out counted strands; rows ``(cell, strand, first, end, shard, slot)``.

    Every shard first takes the rows of its own cells while it has room, in
    ring order; the rest then continues clockwise.
    """
    load = [0] * len(quotas)
    plan, overflow = [], []

    def take(cell, strand, first, end, shard):
        took = min(end - first, quotas[shard] - load[shard])
        if took > 0:
            plan.append((cell, strand, first, first + took, shard, load[shard]))
            load[shard] += took
        return first + max(took, 0)

    for (cell, strand), n in sorted(counts.items()):
        first = take(cell, strand, 0, n, owners[cell][0])
        if first < n:
            overflow.append((cell, strand, first, n))
    for cell, strand, first, n in overflow:
        for shard in owners[cell][1:]:
            if first == n:
                break
            first = take(cell, strand, first, n, shard)
    return plan


def assign_shards(
    rows: DataFrame, key: str, shards: int, virtual_nodes: int = 64, strands: int = 16,
    slack: float = 0.0, cells: int = 8192,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    The ring has the same ``cells`` whatever the number of shards, so a key
    keeps its place when shards are added.  With ``slack`` 0 the shards' row counts differ by at most one; a larger
    value lets each hold up to ``1 + slack`` times its even part, so fewer
    rows leave their home shard.  The rows are written to the checkpoint
    folder once, so pass only the columns to keep.  Null keys form one key;
    repeated rows are assigned one by one.  An empty input gives no rows.
    """
    spot = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    placed = stage(
        rows.select(
            spot, F.xxhash64(F.col(key)).alias("mark"), F.monotonically_increasing_id().alias("tie")
        ).select(
            "row", "mark", "tie",
            F.pmod("mark", F.lit(cells)).cast("int").alias("cell"),
            F.pmod(F.xxhash64("tie"), F.lit(strands)).cast("int").alias("strand"),
        ),
        "ring",
    )
    counted = placed.groupBy("cell", "strand").count().collect()  # at most cells x strands rows
    counts = {(r["cell"], r["strand"]): r["count"] for r in counted}
    total = sum(counts.values())
    even, extra = divmod(total, shards)
    quotas = [int((even + (s < extra)) * (1 + slack)) for s in range(shards)]
    plan = plan_loads(counts, ring_owners(shards, virtual_nodes, cells), quotas)
    parts = placed.sparkSession.createDataFrame(
        plan, "cell int, strand int, first long, end long, shard int, slot long"
    )
    ranked = placed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("cell", "strand").orderBy("mark", "tie")) - 1
    )
    # The plan has about one row per counted strand, so it is small whatever the input.
    return (
        ranked.join(F.broadcast(parts), ["cell", "strand"])
        .where("rank >= first and rank < end")
        .select("row.*", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))
    )
