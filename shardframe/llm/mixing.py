"""Mixing sources to target weights by a min-cost flow.

Documents may belong to several sources. They are summed up by membership pattern, and a flow
routes the words of each pattern to the quotas of its sources. A pattern's words can be used
several times, each time at a higher cost, so repetition is spread as evenly as the quotas
allow. Seeded documents then make up each pattern's share.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardframe.llm.batches import set_aside, unused

#: Rows in one of the hashed parts in which a pattern's documents are summed up and ordered, and the least number of parts.
PART_ROWS, PARTS = 50_000, 1024


def targets(sizes: Mapping[Hashable, int], weights: Mapping[Hashable, float], repeats: int) -> dict[Hashable, float]:
    """Share the total size by weight; what exceeds ``repeats`` times a source's size is reshared."""
    out: dict[Hashable, float] = {}
    left, free = float(sum(sizes.values())), {s for s in sizes if sizes[s]}
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit > repeats * sizes[s]}
        for s in full or free:
            out[s] = float(repeats * sizes[s]) if full else weights[s] * unit
        if not full:
            break
        left -= sum(out[s] for s in full)
        free -= full
    return {s: out.get(s, 0.0) for s in sizes}


def routed(capacities: Mapping[tuple, int], quotas: Mapping[Hashable, int], repeats: int) -> dict[tuple, int]:
    """Words that each membership pattern gives, by successive cheapest paths.

    The i-th use of a pattern's words costs i, so a path through a fresh pattern is taken before
    one that repeats words again.
    """
    start, end = ("start",), ("end",)
    room: dict[tuple, dict[tuple, int]] = {}
    price: dict[tuple[tuple, tuple], int] = {}

    def edge(a: tuple, b: tuple, capacity: int, cost: int = 0) -> None:
        room.setdefault(a, {})[b] = capacity
        room.setdefault(b, {}).setdefault(a, 0)
        price[a, b], price[b, a] = cost, -cost

    everything = sum(quotas.values())
    for pattern, size in capacities.items():
        for use in range(1, repeats + 1):
            edge(start, ("use", pattern, use), size, use)
            edge(("use", pattern, use), ("pattern", pattern), size)
        for source in pattern:
            edge(("pattern", pattern), ("source", source), everything)
    for source, quota in quotas.items():
        edge(("source", source), end, quota)
    while True:
        cost, came, queue, waiting = {start: 0}, {}, deque([start]), {start}
        while queue:
            a = queue.popleft()
            waiting.discard(a)
            for b, free in room.get(a, {}).items():
                if free > 0 and cost[a] + price[a, b] < cost.get(b, 1 << 60):
                    cost[b], came[b] = cost[a] + price[a, b], a
                    if b not in waiting:
                        queue.append(b)
                        waiting.add(b)
        if end not in came:
            break
        path, b = [], end
        while b != start:
            path.append((came[b], b))
            b = came[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow
    return {p: sum(room[("use", p, u)][start] for u in range(1, repeats + 1)) if size else 0 for p, size in capacities.items()}


def mixed_to_targets(documents: DataFrame, size: Column, sources: Column, weigh: Sequence[float], repeats: int = 3, seed: int = 0) -> DataFrame:
    """``documents`` with size, source_size, target and taken.

    ``sources`` is an array of source names; a null name is a source of its own, and it sorts
    last. Sources in code-point order get the weights of ``weigh``, repeating. source_size and
    target are the sums over the document's sources.

    taken is the size that the mix uses of a document, repeats counted: at most ``repeats`` times
    its size. All documents of a pattern are used equally often, give or take one; seeded
    documents are used once more, the last of them in part, so a quota is met to the word. The
    result depends on the rows and the seed only. Documents of size 0 give nothing. Existing
    columns of the four names are replaced.

    Only one row per membership pattern reaches the driver.
    """
    spark = documents.sparkSession
    named = F.array_sort(F.array_distinct(F.transform(sources, lambda s: F.coalesce(F.concat(F.lit("0"), s), F.lit("1")))))
    own_size, own_pattern = unused(documents, "_own_size", "_own_pattern")
    measured = documents.withColumns({own_size: F.coalesce(size, F.lit(0)).cast("long"), own_pattern: F.coalesce(named, F.array().cast("array<string>"))})
    rows, named_back = set_aside(measured.drop("size", "source_size", "target", "taken"), "_pattern", "_part", "_draw", "_n", "_before", "_sum", "_whole", "_more")
    rows = rows.withColumnsRenamed({own_size: "size", own_pattern: "_pattern"})
    found = rows.groupBy("_pattern").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect()
    sums, n_parts = {tuple(r["_pattern"]): r["n"] for r in found}, max(PARTS, sum(r["rows"] for r in found) // PART_ROWS)
    sizes = {s: sum(n for p, n in sums.items() if s in p) for s in sorted({s for p in sums for s in p})}
    goal = targets(sizes, {s: weigh[i % len(weigh)] for i, s in enumerate(sizes)}, repeats)
    given = routed(sums, {s: round(t) for s, t in goal.items()}, repeats)
    plan = spark.createDataFrame(
        [(list(p), sum(sizes[s] for s in p), float(sum(goal[s] for s in p)), *(divmod(given[p], n) if n else (0, 0))) for p, n in sums.items()],
        "_pattern array<string>, source_size long, target double, _whole long, _more long",
    )
    keys = [c for c, kind in rows.drop("_pattern").dtypes if not kind.startswith(("map", "variant"))]
    drawn = rows.withColumn("_draw", F.xxhash64(F.lit(seed), *keys)).withColumn("_part", F.pmod("_draw", F.lit(n_parts)).cast("int"))
    parts = drawn.groupBy("_pattern", "_part").agg(F.sum("size").alias("_n"))
    before = Window.partitionBy("_pattern").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_pattern", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")).join(plan, "_pattern")
    so_far = Window.partitionBy("_pattern", "_part").orderBy("_draw", *keys).rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("_before") + F.col("_sum") - F.col("size")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_more") - reached))
    return named_back(
        drawn.withColumn("_sum", F.sum("size").over(so_far))
        .join(starts, ["_pattern", "_part"])
        .withColumn("taken", F.col("_whole") * F.col("size") + extra)
        .drop("_pattern", "_part", "_draw", "_n", "_before", "_sum", "_whole", "_more")
    )


def word_count(text: Column) -> Column:
    """Words between blanks and the control characters 9 to 13; 0 for a null."""
    gap = r"[\x20\x09-\x0D]+"
    ends = F.when(text.rlike(rf"\A{gap}"), 1).otherwise(0) + F.when(text.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0)
    return F.when(F.coalesce(F.length(text), F.lit(0)) == 0, 0).otherwise(F.size(F.split(text, gap, -1)) - ends).cast("long")


def repeated_texts(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mix as rows: each document as often as it was taken, the last time perhaps in part.

    Expects text, size and taken. A part is the document's first words, up to the next word.
    """
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))
    each = mixed.filter("size > 0 and taken > 0").withColumn("_copy", F.explode(copies))
    left = F.col("taken") - (F.col("_copy") - 1) * F.col("size")
    words = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", -1)
    lead = F.when(F.col("text").rlike(r"\A[\x20\x09-\x0D]"), 1).otherwise(0)
    part = F.array_join(F.slice(words, F.lit(1), (left + lead).cast("int")), "")
    cut = each.withColumn("text", F.when(left < F.col("size"), part).otherwise(F.col("text")))
    return cut.select(*columns)
