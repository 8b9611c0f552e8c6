"""Mixing sources to target weights with the cube method of balanced sampling."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netgauge.llm.tables import ship_package, stored, text_key

_DECIDED = 1e-9
# So many of the shortest undecided documents are decided by trying all choices.
_SHORTEST = 14


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict:
    """The words to take of each source.

    Sources in code-point order, null last, get ``weights`` in turn and divide
    ``share`` times all words. A target stops at ``most`` times its source's
    size, and what is above is shared again by weight until no target is above.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        above = [s for s in names if s in open_ and weight[s] * unit > most * sizes[s]]
        for s in above or open_:
            targets[s] = most * sizes[s] if above else weight[s] * unit
        left -= sum(targets[s] for s in above)
        open_ = open_.difference(above) if above else set()
    return {s: float(t) for s, t in targets.items()}


def flight(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Chances moved to 0 or 1, keeping their sum and their sum weighted by size; at most two stay between.

    Three undecided documents at a time move along the one direction that
    changes neither sum, as far as one of them gets decided. Going one way or the
    other is drawn so that every chance keeps its expected value.
    """
    out, draws = chances.astype(float).copy(), rng.random(len(chances))
    undecided = [i for i in np.flatnonzero((out > _DECIDED) & (out < 1 - _DECIDED)).tolist()]
    held, following = [], iter(undecided)
    size, p = sizes.astype(float).tolist(), out.tolist()
    step = 0
    while True:
        while len(held) < 3 and (i := next(following, None)) is not None:
            held.append(i)
        if len(held) < 3:
            break
        a, b, c = held
        move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / m if m > 0 else -p[i] / m for i, m in zip(held, move) if m)
        down = min(p[i] / m if m > 0 else (p[i] - 1) / m for i, m in zip(held, move) if m)
        far = up if draws[step % len(draws)] * (up + down) < down else -down
        step += 1
        for i, m in zip(held, move):
            p[i] += far * m
        held = [i for i in held if _DECIDED < p[i] < 1 - _DECIDED]
    out[:] = p
    return np.where(out <= _DECIDED, 0.0, np.where(out >= 1 - _DECIDED, 1.0, out))


def longest_first(sizes: np.ndarray, words: float, total: float, draws: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Decisions for the longest documents, and the words to take of the others and their size.

    ``words`` are to be taken of ``total``. A document is drawn with the chance
    that all have by then, unless the others could not make up for the outcome;
    then the outcome that comes nearest to ``words`` is taken.
    """
    taken = np.zeros(len(sizes))
    for i, (size, draw) in enumerate(zip(sizes.astype(float).tolist(), draws.tolist())):
        rest = total - size
        above, below = max(0.0, size - words), max(0.0, words - rest)
        take = draw * total < words if above == below == 0 else above < below
        taken[i] = take
        words, total = min(max(words - size * take, 0.0), rest), rest
    return taken, words, total


def landing(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Undecided documents, sorted by falling size, decided so that their size comes nearest to the expected one.

    All but the shortest are drawn one by one. Of the shortest, the choice is
    taken that also comes near the expected number of documents.
    """
    out = chances.copy()
    open_ = np.flatnonzero((out > 0) & (out < 1))
    if len(open_):
        number, words = out[open_].sum(), float(out[open_] @ sizes[open_])
        long, short = open_[:-_SHORTEST], open_[-_SHORTEST:]
        out[long], words, _ = longest_first(sizes[long], words, float(sizes[open_].sum()), rng.random(len(long)))
        choices = (np.arange(1 << len(short))[:, None] >> np.arange(len(short))) & 1
        off = np.abs(choices @ sizes[short] - words) / max(1.0, float(sizes[short].mean()))
        number -= out[long].sum()
        out[short] = choices[int(np.argmin(off + 0.01 * np.abs(choices.sum(axis=1) - number)))]
    return out


def _decided_longest(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> int:
    """Decide the longest documents in place, until the others can make up for any of them; returns how many.

    ``sizes`` fall. The others' chances take up the difference in words.
    """
    n = len(sizes)
    rest = np.cumsum(sizes[::-1], dtype=float)[::-1]
    fits = 8 * sizes <= rest
    count = int(np.argmax(fits)) if fits.any() else 0
    if count:
        words = float(chances @ sizes)
        chances[:count], words, total = longest_first(sizes[:count], words, float(rest[0]), rng.random(count))
        expected = float(chances[count:] @ sizes[count:])
        if words <= expected:
            chances[count:] *= words / max(expected, 1.0)
        else:
            chances[count:] = 1 - (1 - chances[count:]) * (total - words) / max(total - expected, 1.0)
    return count


def _flown(rows: pd.DataFrame) -> pd.DataFrame:
    """One group's documents after the flight, and after the landing where a source is in one group.

    Some of the shorter documents sit out the flight. In the landing they make up
    for the long ones, which the flight leaves undecided, so together they are
    several times as long as the longest document that flies.
    """
    rows = rows.sort_values(["size", "draw"], ascending=[False, True], ignore_index=True)
    sizes, chances, n = rows["size"].to_numpy(), rows["chance"].to_numpy().copy(), len(rows)
    last = rows["groups"].iloc[0] == 1
    rng = np.random.default_rng(abs(int(rows["draw"].iloc[0])))
    first = _decided_longest(sizes, chances, rng) if last else 0
    shorter = first + (n - first) // 4
    needed = 4 * sizes[first] / max(1.0, sizes[shorter:].mean()) if last else n / 100
    waiting = np.unique(np.linspace(shorter, n - 1, int(min(max(_SHORTEST, needed), n))).astype(int))
    flying = np.setdiff1d(np.arange(first, n), waiting)
    chances[flying] = flight(sizes[flying], chances[flying], rng)
    return rows.assign(chance=landing(sizes, chances, rng) if last else chances)


def _without_longest(docs: DataFrame, plan: list[tuple], group_rows: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` without the longest of each source of several groups, their chances adjusted, and those longest, decided.

    Longest are documents of more than a thousandth of their source's words, and
    of more than twenty times its mean: at most a thousand of a source.
    """
    spark = docs.sparkSession
    limits = [(s, size / min(1000, n / 20)) for s, size, *_, n in plan if n > group_rows]
    limited = spark.createDataFrame(limits, "of string, most double")
    found = docs.join(F.broadcast(limited), F.col("source").eqNullSafe(F.col("of"))).filter("size > most").select(docs.columns)
    longest = found.toPandas().sort_values(["size", "draw"], ascending=[False, True]) if limits else pd.DataFrame()
    decisions, chances = [], []
    for source, size, _, _, chance, _ in plan:
        own = longest[longest["source"].isna() if source is None else longest["source"] == source] if len(longest) else longest
        if len(own):
            draws = np.array([np.random.default_rng(abs(int(d))).random() for d in own["draw"]])
            taken, words, total = longest_first(own["size"].to_numpy(), chance * size, float(size), draws)
            chances.append((source, words / total if total else 0.0))
            decisions += zip(own["row"].tolist(), taken.tolist())
    decided = spark.createDataFrame(decisions, "of_row long, decision double")
    changed = spark.createDataFrame(chances, "of string, changed double")
    rest = docs.join(F.broadcast(decided), F.col("row") == F.col("of_row"), "left_anti").join(
        F.broadcast(changed), F.col("source").eqNullSafe(F.col("of")), "left"
    )
    return (
        rest.withColumn("chance", F.coalesce("changed", "chance")).select(docs.columns),
        docs.join(F.broadcast(decided), F.col("row") == F.col("of_row")).withColumn("chance", F.col("decision")).select(docs.columns),
    )


def mix_sources(
    docs: DataFrame, weights: Iterable[float] = (3, 1, 2), share: float = 1.5, most: int = 2, group_rows: int = 10_000
) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target number of words.

    A document's size is its number of words, set apart by ASCII white space.
    Targets follow ``source_targets``. Where a source is to be taken 1.3 times,
    each of its documents is taken once and has a chance of 0.3 to be taken
    again. The cube method turns chances into decisions while words and number
    of documents keep their expected totals: first in groups of about
    ``group_rows`` documents, then among the few left undecided by all groups.
    In a source of several groups, documents that no group could make up for are
    decided before, and the chances of all others take up the difference.

    ``docs`` has doc_id, text and source. Returns doc_id, source, size,
    source_size, target, copies and text_key. Draws are hashes of the documents, so reruns
    agree. Null texts have size 0, repeated rows are decided each on their own,
    null sources form one source, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sized = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long").alias("doc_id"),
            "source",
            text_key().alias("text_key"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
            F.xxhash64("doc_id", "source", F.octet_length(text)).alias("draw"),
        ),
        "sizes",
    )
    # One row per source.
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {t.source: t["size"] for t in totals}
    targets = source_targets(sizes, tuple(weights), share, most)
    plan = []
    for t in totals:
        times = targets[t.source] / t["size"] if t["size"] else 0.0
        plan.append((t.source, t["size"], targets[t.source], int(times), times - int(times), t.n))
    spark = docs.sparkSession
    planned = spark.createDataFrame(
        plan, "source string, source_size long, target double, whole int, chance double, undecided long"
    )
    schema = "row long, source string, size long, draw long, chance double"
    current = sized.join(F.broadcast(planned), sized["source"].eqNullSafe(planned["source"])).select(
        "row", sized["source"], "size", "draw", "chance"
    )
    current, decided = _without_longest(current, plan, group_rows)
    left, level = {source: n for source, *_, n in plan}, 0
    while True:
        groups = {s: max(1, -(-n // group_rows)) for s, n in left.items()}
        last = all(n == 1 for n in groups.values())
        spread = spark.createDataFrame(list(groups.items()), "of string, groups int")
        grouped = current.join(F.broadcast(spread), current["source"].eqNullSafe(spread["of"])).withColumn(
            "part", F.pmod(F.xxhash64("draw", F.lit(level)), "groups")
        )
        flown = stored(
            grouped.groupBy("source", "part").applyInPandas(
                lambda rows: _flown(rows)[["row", "source", "size", "draw", "chance"]], schema
            ),
            "flight",
        )
        open_ = F.col("chance").between(1e-300, 1 - 1e-15) & (F.col("chance") < 1)
        done = flown.filter(~open_)
        decided = decided.unionByName(done)
        if last:
            break
        current, level = flown.filter(open_), level + 1
        left = {r.source: r["count"] for r in current.groupBy("source").count().collect()}
        if not left:
            break
    taken = decided.select("row", F.col("chance").cast("int").alias("again"))
    return (
        sized.join(taken, "row")
        .join(F.broadcast(planned.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("again")).alias("copies"), "text_key")
    )
