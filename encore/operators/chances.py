"""Chances learned from counted cases, and how good such chances are.

Cases are counted by a few descriptive columns, so what is learned from, and every step after the
count, is as small as the number of distinct descriptions, whatever the number of cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# As many cases of its own weigh as much as what the coarser description says.
PRIOR_CASES = 20


def learned_chance(levels: Sequence[str], hits: str = "n_hit", known: str = "n_known", before: str | None = None,
                   prior_cases: float = PRIOR_CASES) -> Column:
    """Share of `hits` among `known` cases like a row's, over rows of counts.

    The share among all cases is refined by each column of `levels` in turn: few cases change it
    little, many decide it. With `before`, an integer column of time, only rows of earlier times
    are learned from. NULL if nothing is known at all.
    """
    chance = None
    for depth in range(len(levels) + 1):
        like = Window.partitionBy(F.lit(0), *levels[:depth])
        if before:
            like = like.orderBy(before).rangeBetween(Window.unboundedPreceding, -1)
        hit, n = (F.coalesce(F.sum(c).over(like), F.lit(0)) for c in (hits, known))
        chance = hit / F.nullif(n, F.lit(0)) if chance is None else (hit + prior_cases * chance) / (n + prior_cases)
    return chance


def foresight(cases: DataFrame, chance: str, happened: str) -> dict[str, float | int | None]:
    """How well chances foresaw what `happened`, a column of booleans; rows without a chance do not count.

    `ordered_pairs` is the share of all pairs of a case that happened and one that did not in which
    the first had the higher chance, ties counting half. Chances are compared to four decimals, so at
    most 10,001 rows are ordered. It is None where one kind of case is missing.
    """
    same = (cases.filter(F.col(chance).isNotNull()).groupBy(F.round(chance, 4).alias("c"))
            .agg(F.count_if(happened).alias("yes"), F.count_if(~F.col(happened)).alias("no"), F.sum(chance).alias("total")))
    below = F.coalesce(F.sum("no").over(Window.partitionBy(F.lit(0)).orderBy("c").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    yes, no, total, won = (same.withColumn("won", F.col("yes").cast("double") * (below + F.col("no") / 2))
                           .agg(*[F.sum(c) for c in ("yes", "no", "total", "won")]).first())
    n = (yes or 0) + (no or 0)
    return {"cases": n, "happened": yes or 0, "ordered_pairs": won / yes / no if yes and no else None,
            "mean_chance": total / n if n else None, "share": yes / n if n else None}
