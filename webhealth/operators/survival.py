"""How long sites live, although a death is only known to lie between two looks at a site."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webhealth.session import ship_by_value

ship_by_value(__name__)

PERIOD_SECONDS = 30 * 24 * 3600
#: The fit ends once the logarithm of the likelihood is this near its maximum, per site.
TOLERANCE = 1e-5


def lifetimes(captures: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``name, a, b``: periods from a site's first capture to when it was last seen alive and first dead.

    ``captures`` is ``name, ts``, each a sign of life; ``verdicts`` is ``name, is_alive, ts``.
    Both ends are rounded away from each other; ``b`` is null for sites not found dead since.
    """
    seen = captures.groupBy("name").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    looks = verdicts.groupBy("name").agg(F.max(F.when(F.col("is_alive"), F.col("ts"))).alias("answered"),
                                         F.array_sort(F.collect_set(F.when(~F.col("is_alive"), F.col("ts"))))
                                         .alias("dead"))  # one for each campaign at most
    known = (seen.join(looks, "name", "left").withColumn("alive", F.greatest("last", "answered"))
             .withColumn("died", F.array_min(F.filter("dead", lambda t: t > F.col("alive")))))
    periods = lambda until: (F.unix_micros(until) - F.unix_micros("first")) / (PERIOD_SECONDS * 1e6)
    return known.select("name", F.floor(periods("alive")).cast("int").alias("a"),
                        F.ceil(periods("died")).cast("int").alias("b"))


def survival_curve(counts: pd.DataFrame) -> np.ndarray:
    """The most likely share alive after 0, 1, ... periods, from ``a, b, n`` (sites with equal bounds).

    Each site spreads over the periods in which it may have died, in proportion to the
    current estimate, which then becomes the mean of these.  How far the likelihood is from
    its maximum is known in every step, so the result is as exact as asked for.
    """
    a, b = counts["a"].to_numpy(float), counts["b"].to_numpy(float)
    weight = counts["n"].to_numpy(float) / counts["n"].sum()
    last = int(np.nanmax(np.concatenate([a, b])))
    ends = np.append(np.arange(1.0, last + 1), np.inf)  # deaths by the end of a period, or after all
    possible = (ends > a[:, None]) & (ends <= np.where(np.isnan(b), np.inf, b)[:, None])
    share = np.full(len(ends), 1 / len(ends))
    while True:
        pull = (weight / (possible @ share)) @ possible
        if pull.max() <= 1 + TOLERANCE:
            break
        share = share * pull
    return np.clip(1 - np.concatenate([[0.0], np.cumsum(share[:-1])]), 0, 1)


def site_survival(lives: DataFrame) -> DataFrame:
    """``band, t, n_sites, survival`` for sites given as ``band, a, b``.

    Sites with equal bounds are counted first, so a band is a table of at most the square
    of its number of periods, however many sites it has.
    """
    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        curve = survival_curve(counts)
        return pd.DataFrame({"band": counts["band"].iloc[0], "t": np.arange(len(curve)),
                             "n_sites": counts["n"].sum(), "survival": curve})

    return (lives.groupBy("band", "a", "b").agg(F.count("*").alias("n")).groupBy("band")
            .applyInPandas(fit, "band int, t int, n_sites bigint, survival double"))
