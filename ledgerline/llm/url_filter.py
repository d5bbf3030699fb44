"""Accept or reject URLs by rules, and by character language models where no rule fits.

URLs that a rule decides train two smoothed variable-order Markov models, one of accepted
and one of rejected URLs. A URL without a rule is judged by the difference of its mean
log-likelihood per character under both. The cut is calibrated on decided URLs that were
kept out of the training counts: it is the one with the least mean error rate.

The models are exact counts of character n-grams, gathered from all decided URLs in a table
that grows with them. What a character adds to the verdict depends only on the window of
ORDER characters that ends there, so it is computed once per distinct window and joined to
the windows of each URL. Windows that occur very often are sent to the tasks instead, so no
task of the join gets a large part of the rows.

NULL URLs and those without `://` have no host and no path; a NULL URL is accepted, as
nothing speaks against it, and so is every URL if one of the two kinds has no example.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import written
from ledgerline.llm.words import blocks, column_bytes
from ledgerline.operators.joins import join_dimension

#: (host, path, verdict): fits the host and its subdomains if the URL's path starts with the rule's.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
ORDER = 6
#: Counts that the next shorter context is worth.
SMOOTHING = 2.0
#: One decided URL in so many calibrates the cut.
HELD_OUT = 5
STEPS = 2001
#: A window is frequent if more than one in so many characters ends it; there can't be more of them than this.
FREQUENT = 1 << 16
#: Gains are added up as whole multiples of 1 / UNIT, so their order doesn't matter.
UNIT = 1 << 32


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as struct<rule, verdict>; NULL if none does."""
    choices = []
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        choices.append(F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*choices)


def windows(url: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each character of each URL the ORDER characters that end there, the last one in the
    lowest byte and 0 before the URL's start, and each URL's bounds."""
    data, offsets = column_bytes(url)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    window = np.zeros(len(data), np.int64)
    for back in range(min(ORDER, len(data))):
        earlier = np.zeros(len(data), np.int64)
        earlier[back:] = data[: len(data) - back]
        earlier[place < back] = 0
        window |= earlier << (8 * back)
    return window, offsets


def count_windows(urls: DataFrame) -> DataFrame:
    """Each distinct window of `urls` (url, accepted: boolean, NULL if not to be learned from):
    how often it occurs (n), and how often in rejected and accepted URLs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "url"):
                window, offsets = windows(part.column("url"))
                kind = np.repeat(part.column("accepted").cast(pa.int8()).fill_null(2).to_numpy(), np.diff(offsets))
                names, at = np.unique(window, return_inverse=True)
                n, rejected, accepted = (np.bincount(at[k], minlength=len(names)) for k in (slice(None), kind == 0, kind == 1))
                yield pa.record_batch({"window": names, "n": n, "rejected": rejected, "accepted": accepted})

    found = urls.select("url", "accepted").mapInArrow(count, "window bigint, n bigint, rejected bigint, accepted bigint")
    return found.groupBy("window").agg(*(F.sum(c).alias(c) for c in ("n", "rejected", "accepted")))


def window_gains(counted: DataFrame) -> DataFrame:
    """window, n and gain of each row of `counted`: the log-likelihood of the window's last
    character after the others in an accepted URL minus that in a rejected one, in units."""
    kinds = ("rejected", "accepted")
    rows, chance = counted, dict.fromkeys(kinds, F.lit(1 / 256))
    for n in range(1, ORDER + 1):
        # The n-gram that ends the window, and its context: the n - 1 characters before the last.
        ngram = F.col("window").bitwiseAND(F.lit((1 << 8 * n) - 1))
        context = F.shiftright("window", 8).bitwiseAND(F.lit((1 << 8 * (n - 1)) - 1))
        for name, key in (("ngram", ngram), ("context", context)):
            sums = counted.groupBy(key.alias(f"{name}_{n}")).agg(*(F.sum(k).alias(f"{name}_{n}_{k}") for k in kinds))
            rows = join_dimension(rows.withColumn(f"{name}_{n}", key), sums, f"{name}_{n}")
        chance = {k: (F.col(f"ngram_{n}_{k}") + SMOOTHING * p) / (F.col(f"context_{n}_{k}") + SMOOTHING) for k, p in chance.items()}
    gain = F.log(chance["accepted"]) - F.log(chance["rejected"])
    return rows.select("window", "n", F.round(gain * UNIT).cast("long").alias("gain"))


def with_difference(urls: DataFrame, gains: DataFrame, characters: int) -> DataFrame:
    """Add difference, the models' length-normalised verdict, to `urls` (id, unique, and url
    among its columns), whose windows, `characters` in all, have a row each in `gains`."""
    top = gains.where(F.col("n") * FREQUENT > characters).orderBy("window").toArrow()
    # The last entry is no window; it stands for all that are not frequent.
    names = np.append(top.column("window").to_numpy(), np.iinfo(np.int64).max)
    shared = urls.sparkSession.sparkContext.broadcast((names, np.append(top.column("gain").to_numpy(), 0)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, gain = shared.value
        for batch in batches:
            for part in blocks(batch, "url"):
                window, offsets = windows(part.column("url"))
                at = np.searchsorted(names, window)
                frequent = names[at] == window
                sums = np.append(0, np.cumsum(np.where(frequent, gain[at], 0)))
                rare = np.append(0, np.cumsum(~frequent))[offsets].astype(np.int32)
                yield pa.record_batch(
                    {
                        "id": part.column("id"),
                        "characters": np.diff(offsets).astype(np.int64),
                        "frequent": np.diff(sums[offsets]),
                        "rare": pa.ListArray.from_arrays(rare, window[~frequent]),
                    }
                )

    found = written(urls.select("id", "url").mapInArrow(add, "id bigint, characters bigint, frequent bigint, rare array<bigint>"), "url-windows")
    rare = found.select("id", F.explode("rare").alias("window")).join(gains, "window").groupBy("id").agg(F.sum("gain").alias("gain"))
    total = F.col("frequent") + F.coalesce("gain", F.lit(0))
    sums = found.drop("rare").join(rare, "id", "left").select("id", (total / UNIT / F.greatest("characters", F.lit(1))).alias("difference"))
    return urls.join(sums, "id")


def calibrated_cut(scored: DataFrame) -> float:
    """The difference that tells `scored` (accepted, difference) apart with the least mean error rate."""
    edges = np.linspace(-10, 10, STEPS)
    step = F.width_bucket("difference", F.lit(-10.0), F.lit(10.0), F.lit(STEPS - 1))
    errors = np.zeros((2, STEPS + 1))
    for accepted, at, n in scored.groupBy("accepted", step.alias("step")).count().collect():
        errors[int(accepted), at] = n
    share = errors.cumsum(axis=1) / np.maximum(errors.sum(axis=1, keepdims=True), 1)
    wrong = (1 - share[0] + share[1])[:STEPS]  # rejected ones above the cut, accepted ones below it
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    return float(edges[best[len(best) // 2]]) if errors.any() else 0.0


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """page_id, url, host, path, rule (NULL if none fits), verdict (allow or block) and
    difference (above the cut: accepted) for every row of `pages` (page_id, url)."""
    urls = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules))
    urls = urls.select("page_id", "url", "host", "path", "matched.rule", F.col("matched.verdict").alias("ruled"))
    urls = written(urls.withColumn("id", F.monotonically_increasing_id()), "urls")

    accepted = F.col("ruled") == "allow"
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    counted = written(count_windows(urls.select("url", F.when(~held_out, accepted).alias("accepted"))), "windows")
    characters, *examples = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "rejected", "accepted"))).first()
    if not all(examples):
        judged = urls.withColumn("difference", F.lit(None).cast("double"))
        method = F.lit("allow")
    else:
        judged = written(with_difference(urls, written(window_gains(counted), "gains"), characters), "differences")
        cut = calibrated_cut(judged.where(held_out & F.col("ruled").isNotNull()).select(accepted.alias("accepted"), "difference"))
        method = F.when(F.col("url").isNotNull() & (F.col("difference") < cut), "block").otherwise("allow")
    return judged.select("page_id", "url", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"), "difference")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page in `folder`."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet")).drop("url")
