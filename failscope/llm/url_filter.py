"""Allow or block page addresses: listed rules first, then learned path templates.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules as (verdict, host and path prefix).
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host between the first ``://`` and the path, A-Z lower-cased; empty for null or other text."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty for null or text without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct<rule, verdict>, or null.

    A rule fits its host and every subdomain, for paths that begin with its path.
    """
    kind = "struct<rule:string,verdict:string>"
    found = F.lit(None).cast(kind)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _fixed_segments(urls: DataFrame, min_share: float, min_count: int) -> DataFrame:
    """Per host, the segments common enough at their depth to stay literal.

    Everything else at that depth is variable. A share of at least
    ``min_share`` bounds the list to ``1 / min_share`` entries a depth.
    """
    at = urls.select("_host", F.posexplode("_segments").alias("_depth", "_segment"))
    counts = at.groupBy("_host", "_depth", "_segment").agg(F.count("*").alias("_n"))
    totals = counts.groupBy("_host", "_depth").agg(F.sum("_n").alias("_all"))
    common = (counts.where((F.col("_n") >= min_count) & ~F.col("_segment").rlike("[0-9]"))
              .join(totals, ["_host", "_depth"]).where(F.col("_n") >= min_share * F.col("_all")))
    return common.groupBy("_host").agg(F.collect_set(F.concat_ws(":", "_depth", "_segment")).alias("_fixed"))


def _pooled(own: DataFrame, strength: float, z: float) -> DataFrame:
    """Block share of each branch, given its parent's in ``_above``.

    A branch whose labels do not differ significantly from the parent's share
    is merged with its similar siblings into the parent's figure; one that
    differs keeps its own share, smoothed towards the parent's.
    """
    share = F.col("_blocked") / F.greatest("_labelled", F.lit(1))
    spread = F.sqrt(F.greatest(F.col("_above") * (1 - F.col("_above")), F.lit(0.01)) / F.greatest("_labelled", F.lit(1)))
    differs = (F.col("_labelled") > 0) & (F.abs(share - F.col("_above")) > z * spread)
    smooth = (F.col("_blocked") + strength * F.col("_above")) / (F.col("_labelled") + strength)
    return own.withColumn("_share", F.when(differs, smooth).otherwise(F.col("_above"))).drop("_above")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url: str = "url", min_share: float = 0.05,
               min_count: int = 3, strength: float = 4.0, z: float = 2.0, reject_at: float = 0.6) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    Addresses that a rule decides are the labelled examples. Per host, path
    segments that vary become wildcards, so the addresses form a tree of
    domain, host and path template. Block shares flow down that tree
    (see ``_pooled``), and a template whose smoothed share reaches
    ``reject_at`` is rejected. Addresses whose templates have no labels take
    the share of the host, then of the domain, then of all.

    Null addresses count as empty; repeated rows are judged alike; columns of
    ``pages`` with the output's names are replaced.
    """
    names = {"host", "path", "rule", "verdict"}
    kept = [c for c in pages.columns if c.lower() not in names]
    words = F.filter(F.split("_path", "/"), lambda s: s != "")
    rows = (pages.select(*[F.col(f"`{c}`") for c in kept], host_of(F.col(url)).alias("_host"), path_of(F.col(url)).alias("_path"))
            .withColumn("_found", matching_rule(F.col("_host"), F.col("_path"), rules))
            .withColumn("_segments", words))
    fixed = _fixed_segments(rows.select("_host", "_segments"), min_share, min_count)

    def templated(df: DataFrame) -> DataFrame:
        literal = lambda s, i: F.array_contains("_fixed", F.concat_ws(":", i, s))
        shape = F.transform("_segments", lambda s, i: F.when(literal(s, i), s).otherwise("*"))
        return (df.join(fixed, "_host", "left")
                .withColumn("_template", F.coalesce(F.concat_ws("/", shape), F.lit("")))
                .withColumn("_domain", F.substring_index("_host", ".", -2)).drop("_fixed"))

    counted = (templated(rows.select("_host", "_segments", "_found")).groupBy("_domain", "_host", "_template")
               .agg(F.count("_found").alias("_labelled"),
                    F.count_if(F.col("_found.verdict") == "block").alias("_blocked")))
    total = lambda df, *keys: df.groupBy(*keys).agg(F.sum("_labelled").alias("_labelled"), F.sum("_blocked").alias("_blocked"))
    hosts = total(counted, "_domain", "_host")
    domains = total(hosts, "_domain")
    everything = total(domains).select(((F.coalesce("_blocked", F.lit(0)) + 1) / (F.coalesce("_labelled", F.lit(0)) + 2)).alias("_above"))
    of_domain = _pooled(domains.withColumn("_above", everything.scalar()), strength, z)
    of_host = _pooled(hosts.join(of_domain.select("_domain", F.col("_share").alias("_above")), "_domain"), strength, z)
    of_template = _pooled(counted.join(of_host.select("_host", F.col("_share").alias("_above")), "_host"), strength, z)
    learned = of_template.select("_host", "_template", "_share")
    judged = templated(rows).join(learned, ["_host", "_template"], "left")
    own = F.when(F.col("_share") >= reject_at, "block").otherwise("allow")
    return judged.select(
        *[F.col(f"`{c}`") for c in kept], F.col("_host").alias("host"), F.col("_path").alias("path"),
        F.col("_found.rule").alias("rule"), F.coalesce("_found.verdict", own).alias("verdict"),
        F.col("_template").alias("template"), F.round("_share", 6).alias("blocked_share"))
