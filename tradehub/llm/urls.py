"""URL filter: rules for known sites, and a character language-model ratio for the rest.

URLs that a rule accepts or rejects train two smoothed variable-order Markov models of characters.  Any other URL is
judged by the difference of its log-likelihoods under the two models per character, against a threshold
calibrated on the URLs with a rule.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradehub.llm.tables import written
from tradehub.sources.tables import table

ORDER = 4             # characters in the longest n-gram: three of context and the next one
PRIOR = 2.0           # weight of the next shorter context, in observations
ALPHABET = 64         # characters the shortest context spreads its prior over


@dataclass(frozen=True)
class UrlRule:
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
         UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for a null or for text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    pattern = "://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, null where none does."""
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ranked]
    return F.coalesce(*fits)


def ngrams(text: Column) -> Column:
    """All n-grams of ORDER characters, the text padded in front so that each character ends one."""
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), text, F.lit("\x03"))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))


def log_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): log-probability of a gram's last character after accepted minus after rejected contexts.

    ``grams`` has (gram, allow, block) counts.  Each context's estimate leans on the next shorter context's by PRIOR
    observations, so that rare contexts fall back on shorter ones.
    """
    out = grams
    for size in range(2, ORDER + 1):
        ending = F.substring("gram", ORDER - size + 1, size)
        sums = grams.groupBy(ending.alias(f"end{size}")).agg(
            F.sum("allow").alias(f"allow{size}"), F.sum("block").alias(f"block{size}"))
        contexts = grams.groupBy(F.substring("gram", ORDER - size + 1, size - 1).alias(f"context{size}")).agg(
            F.sum("allow").alias(f"all_allow{size}"), F.sum("block").alias(f"all_block{size}"))
        out = (out.withColumns({f"end{size}": ending, f"context{size}": F.substring("gram", ORDER - size + 1, size - 1)})
               .join(sums, f"end{size}").join(contexts, f"context{size}"))
    chance = {kind: F.lit(1.0 / ALPHABET) for kind in ("allow", "block")}
    for size in range(2, ORDER + 1):
        chance = {kind: (F.col(f"{kind}{size}") + PRIOR * shorter) / (F.col(f"all_{kind}{size}") + PRIOR)
                  for kind, shorter in chance.items()}
    return out.select("gram", (F.log(chance["allow"]) - F.log(chance["block"])).alias("ratio"))


def threshold(scored: DataFrame) -> float:
    """Between the mean scores of accepted and rejected URLs, nearer to the class that varies less.

    Without both classes there is nothing to calibrate on, and every URL is accepted.
    """
    n = F.col("urls")
    sums = scored.where("verdict is not null").groupBy("verdict").agg(
        F.sum(n).alias("n"), F.sum(n * F.col("score")).alias("s"), F.sum(n * F.col("score") ** 2).alias("ss")).collect()
    stats = {r["verdict"]: (r["s"] / r["n"], math.sqrt(max(r["ss"] / r["n"] - (r["s"] / r["n"]) ** 2, 0)) + 1e-9)
             for r in sums}
    if len(stats) < 2:
        return -math.inf
    (allow, allow_sd), (block, block_sd) = stats["allow"], stats["block"]
    return (allow * block_sd + block * allow_sd) / (allow_sd + block_sd)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page, from its ``url``.

    Equal URLs are scored once.  Empty and null URLs have no characters that speak for or against them; their score is 0.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = parts.groupBy("host", "path").agg(F.count("*").alias("urls"))
    urls = written(urls.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
                   .select("host", "path", "urls", "fit.rule", "fit.verdict"), "urls")
    seen = urls.select("*", F.explode(ngrams(F.concat("host", "path"))).alias("gram"))
    weight = lambda kind: F.sum(F.when(F.col("verdict") == kind, F.col("urls")).otherwise(0)).alias(kind)
    grams = written(seen.groupBy("gram").agg(weight("allow"), weight("block")), "url-ngrams")
    ratios = written(log_ratios(grams), "url-ratios")
    scored = written(seen.join(ratios, "gram").groupBy("host", "path", "urls", "rule", "verdict")
                     .agg(F.avg("ratio").alias("score")), "url-scores")
    judged = F.when(F.col("score") >= threshold(scored), "allow").otherwise("block")
    known = F.length(F.concat("host", "path")) > 0
    verdicts = scored.select("host", "path", "rule", F.coalesce("verdict", F.when(known, judged).otherwise("allow"))
                             .alias("verdict"))
    return parts.join(verdicts, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every web page by its URL."""
    return judge_urls(table(spark, data_dir, "pages"))
