"""URL filter: allow and block rules, and a character language model for URLs that no rule fits.

Two smoothed variable-order Markov models are trained, one on URLs that the
rules allow and one on those they block. A URL is judged by the difference of
its log-likelihoods under both, per character, against a threshold calibrated
on ruled URLs that were held out of training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.rows import ascii_lower, cut, read_table


@dataclass(frozen=True)
class Rule:
    """Fits a host and all its subdomains if the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Characters of context that the models look at, at most.
MAX_ORDER = 4

# One ruled URL in HOLD_OUT calibrates the threshold instead of training.
HOLD_OUT = 5
SCORE_STEPS = 100

ALLOW, BLOCK = "allow", "block"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty if the URL is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return ascii_lower(host), path


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; null if none does."""
    names, verdicts = [], []
    for rule in sorted(rules, key=lambda r: -len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        names.append(F.when(fits, F.lit(rule.name)))
        verdicts.append(F.when(fits, F.lit(rule.verdict)))
    return F.coalesce(*names), F.coalesce(*verdicts)


def _characters(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character of ``host || path`` and its end: the ``gram`` of full context plus the character."""
    text = F.concat(F.lit("\x02" * MAX_ORDER), "host", "path", F.lit("\x03"))
    starts = F.sequence(F.lit(1), F.char_length(text) - MAX_ORDER)
    return urls.select(*keep, F.explode(F.transform(starts, lambda i: F.substring(text, i, F.lit(MAX_ORDER + 1)))).alias("gram"))


def train_url_model(urls: DataFrame) -> DataFrame:
    """Log-likelihood ratios, (gram, unseen, ratio), from rows (host, path, verdict).
    A gram is a context of up to ``MAX_ORDER`` characters and the next one.
    Each order is smoothed with the next lower one, weighted by the number of
    different characters seen after the context (Witten-Bell); the lowest
    order is smoothed with a uniform distribution over 256 characters. Rows
    with ``unseen`` hold a context and the ratio of the weights with which the
    models fall back to the next shorter one, for a character that neither has
    seen there.
    """
    grams = _characters(urls, "verdict").groupBy("verdict", "gram").agg(F.count(F.lit(1)).alias("n"))
    counts = cut(grams.groupBy("gram").pivot("verdict", [ALLOW, BLOCK]).agg(F.sum("n")).na.fill(0))
    model, lower = None, None
    for order in range(MAX_ORDER + 1):
        ends = F.substring("gram", -(order + 1), order + 1)
        level = counts.groupBy(ends.alias("gram")).agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK))
        level = level.withColumn("context", F.substring("gram", 1, order))
        sums = level.groupBy("context").agg(
            *[F.sum(side).alias(f"n_{side}") for side in (ALLOW, BLOCK)],
            *[F.count_if(F.col(side) > 0).alias(f"t_{side}") for side in (ALLOW, BLOCK)],
        )
        level = level.join(sums, "context").withColumn("shorter", F.substring("gram", 2, order))
        if lower is None:
            level = level.withColumns({f"q_{side}": F.lit(1 / 256) for side in (ALLOW, BLOCK)})
        else:
            level = level.join(lower.select(F.col("gram").alias("shorter"), *[F.col(f"p_{s}").alias(f"q_{s}") for s in (ALLOW, BLOCK)]), "shorter")
        smoothed, weights = {}, []
        for side in (ALLOW, BLOCK):
            n, kinds, base = F.col(f"n_{side}"), F.col(f"t_{side}"), F.col(f"q_{side}")
            smoothed[f"p_{side}"] = F.when(n > 0, (F.col(side) + kinds * base) / (n + kinds)).otherwise(base)
            weights.append(F.when(n > 0, kinds / (n + kinds)).otherwise(1.0))
        lower = cut(level.withColumns(smoothed).select("gram", "p_allow", "p_block"))
        seen = lower.select("gram", F.lit(False).alias("unseen"), F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))
        fallen = sums.select(F.col("context").alias("gram"), F.lit(True).alias("unseen"), F.log(weights[0] / weights[1]).alias("ratio"))
        model = seen.unionByName(fallen) if model is None else model.unionByName(seen).unionByName(fallen)
    return cut(model)


def score_urls(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Mean log-likelihood ratio per character, (host, path, score); above 0 resembles allowed URLs.

    A character counts with the longest context after which a model has seen
    it, and with the fallback weights of all longer contexts. The lookup is
    done once per different gram, not once per character.
    """
    grams = _characters(urls.select("host", "path").distinct(), "host", "path")
    distinct = grams.select("gram").distinct()
    context = F.substring("gram", 1, MAX_ORDER)
    parts = [F.struct(F.substring("gram", -k, k).alias("gram"), F.lit(False).alias("unseen")) for k in range(1, MAX_ORDER + 2)]
    parts += [F.struct((F.substring(context, -k, k) if k else F.lit("")).alias("gram"), F.lit(True).alias("unseen")) for k in range(MAX_ORDER + 1)]
    parts = distinct.select(F.col("gram").alias("full"), F.explode(F.array(*parts)).alias("part")).select("full", "part.*")
    # Single characters are in very many grams. There are no more of them than Unicode has, so that part of the model is broadcast.
    short = F.char_length("gram") < 2
    known = parts.where(short).join(F.broadcast(model.where(short)), ["gram", "unseen"])
    known = known.unionByName(parts.where(~short).join(model.where(~short), ["gram", "unseen"]))
    found = known.groupBy("full").agg(F.array_sort(F.collect_list(F.struct(F.char_length("gram").alias("size"), "unseen", "ratio"))).alias("parts"))
    longest = F.coalesce(F.array_max(F.transform(F.filter("parts", lambda p: ~p["unseen"]), lambda p: p["size"])), F.lit(0))
    counted = F.filter("parts", lambda p: F.when(p["unseen"], p["size"] >= F.col("longest")).otherwise(p["size"] == F.col("longest")))
    ratios = found.withColumn("longest", longest).select("full", F.aggregate(counted, F.lit(0.0), lambda total, p: total + p["ratio"]).alias("ratio"))
    looked_up = grams.join(ratios, grams["gram"] == ratios["full"], "left")
    return looked_up.groupBy("host", "path").agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("score"))


def calibrate(scored: DataFrame) -> float:
    """The threshold with the fewest errors, averaged over both verdicts; 0 if one verdict has no rows.

    Scores are counted in steps of ``1 / SCORE_STEPS``, so the table that
    decides has a few hundred rows for any number of URLs.
    """
    step = F.round(F.col("score") * SCORE_STEPS).cast("int")
    counts = scored.groupBy(step.alias("step")).pivot("verdict", [ALLOW, BLOCK]).count().na.fill(0)
    sums = counts.agg(F.sum(ALLOW).alias("a"), F.sum(BLOCK).alias("b")).first()
    if not sums.a or not sums.b:
        return 0.0
    steps = counts.select(F.array_sort(F.collect_list(F.struct("step", ALLOW, BLOCK))).alias("rows"))

    def error(rows: Column, row: Column) -> Column:
        def over(side: str, below: bool) -> Column:
            part = F.filter(rows, lambda r: (r["step"] < row["step"]) if below else (r["step"] >= row["step"]))
            return F.aggregate(part, F.lit(0.0), lambda total, r: total + r[side])

        return over(ALLOW, True) / sums.a + over(BLOCK, False) / sums.b

    best = steps.select(
        F.array_min(F.transform("rows", lambda row: F.struct(error(F.col("rows"), row).alias("error"), F.abs(row["step"]), row["step"].alias("step"))))
    )
    return best.first()[0]["step"] / SCORE_STEPS - 0.5 / SCORE_STEPS


def judge_urls(urls: DataFrame, url_col: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` ('allow' or 'block') to every row.

    The longest fitting rule decides. URLs that no rule fits are blocked if
    their score lies below the calibrated threshold. The model learns from the
    ruled URLs of the same table; without any, every score is 0 and such URLs
    are allowed. A null URL, or one without ``://``, has an empty host and
    path and is judged like any other. Existing columns with the names above
    are replaced.
    """
    plain = urls.drop("host", "path", "rule", "score", "verdict")
    host, path = split_url(F.col(url_col))
    parsed = plain.withColumns({"host": host, "path": path})
    rule, ruling = longest_rule(F.col("host"), F.col("path"), rules)
    parsed = parsed.withColumns({"rule": rule, "_ruling": ruling})

    pages = cut(parsed.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.first("_ruling").alias("verdict")))
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(HOLD_OUT)) == 0
    ruled = pages.where(F.col("verdict").isNotNull())
    scores = cut(score_urls(pages, train_url_model(ruled.where(~held_out))))
    threshold = calibrate(scores.join(ruled.where(held_out), ["host", "path"]))

    judged = parsed.join(scores, ["host", "path"], "left")
    verdict = F.coalesce("_ruling", F.when(F.col("score") < threshold, F.lit(BLOCK)).otherwise(F.lit(ALLOW)))
    return judged.withColumn("verdict", verdict).drop("_ruling")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
