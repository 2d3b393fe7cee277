"""Judge URLs by host rules, and the rest by character language models.

URLs that a rule accepts or rejects train two variable-order Markov models.
A character is predicted from the longest context seen, smoothed with ever
shorter ones by the Witten-Bell weights.  A URL's score is the mean log
ratio of both models for each character; the bound that separates best on
labelled URLs left out of the training decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.llm.tables import read_table, stored
from thermowire.llm.text import lower_ascii, small_enough

#: Characters of context at most.
ORDER = 4
#: Characters that the shortest model takes for equally likely.
ALPHABET = 256
#: One in so many labelled URLs calibrates the bound and trains nothing.
HELD_OUT = 5
#: Steps in which the bound is looked for, for each unit of score.
STEPS = 100

#: Verdict and rule: host and path prefix.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def host_of(url: Column) -> Column:
    """Host in lower case: between the first ``://`` and ``/``, ``?``, ``#`` or the end; else empty."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, prefix = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + prefix)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, name).otherwise(verdict)
    return rule, verdict


def _grams(urls: DataFrame, order: int) -> DataFrame:
    """Each character of ``address`` with the ``order`` characters before it; the end counts as one."""
    padded = F.concat(F.lit("\n" * order), "address", F.lit("\n"))
    at = F.sequence(F.lit(1), F.length("address") + 1)
    return urls.select("*", padded.alias("padded"), F.explode(at).alias("at")).select(
        *urls.columns, F.expr(f"substring(padded, at, {order + 1})").alias("gram")).drop("address")


def log_ratios(training: DataFrame, grams: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram`` and ``ratio``: log probability of its last character if accepted, less that if rejected.

    ``training``: ``gram`` and ``accepted``.
    """
    lengths = F.sequence(F.lit(0), F.lit(order))
    tails = F.explode(F.transform(lengths, lambda k: F.right("gram", k + 1))).alias("tail")
    yes, no = F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("n")))
    counts = stored(
        training.groupBy("gram", "accepted").agg(F.count(F.lit(1)).alias("n")).select("accepted", "n", tails)
        .groupBy("tail").agg(yes.alias("yes"), no.alias("no")), "url-grams")
    context = F.expr("left(tail, length(tail) - 1)")
    contexts = counts.groupBy(context.alias("context")).agg(
        F.sum("yes").alias("all_yes"), F.count_if(F.col("yes") > 0).alias("kinds_yes"),
        F.sum("no").alias("all_no"), F.count_if(F.col("no") > 0).alias("kinds_no"))
    wanted = grams.select("gram").distinct().select("gram", tails).withColumn("context", context)
    figures = ["yes", "no", "all_yes", "kinds_yes", "all_no", "kinds_no"]
    known = wanted.join(small_enough(contexts), "context").join(small_enough(counts), "tail", "left").select(
        "gram", F.struct(F.length("tail").alias("length"), *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in figures]).alias("step"))

    def chance(kind: str) -> Column:
        def longer(shorter: Column, step: Column) -> Column:
            total, kinds = step[f"all_{kind}"], step[f"kinds_{kind}"]
            return F.when(total > 0, (step[kind] + kinds * shorter) / (total + kinds)).otherwise(shorter)

        return F.aggregate("steps", F.lit(1.0 / ALPHABET), longer)

    steps = known.groupBy("gram").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    return steps.select("gram", (F.log(chance("yes")) - F.log(chance("no"))).alias("ratio"))


def _best_bound(scored: DataFrame) -> float:
    """The score that parts accepted from rejected URLs with the fewest errors in both shares together; 0 without both."""
    bins = scored.groupBy(F.floor(F.col("score") * STEPS).alias("bin")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    # Scores are bounded by the smallest chance, so there are a few thousand bins at any size of input.
    rows = sorted(bins.collect())
    yes, no = sum(r["yes"] for r in rows), sum(r["no"] for r in rows)
    if not yes or not no:
        return 0.0
    best, below_yes, below_no, lowest = [], 0, 0, rows[0]["bin"]
    for row in rows:
        bound = min(max(0, lowest), row["bin"])  # of all bounds that part these scores alike, the nearest to even chances
        best.append((below_yes / yes - below_no / no, abs(bound), bound / STEPS))
        below_yes, below_no, lowest = below_yes + row["yes"], below_no + row["no"], row["bin"] + 1
    return min(best)[2]


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, order: int = ORDER) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages`` (``page_id``, ``url``; more columns are ignored).

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that
    fits, else the models'.  ``score`` is the models' mean log ratio, higher
    for URLs like accepted ones.  They read the whole URL, with its query and
    fragment.  A null url, or one without ``://``, has an empty host and path;
    the models judge what text there is.  If no URL meets
    a rule of either kind, the models tell nothing and the rest is allowed.
    """
    url = F.col("url").cast("string")
    address = lower_ascii(F.coalesce(url, F.lit("")))
    hosts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address.alias("address"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    urls = stored(hosts.select("*", rule.alias("rule"), verdict.alias("by_rule"), F.monotonically_increasing_id().alias("row")), "urls")
    addresses = urls.select(
        "row", (F.col("by_rule") == "allow").alias("accepted"), "address")
    held_out = F.pmod(F.xxhash64("address"), F.lit(HELD_OUT)) == 0
    training = _grams(addresses.where(F.col("accepted").isNotNull() & ~held_out).select("accepted", "address"), order)
    grams = _grams(addresses.select("row", "address"), order)
    ratios = stored(log_ratios(training, grams, order), "url-ratios")
    scores = stored(grams.join(small_enough(ratios), "gram", "left").groupBy("row").agg(
        F.round(F.coalesce(F.avg(F.coalesce("ratio", F.lit(0.0))), F.lit(0.0)), 9).alias("score")), "url-scores")
    bound = _best_bound(addresses.where(F.col("accepted").isNotNull() & held_out).join(scores, "row").select("accepted", "score"))
    return urls.join(scores, "row").select(
        "page_id", "host", "path", "rule",
        F.coalesce("by_rule", F.when(F.col("score") >= bound, "allow").otherwise("block")).alias("verdict"), "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
