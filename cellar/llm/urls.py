"""URL filter: fixed rules first, a character language model for the rest.

Two smoothed Markov models of variable order, one of URLs that the rules allow
and one of those they block, read each URL character by character, as it is
written.  A character depends on more and more of those before it, as long as
they have been seen often enough.  The mean difference of the models'
log-likelihoods is the URL's score.  The cut between allow and block is set
where it parts best a fifth of the ruled URLs that the models have not seen.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import saved

#: (host, path, verdict): a rule fits its host and all subdomains if the path starts with the rule's.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: How many characters before it a character may depend on, each step falling back on the one before.
CONTEXTS = (0, 1, 2, 4, 8, 16)
#: Times that ruled URLs must hold a context before it counts.
OFTEN = 3
#: Weight of the shorter context against one observation in the longer one.
SMOOTHING = 2.0
#: Chance of any character before one is seen.
UNSEEN_CHARACTER = 1 / 256
#: Grams that make up more than this share of all characters are joined by broadcast; there are fewer than its inverse.
FREQUENT = 1e-4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host in lower case, and the path; both empty without it."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one."""
    fits = [
        (((host == h) | host.endswith("." + h)) & path.startswith(p), h + p, verdict)
        for h, p, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*(F.when(c, rule) for c, rule, _ in fits)), F.coalesce(*(F.when(c, v) for c, _, v in fits))


def grams(url: Column) -> Column:
    """Every character of the URL with the longest context before it; ^ stands before the start."""
    size = CONTEXTS[-1]
    return F.regexp_extract_all(F.concat(F.lit("^" * size), url), F.lit(f"(?s)(?=(.{{{size + 1}}}))."), F.lit(1))


def gram_scores(counts: DataFrame) -> DataFrame:
    """(gram, n, score) from (gram, n, allow, block): log-probability of the last character, allow less block."""
    size, shorter = CONTEXTS[-1] + 1, None
    for context in CONTEXTS:
        seen = counts.groupBy(F.substring("gram", size - context, context + 1).alias("end")).agg(
            *(F.sum(c).alias(c) for c in ("n", "allow", "block"))
        ).withColumn("before", F.substring("end", 1, context))
        totals = seen.groupBy("before").agg(F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"))
        level = seen.join(totals, "before")
        if shorter is None:
            level = level.withColumns({f"p_{c}": F.lit(UNSEEN_CHARACTER) for c in ("allow", "block")})
        else:
            level = level.withColumn("shorter", F.substring("end", context - last + 1, last + 1)).join(shorter, "shorter")
        often = F.col("all_allow") + F.col("all_block") >= OFTEN
        chances = [
            F.when(often, (F.col(c) + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"all_{c}") + SMOOTHING))
            .otherwise(F.col(f"p_{c}")).alias(f"p_{c}")
            for c in ("allow", "block")
        ]
        shorter, last = level.select(F.col("end").alias("shorter"), "n", *chances), context
        if context < CONTEXTS[-1]:
            shorter = shorter.drop("n")
    return shorter.select(F.col("shorter").alias("gram"), "n", (F.log("p_allow") - F.log("p_block")).alias("score"))


def mean_scores(urls: DataFrame, scores: DataFrame) -> DataFrame:
    """(row, score) for (row, url): the mean score of the URL's characters; rows with an empty URL are left out.

    Nearly all URLs start alike, so the most frequent grams are looked up
    where the URLs lie and only the others are shuffled.
    """
    characters = urls.select("row", F.explode(grams(F.col("url"))).alias("gram"))
    frequent = F.col("n") > FREQUENT * (scores.agg(F.sum("n")).first()[0] or 0)
    common = F.broadcast(scores.filter(frequent).select("gram", "score"))
    rare = characters.join(common, "gram", "left_anti").join(scores.filter(~frequent).select("gram", "score"), "gram")
    parts = [
        part.groupBy("row").agg(F.sum("score").alias("total"), F.count("*").alias("n"))
        for part in (characters.join(common, "gram"), rare)
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("row").agg((F.sum("total") / F.sum("n")).alias("score"))


def best_cut(ruled: DataFrame) -> float:
    """The score from which to allow, by balanced accuracy over (score, verdict).

    Scores are counted in steps of 0.01; they lie within the logarithm of the
    smoothed chances, so there are a few thousand steps however many URLs.
    """
    steps = ruled.groupBy(F.round(F.col("score") * 100).cast("int").alias("step")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")
    ).orderBy("step").collect()
    allow, block = sum(r.allow for r in steps), sum(r.block for r in steps)
    if not allow or not block:
        return 0.0
    best, cut, below_allow, below_block = -1.0, 0.0, 0, 0
    for row in steps:
        right = (allow - below_allow) / allow + below_block / block
        if right > best:
            best, cut = right, (row.step - 0.5) / 100
        below_allow, below_block = below_allow + row.allow, below_block + row.block
    return cut


def filter_urls(
    pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, score.

    ``rule`` is the longest that fits, else null.  A null or empty URL has an
    empty host and path and score 0.  If the rules allow or block none of the
    URLs, the cut is 0.  Repeated rows are judged one by one, and count each
    time in the models; an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    read = saved(
        pages.select(F.col(id_col).alias("page_id"), F.coalesce(url_col, F.lit("")).alias("url"))
        .withColumns({"host": host, "path": path}).withColumns({"rule": rule, "verdict": verdict})
        .withColumns({"unseen": F.pmod(F.xxhash64("url"), F.lit(5)) == 0, "row": F.monotonically_increasing_id()})
    )
    learn = [F.count_if((F.col("verdict") == v) & ~F.col("unseen")).alias(v) for v in ("allow", "block")]
    counts = saved(
        read.select("verdict", "unseen", F.explode(grams(F.col("url"))).alias("gram"))
        .groupBy("gram").agg(F.count("*").alias("n"), *learn)
    )
    scores = mean_scores(read.select("row", "url"), saved(gram_scores(counts)))
    judged = saved(
        read.drop("url").join(scores, "row", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    )
    cut = best_cut(judged.filter("verdict is not null and unseen"))
    by_model = F.when(F.col("score") >= cut, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")
