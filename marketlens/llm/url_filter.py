"""Filtering web addresses by rules and by character language models.

Two smoothed Markov models of variable order are counted over whole addresses: one over those
that contain a blocked term as a word, one over the others. An address is blocked when it is
likelier, per character, under the first model by more than a margin. Hosts are dealt into
folds, and the others' model leaves out the fold of the host it scores, so no host vouches for
itself. The margin is calibrated on these scores: at most ACCEPTED_LOST of the addresses
without a blocked term fall, but for those that score at least half as high as the usual
listed one. The terms only choose the samples; the models decide. Explicit rules go first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import corpus_table

# Host and path of each rule, and its verdict; the longest that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
         "org/fr/": "allow"}
# Terms that mark an address as a sample of what is to be rejected.
BLOCKED_TERMS = ("adult", "bet", "casino", "gambl", "phish", "pills", "poker", "porn", "spam",
                 "viagra", "warez", "xxx")
# Characters of context, the weight of the shorter context's estimate, and how many different
# characters are assumed.
ORDER, BACK_OFF, ALPHABET = 4, 2.0, 64
ACCEPTED_LOST = 0.002
# Parts of the hosts that are left out of the models in turn.
FOLDS = 8
_SIDES = ("rejected", "accepted")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of an address; both are empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = lambda i: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), upper, upper.lower()), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host, or a domain above it, whose path begins the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(texts: DataFrame) -> DataFrame:
    """Every character of each text with its contexts of 0 to ORDER characters."""
    padded = F.concat(F.lit("^" * ORDER), F.col("text"))
    at = texts.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("text"))))
    return at.withColumn("order", F.explode(F.lit([*range(ORDER + 1)]))).select(
        *texts.columns, "at", "order",
        padded.substr(F.col("at") + ORDER - F.col("order"), F.col("order")).alias("context"),
        padded.substr(F.col("at") + ORDER, F.lit(1)).alias("char"))


def _counts(grams: DataFrame, held_out: tuple[str, ...]) -> DataFrame:
    """For each fold and gram in it, in how many hosts the gram (n) and its context (all, over all
    characters) occur; the fold itself is left out on the sides ``held_out``. Both sides are
    brought to the same total, as what is new to a larger sample would else count as unlikely
    there."""
    counts = grams.select("host", "fold", "listed", "order", "context", "char").distinct().groupBy(
        "fold", "order", "context", "char").agg(
        F.count_if("listed").alias("n_rejected"), F.count_if(~F.col("listed")).alias("n_accepted"))
    contexts = counts.groupBy("fold", "order", "context").agg(
        *(F.sum(f"n_{k}").alias(f"all_{k}") for k in _SIDES))

    def totals(df: DataFrame, name: str, *key: str) -> DataFrame:
        return df.withColumns({f"{name}_{k}": F.sum(f"{name}_{k}").over(Window.partitionBy(*key))
                               - (F.col(f"{name}_{k}") if k in held_out else 0) for k in _SIDES})

    contexts = totals(contexts, "all", "order", "context")
    share = contexts.where("order = 0").select("fold", F.when(
        F.col("all_accepted") > 0, F.col("all_rejected") / F.col("all_accepted")).otherwise(0).alias("share"))
    return totals(counts, "n", "order", "context", "char").join(
        contexts, ["fold", "order", "context"]).join(F.broadcast(share), "fold").withColumns(
        {c: F.col(c) * F.col("share") for c in ("n_accepted", "all_accepted")})


def _model(grams: DataFrame, held_out: tuple[str, ...]) -> DataFrame:
    """Per fold, the log of each gram's probability under the rejected model over that under
    the other."""
    counts = _counts(grams, held_out)
    shorter = model = None
    for order in range(ORDER + 1):
        level = counts.where(F.col("order") == order)
        if shorter is None:
            level = level.withColumns({f"p_{k}": F.lit(1 / ALPHABET) for k in _SIDES})
        else:
            level = level.withColumn("tail", F.expr("substring(context, 2)")).join(
                shorter.select("fold", F.col("context").alias("tail"), "char", "p_rejected", "p_accepted"),
                ["fold", "tail", "char"])
        shorter = level.select("fold", "context", "char", *(
            ((F.col(f"n_{k}") + BACK_OFF * F.col(f"p_{k}")) / (F.col(f"all_{k}") + BACK_OFF))
            .alias(f"p_{k}") for k in _SIDES))
        model = shorter if order == ORDER else model
    return model.select("fold", "context", "char",
                        F.log(F.col("p_rejected") / F.col("p_accepted")).alias("ratio"))


def _address(host: Column, path: Column) -> Column:
    """What the models read of an address: page numbers are alike to them."""
    return F.concat(host, F.regexp_replace(F.lower(path), "[0-9]", "0"))


def _named(text: Column, terms: tuple[str, ...]) -> Column:
    """Whether a word of the address is a blocked term. Longer terms may also begin the word, as
    in "gambling", but "bet" isn't meant by "better"."""
    words = "|".join(term if len(term) > 4 else f"{term}s?(?![a-z])" for term in terms)
    return text.rlike(f"(?<![a-z])({words})") if terms else F.lit(False)


def score_addresses(addresses: DataFrame, blocked_terms: tuple[str, ...] = BLOCKED_TERMS,
                    held_out: tuple[str, ...] = ("accepted",)) -> DataFrame:
    """Per distinct address (host, text): its fold, whether it has a blocked term (listed), and
    its score, the mean log ratio of its characters under the models; those of the sides
    ``held_out`` are counted without its fold."""
    texts = addresses.where("host <> ''").select("host", "text").distinct().withColumns({
        "fold": F.pmod(F.xxhash64("host"), F.lit(FOLDS)).cast("int"),
        "listed": _named(F.col("text"), blocked_terms)})
    grams = _grams(texts)
    scored = grams.where(F.col("order") == ORDER).join(_model(grams, held_out), ["fold", "context", "char"])
    return scored.groupBy("host", "text").agg(
        F.first("fold").alias("fold"), F.first("listed").alias("listed"),
        F.avg("ratio").alias("score"))


def _margin(scores: DataFrame) -> DataFrame:
    """One row: whether any address is listed, and the margin."""
    others, listed = (F.percentile_approx(F.when(F.col("listed") == side, F.col("score")), share, 10_000)
                      for side, share in ((False, 1 - ACCEPTED_LOST), (True, 0.5)))
    return scores.agg(F.max("listed").alias("any"), F.greatest(
        F.lit(0.0), F.least(others, listed / 2)).alias("margin"))


def held_out_accuracy(pages: DataFrame, url: str = "url",
                      blocked_terms: tuple[str, ...] = BLOCKED_TERMS) -> DataFrame:
    """How many addresses with (listed) and without a blocked term the models block, on hosts
    that neither the models nor the margin have seen: the margin is that of the other half."""
    host, path = split_url(F.col(url))
    scores = score_addresses(pages.select(host.alias("host"), _address(host, path).alias("text")),
                             blocked_terms, held_out=_SIDES)
    return scores.where("fold % 2 = 1").crossJoin(F.broadcast(_margin(scores.where("fold % 2 = 0")))).groupBy(
        "listed").agg(F.count("*").alias("n"), F.count_if(F.col("score") > F.col("margin")).alias("n_blocked"))


def judge_urls(pages: DataFrame, url: str = "url", rules: dict[str, str] | None = None,
               blocked_terms: tuple[str, ...] = BLOCKED_TERMS) -> DataFrame:
    """Add host, path, rule (the deciding one or null), score and verdict (allow or block).

    Columns of these names are replaced. An address without a host has no score and is
    allowed, and so is every address without a rule if none has a blocked term.
    """
    rules = RULES if rules is None else rules
    host, path = split_url(F.col(url))
    judged = pages.drop("host", "path", "rule", "score", "verdict").withColumns(
        {"host": host, "path": path})
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("_text", _address(F.col("host"), F.col("path")))
    scores = score_addresses(judged.select("host", F.col("_text").alias("text")), blocked_terms)
    rejected = scores.crossJoin(F.broadcast(_margin(scores))).select(  # one row
        "host", F.col("text").alias("_text"), "score",
        (F.col("any") & (F.col("score") > F.col("margin"))).alias("rejected"))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    return judged.join(rejected, ["host", "_text"], "left").withColumn("verdict", F.coalesce(
        by_rule, F.when(F.col("rejected"), "block").otherwise("allow"))).drop("rejected", "_text")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(corpus_table(spark, data_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score")
