"""Verdicts on page addresses: an editor's rules first, gradient-boosted trees for the rest.

A rule is a host and the beginning of a path; it fits the host and all hosts below it, and the
longest rule that fits decides. The addresses that rules decide are also the labelled examples: the
trees learn from their length, depth, digits, entropy and parameters how editors judge, and extend that
to addresses that no rule names. Length, digits and entropy are also measured against other addresses of the
same suffix (``com``, ``org``).

Trees would soon know the few sites that rules name and judge whole sites by a rule for one path. So the features
leave out the host, and the statistics of suffixes cover all addresses and know no verdicts. Everything is a
DataFrame expression or runs in Spark's own machine-learning library.

Defined results: a NULL address, or one without ``://``, has an empty host and path; repeated rows get
the same verdict; an empty table gives an empty table; where the rules decide no address, or all
alike, there is nothing to learn from and the rest is allowed.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import stored

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
PER_CLASS = 10_000
COMPARED = ("length", "digit_ratio", "entropy")  # measured against the suffix
FEATURES = (
    "length",
    "depth",
    "digit_ratio",
    "entropy",
    "parameters",
    *(f"suffix_{f}" for f in COMPARED),
)


def address_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased) and path of an address, and all that follows the host."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(_url, locate('://', _url) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.regexp_replace(rest, "^[^/?#]*", "")


def deciding_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest fitting rule as a struct of its size, text and verdict; NULL where none fits."""
    fitting = []
    for verdict, rule in rules:
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(f"/{rule_path}"))
        found = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting.append(F.when(fits, found))
    return F.array_max(F.array(*fitting))


def with_lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features that an address alone shows after its host, and its ``_suffix``: the last label of the host."""
    count = lambda text, c: F.length(text) - F.length(F.replace(text, F.lit(c)))
    url = F.col("_tail")
    size = F.greatest(F.length(url), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c))) / size)
    values = {
        "length": F.length(url),
        "depth": count(F.col("_path"), "/"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": count(url, "="),
    }
    return urls.withColumns({f"_{k}": v.cast("double") for k, v in values.items()} | {"_suffix": F.substring_index("_host", ".", -1)})


def suffix_statistics(urls: DataFrame) -> DataFrame:
    """Mean and spread of the compared features over all addresses of each suffix."""
    return urls.groupBy("_suffix").agg(*[f(f"_{c}").alias(f"_{c}_{name}") for c in COMPARED for name, f in (("mean", F.mean), ("spread", F.stddev_pop))])


def with_suffix_statistics(urls: DataFrame, by_suffix: DataFrame) -> DataFrame:
    """Adds by how many standard deviations an address differs from the others of its suffix; 0 where all are alike.

    Whole halves of a deviation, since exact values would tell the suffixes apart.
    """
    steps = lambda c: F.round((F.col(f"_{c}") - F.col(f"_{c}_mean")) / F.col(f"_{c}_spread") * 2) / 2
    away = lambda c: F.when(F.col(f"_{c}_spread") > 1e-9, steps(c)).otherwise(0.0)
    return urls.join(by_suffix, "_suffix").withColumns({f"_suffix_{c}": away(c) for c in COMPARED})


def fit_trees(labelled: DataFrame) -> GBTClassificationModel:
    """Gradient-boosted trees for ``_blocked`` from the features of labelled addresses."""
    return GBTClassifier(featuresCol="_features", labelCol="_blocked", maxIter=20, maxDepth=4, seed=1).fit(labelled)


def judge_urls(
    pages: DataFrame, url: str = "url", keep: list[str] | None = None, rules: tuple[tuple[str, str], ...] = RULES, per_class: int = PER_CLASS
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` if any, and the ``verdict``.

    The trees are fitted to at most ``per_class`` blocked and as many allowed addresses, picked by
    their hashes; the statistics of suffixes are those of all addresses. Columns of the same names as the new ones are replaced.
    """
    new = {"host", "path", "rule", "verdict"}
    keep = [c for c in (pages.columns if keep is None else keep) if c.lower() not in new]
    urls = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_row"), F.col(f"`{url}`").cast("string").alias("_url"))
    host, path, tail = address_parts(F.col("_url"))
    urls = urls.withColumns({"_host": host, "_path": path, "_tail": tail})
    urls = with_lexical_features(urls.withColumn("_rule", deciding_rule(F.col("_host"), F.col("_path"), rules)))
    decided = urls.where("_rule is not null").drop("_row", "_path")
    classes = [
        decided.where(F.col("_rule.verdict") == v).orderBy(F.xxhash64("_url"), "_url").limit(per_class).withColumn("_blocked", F.lit(b))
        for v, b in (("block", 1.0), ("allow", 0.0))
    ]
    labelled = stored(classes[0].unionByName(classes[1]).coalesce(1), "labelled-urls")
    answer = lambda verdict: [F.col("_row.*"), F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", verdict).alias("verdict")]
    if labelled.select("_blocked").distinct().count() < 2:
        return urls.select(*answer(F.lit("allow")))
    vectors = VectorAssembler(inputCols=[f"_{f}" for f in FEATURES], outputCol="_features")
    by_suffix = stored(suffix_statistics(urls), "url-suffixes")
    model = fit_trees(vectors.transform(with_suffix_statistics(labelled, by_suffix)).select("_features", "_blocked"))
    judged = model.transform(vectors.transform(with_suffix_statistics(urls, by_suffix)))
    return judged.select(*answer(F.when(F.col("prediction") == 1, "block").otherwise("allow")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the address of every page under ``root``."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), keep=["page_id"])
