"""URL filter: written rules first, then logistic regression on hashed character n-grams.

The model learns from a small table of labelled URLs and sees the n-grams of host and path.
Everything runs as DataFrame expressions and Spark's own ML stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from citeweave.operators.frames import RoundStore

# Rules as host, path start and verdict; the longest that fits decides.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))

# Made-up URLs on names that are reserved for examples: hosts of unwanted and of ordinary sites.
BLOCKED = ("casino-royal", "online-casino", "free-bets", "bet-win", "poker-bonus", "slots-jackpot", "lottery-winner", "adult-video",
           "xxx-cams", "adult-dating", "hot-singles", "spam-mail", "spam-links", "link-farm", "click-farm", "ads-server", "ads-click",
           "track-pixel", "ad-tracker", "popup-ads", "free-prizes", "win-prizes", "cheap-pills", "pills-shop", "crack-keygen",
           "warez-free", "free-followers", "fast-loans", "payday-loans", "miracle-diet")
ALLOWED = ("news", "daily-news", "library", "university", "museum", "weather", "recipes", "garden", "history", "science", "physics",
           "chemistry", "travel", "railway", "city-council", "hospital", "school", "football-club", "orchestra", "theatre", "docs",
           "developer", "wiki", "archive", "photo-album", "bookshop", "cycling", "birdwatch", "astronomy", "language-lab")
# Each site appears under every prefix and ending, so that these tell nothing.
PREFIXES = ("", "www.", "blog.", "m.")
ENDINGS = ("example.com/en/12", "example.org/de/2020/item.html", "example.net/fr/345/", "example.org/es/7")
# Each site's name also stands in the path, on hosts that both kinds share.
SHARED_HOSTS = ("www.example.com", "news.example.org", "blog.example.net", "pages.example.org")
PATHS = ("/{}", "/{}/", "/en/{}/12", "/2020/{}.html")
ALLOWED_WEIGHT = 5.0      # most URLs are ordinary
N_GRAMS = (3, 4, 5)
BUCKETS = 2**15


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host with A-Z lower-cased and path, both empty for a url that is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(F.col(url), F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def _grams(column: str, mark: str) -> Column:
    """The column's character n-grams, bounded by spaces and marked with their part of the url."""
    padded = F.concat(F.lit(" "), column, F.lit(" "))
    return F.concat(*[F.when(F.length(padded) >= n, F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))),
        lambda k, n=n: F.concat(F.lit(mark), F.substring(padded, k, F.lit(n))))).otherwise(F.array().cast("array<string>"))
        for n in N_GRAMS])


def _with_grams(urls: DataFrame) -> DataFrame:
    host, path = host_and_path("url")
    return (urls.withColumn("host", host).withColumn("path", path)
            .withColumn("_grams", F.concat(_grams("host", "h"), _grams("path", "p"))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The training table: url, label (1 for unwanted) and weight."""
    sites = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(label).alias("label"), F.lit(weight).alias("weight"))
                      for names, label, weight in ((BLOCKED, 1.0, 1.0), (ALLOWED, 0.0, ALLOWED_WEIGHT)) for name in names])
    forms = ([f"https://{prefix}{{}}.{end}" for prefix in PREFIXES for end in ENDINGS]
             + [f"https://{host}{path}" for host in SHARED_HOSTS for path in PATHS])
    return (spark.range(1).select(F.inline(sites)).withColumn("form", F.explode(F.array(*map(F.lit, forms))))
            .select(F.replace("form", F.lit("{}"), "name").alias("url"), "label", "weight"))


def _fit(rows: DataFrame, stages: list) -> PipelineModel:
    """Fit the stages and read the result back from a file, which holds only what scoring needs.

    A freshly fitted model also keeps its training summary and with it the session, which can't be
    sent to the tasks once the session has observed a metric.
    """
    store = RoundStore(rows.sparkSession, "url-model")
    path = store.new_path()
    Pipeline(stages=stages).fit(rows).save(path)
    model = PipelineModel.load(path)
    store.close()
    return model


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add host, path, rule, score and verdict (allow or block) to ``urls``.

    A rule fits its host and all subdomains where the path starts with the rule's; of those that
    fit, the longest decides.  Other URLs are blocked if the model's probability exceeds one half.
    ``labelled`` has url, label and weight; ``rules`` is a short written list.  Null urls have an empty host and path and no rule.
    """
    tf = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=BUCKETS, binary=True)
    fit = LogisticRegression(featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw",
                             predictionCol="_prediction", weightCol="weight", regParam=0.01, maxIter=50)
    model = _fit(_with_grams(labelled), [tf, fit])
    listed = F.array(*[F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict"))
                       for host, path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))])
    fits = F.get(F.filter(listed, lambda r: ((F.col("host") == r["host"]) | F.endswith("host", F.concat(F.lit("."), r["host"])))
                          & F.startswith("path", r["path"])), F.lit(0))
    score = vector_to_array("_probability")[1]
    method = F.when(score > 0.5, "block").otherwise("allow")
    return (model.transform(_with_grams(urls)).withColumn("_rule", fits)
            .withColumn("rule", F.concat("_rule.host", "_rule.path")).withColumn("score", score)
            .withColumn("verdict", F.coalesce("_rule.verdict", method))
            .drop("_grams", "_features", "_probability", "_raw", "_prediction", "_rule"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's url."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, labelled_urls(spark)).select("page_id", "host", "path", "rule", "verdict", "score")
