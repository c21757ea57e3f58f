"""Pages allowed or blocked by url: host and path rules, and a classifier for what no rule covers.

The classifier is a logistic regression on hashed character trigrams of host and path, trained on a small table of urls
that people have labelled.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.sources.tables import read_table

BUCKETS = 1 << 14
#: A host, with its subdomains, and the start of a path; the longest rule that fits decides.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, A-Z lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _trigrams(text: Column, mark: str) -> Column:
    text = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(3))))


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("_grams", F.concat(_trigrams(F.col("host"), "h"), _trigrams(F.col("path"), "p")))


def fit_url_classifier(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked") -> PipelineModel:
    """Learn from urls labelled 1 (block) or 0 (allow); rows without a url or label are ignored."""
    rows = labelled.select(host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"), F.col(label_col).cast("double").alias("_label"))
    steps = [HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_grams", outputCol="_features"),
             LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01, probabilityCol="_probability", predictionCol="_blocked", rawPredictionCol="_raw")]
    return Pipeline(stages=steps).fit(_with_grams(rows.where("_label IS NOT NULL AND host <> ''")))


def judge_urls(pages: DataFrame, rules: DataFrame, classifier: PipelineModel, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    ``rules`` has ``action`` (allow or block) and ``rule`` (host, then the start of a path).  A rule fits its host and all
    subdomains where the url's path starts with the rule's; of several the longest wins, and of equal ones ``block``.  ``rule`` is
    null where none fits, and the classifier gives the verdict.  Null urls and urls without ``://`` have an empty host and path and go to
    the classifier too.  Columns of ``pages`` with the names of result columns are replaced.
    """
    new = ("host", "path", "rule", "verdict", "block_score")
    own = [c for c in pages.columns if c not in new]
    parts = pages.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("_page"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    by_host = rules.select(F.regexp_extract("rule", "^[^/]*", 0).alias("_end"), F.regexp_extract("rule", "/.*$", 0).alias("_start"), "rule", "action")

    # Each distinct url meets the rules of its host and of every domain above it.
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (parts.select("host", "path").distinct().withColumn("_end", F.explode(ends)).join(by_host, "_end")
               .where(F.expr("startswith(path, _start)"))
               .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "action", "rule")).alias("_rule")))
    scored = classifier.transform(_with_grams(parts.join(fitting, ["host", "path"], "left")))
    chosen = F.coalesce("_rule.action", F.when(F.col("_blocked") == 1, "block").otherwise("allow"))
    return scored.select("_page.*", "host", "path", F.col("_rule.rule").alias("rule"), chosen.alias("verdict"), vector_to_array("_probability")[1].alias("block_score"))


def page_verdicts(spark: SparkSession, data_dir: str, labelled: DataFrame) -> DataFrame:
    """Verdicts on the urls of all ``pages``, with a classifier trained on ``labelled``."""
    values = ", ".join(f"('{action}', '{rule}')" for action, rule in RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(action, rule)")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules, fit_url_classifier(labelled)).drop("url")
