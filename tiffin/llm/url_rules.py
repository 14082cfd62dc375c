"""Allow and block rules for URLs, matched by hashed host suffixes and path prefixes.

Each distinct address is expanded into the expressions that a rule could state:
its host and every parent domain, combined with its path and every prefix of it
that ends in a slash. Expressions and rules meet in an equi-join on a short hash
prefix; the full digest confirms each match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of the shipped policy: (host, path, verdict).
DEFAULT_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                 ("net", "/es/", "block"), ("net", "/fr/", "block")]

#: Hexadecimal digits of the SHA-256 digest that the join compares.
PREFIX_DIGITS = 8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first "://" and the next "/", "?" or "#", A-Z lower-cased; else empty."""
    return F.translate(_address_part(url, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to "?" or "#"; empty without "://"."""
    return _address_part(url, 2)


def _address_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def _pieces(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def apply_url_rules(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to each page; columns of these names are replaced.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains
    where the URL's path starts with the rule's; a rule's path either ends in "/" or
    names a whole path. The rule with the longest host and path together wins, on a
    tie the longer host, then "block". Without a fitting rule, ``rule`` is null and the
    verdict is ``default``. A null URL, or one without "://", has an empty host and path.
    Repeated rows stay repeated.
    """
    digest = F.sha2(F.concat("rule_host", F.lit("\n"), "rule_path"), 256)
    named = (rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
                          F.col("verdict").alias("rule_verdict")).dropna()
             .withColumns({"digest": digest, "prefix": F.substring(digest, 1, PREFIX_DIGITS)}))
    # No rule has more labels or slashes than these, so longer expressions cannot match.
    depth = named.agg(F.max(_pieces(F.col("rule_host"), ".")).alias("dots"),
                      F.max(_pieces(F.col("rule_path"), "/")).alias("slashes")).first()
    host, path = F.col("host"), F.col("path")
    addresses = (pages.select(url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
                 .distinct())
    hosts = F.transform(F.sequence(F.lit(1), F.least(_pieces(host, "."), F.lit(depth["dots"] or 0)) + 1),
                        lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    cuts = F.least(_pieces(path, "/"), F.lit(depth["slashes"] or 0))
    paths = F.array_distinct(F.concat(F.array(path), F.transform(
        F.filter(F.sequence(F.lit(0), cuts), lambda n: n > 0),
        lambda n: F.concat(F.call_function("substring_index", path, F.lit("/"), n), F.lit("/")))))
    expressions = (addresses.withColumn("rule_host", F.explode(hosts)).withColumn("rule_path", F.explode(paths))
                   .withColumns({"digest": digest, "prefix": F.substring(digest, 1, PREFIX_DIGITS)})
                   .select("host", "path", "prefix", "digest"))
    strength = F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"),
                        F.length("rule_host").alias("host_length"), "rule_verdict",
                        F.concat("rule_host", "rule_path").alias("rule"))
    decided = (expressions.join(named.withColumnRenamed("digest", "full"), "prefix")
               .filter(F.col("digest") == F.col("full")).groupBy("host", "path").agg(F.max(strength).alias("_decision")))
    return (pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
            .join(decided, ["host", "path"], "left")
            .withColumns({"rule": F.col("_decision.rule"),
                          "verdict": F.coalesce("_decision.rule_verdict", F.lit(default))}).drop("_decision"))


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's URL by the shipped rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return apply_url_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")


#: The same verdicts for the shipped rules, judged one by one.
URL_VERDICTS_SQL = r"""
WITH rules(rule_host, rule_path, rule_verdict) AS (VALUES
  ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
split AS (
  SELECT row_number() OVER () AS n, page_id,
    translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), ''),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
  FROM pages),
fitting AS (
  SELECT n, rule_host || rule_path AS rule, rule_verdict,
    row_number() OVER (PARTITION BY n ORDER BY length(rule_host || rule_path) DESC) AS place
  FROM split JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path))
SELECT page_id, host, path, rule, coalesce(rule_verdict, 'allow') AS verdict
FROM split LEFT JOIN fitting ON split.n = fitting.n AND place = 1
"""
