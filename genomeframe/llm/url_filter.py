"""Allow or block web pages by their address.

Lists of hosts and paths decide first. Every other address is judged by a
logistic regression on hashed character n-grams of its host and path, trained
from a small table of labelled addresses. Features, rules and scores are SQL
expressions, so judging a page costs no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM = 4
BUCKETS = 2048
# Score from which an address is blocked.
BLOCKED = 0.5

# Hosts and paths with their verdicts; the longest rule that fits an address wins.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Addresses made up for training: 1 marks spam, gambling, pills, adult and
# advertising sites, 0 ordinary ones.
LABELLED_URLS = (
    ("https://buy-pills-online.test/order", 1),
    ("http://m.online-pills.test/12?ref=x", 1), ("https://pharmacy-discount.test/viagra", 1),
    ("https://free-casino-bonus.test/spin", 1),
    ("http://best-bets.test/odds/3", 1), ("https://poker-casino.test/en/9", 1),
    ("http://link-farm.test/page/8", 1),
    ("http://www.seo-spam.test/de/1", 1), ("https://article-farm.test/fr/3", 1),
    ("http://click-track.test/pixel", 1),
    ("http://ads-server.test/banner/2", 1), ("https://popup-ads.test/en/3", 1),
    ("http://hot-singles.test/chat", 1), ("https://xxx-video.test/en/2", 1),
    ("http://payday-loans.test/apply", 1), ("https://cheap-loans.test/en/4", 1),
    ("http://free-download-crack.test/en/1", 1), ("https://cheap-replica-watches.test/fr/2", 1),
    ("http://www.city-library.test/en/4", 0), ("https://museum.test/history", 0),
    ("http://m.weather.test/12?ref=x", 0), ("https://hospital.test/patients", 0),
    ("http://www.gardening.test/en/77", 0), ("https://blog.travel-notes.test/spain", 0),
    ("http://recipes.test/soup/3", 0), ("https://blog.physics.test/en/9", 0),
    ("https://university.test/en/5", 0), ("http://news.test/page/8", 0),
    ("http://www.theatre.test/de/1", 0), ("https://the-daily-paper.test/fr/3", 0),
    ("https://music-school.test/en/6", 0), ("http://m.railway.test/times", 0),
    ("http://www.therapy.test/article/2", 0), ("https://blog.handwriting.test/en/3", 0),
    ("http://town-council.test/chat", 0), ("https://weather-station.test/en/2", 0),
    ("http://www.thesaurus.test/apply", 0), ("https://blog.nation.test/en/4", 0),
    ("http://m.theology.test/en/8", 0), ("http://m.mathematics.test/en/1.html", 0),
    ("http://www.old-maps.test/en/14", 0), ("https://blog.winter-hikes.test/en/21", 0),
    ("http://m.thunderstorm.test/en/305", 0), ("https://www.north-south.test/de/44.html", 0),
    ("http://archive.test/en/1999", 0), ("https://theatre-notes.test/en/67", 0),
    ("http://blog.other-thoughts.test/en/581", 0), ("https://m.earth-science.test/fr/90", 0),
    ("http://www.birds-and-trees.test/es/7", 0), ("https://stone-bridge.test/en/412", 0),
    ("http://mouth-organ.test/en/73.html", 0), ("https://www.thirty-stories.test/en/36", 0),
    ("http://m.the-thistle.test/en/118", 0), ("https://blog.table-tennis.test/en/960", 0),
    ("http://southern-trains.test/de/55", 0), ("https://www.math-notebook.test/en/27", 0),
    ("http://software-manual.test/en/1", 0), ("https://tennis-club.test/fr/2", 0),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    A-Z in lower case; empty for NULL and for addresses without ``://``."""
    host = F.regexp_extract(_behind_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is no host part."""
    return F.regexp_extract(_behind_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _behind_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def fits(host: Column, path: Column, rule_host: str, rule_path: str) -> Column:
    """True for the rule's host and its subdomains where the path starts as the rule's."""
    return (((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path))


def grams(host: Column, path: Column) -> Column:
    """Bucket numbers of the character n-grams of the host and of the path."""
    def of(text: Column, kind: str) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1)))
        return F.transform(places, lambda i: F.pmod(
            F.xxhash64(F.lit(kind), F.substring(text, i, F.lit(GRAM))), F.lit(BUCKETS)))
    return F.concat(of(F.concat(F.lit("."), host), "host"), of(path, "path"))


def train(labelled: DataFrame, regularisation: float = 0.003) -> tuple[float, list[float]]:
    """Intercept and one weight for each bucket, from columns ``url`` and ``label``.

    The table is meant to be small. Rows without a label are left out. Both labels
    weigh the same in sum, however many rows each has.
    """
    found = (labelled.where(F.col("label").isNotNull())
             .select(F.col("label").cast("double").alias("label"),
                     grams(host_of(F.col("url")), path_of(F.col("url"))).alias("grams")))
    buckets = F.sequence(F.lit(0), F.lit(BUCKETS - 1))
    shares = F.transform(buckets, lambda b: F.size(F.filter("grams", lambda g: g == b))
                         / F.sqrt(F.size("grams")))
    weight = 1 / F.count(F.lit(1)).over(Window.partitionBy("label"))
    model = LogisticRegression(regParam=regularisation, standardization=False, maxIter=50,
                               weightCol="weight").fit(
        found.select("label", weight.alias("weight"), array_to_vector(shares).alias("features")))
    return float(model.intercept), [float(w) for w in model.coefficients]


def judge_urls(pages: DataFrame, labelled: DataFrame,
               rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    ``rule`` is the longest rule that fits, as host and path together, and gives
    the verdict; else it is NULL and the verdict is ``block`` where the trained
    score is at least ``BLOCKED``. An address without a host scores 0 and is allowed.
    Repeated rows are judged each; other columns are not read.
    """
    intercept, weights = train(labelled)
    table = F.array(*[F.lit(w) for w in weights])
    host, path = F.col("host"), F.col("path")
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        here = fits(host, path, rule_host, rule_path)
        rule = F.when(here, F.lit(rule_host + rule_path)).otherwise(rule)
        verdict = F.when(here, F.lit(decision)).otherwise(verdict)
    found = grams(host, path)
    total = F.aggregate(found, F.lit(0.0),
                        lambda sum_, g: sum_ + F.element_at(table, g.cast("int") + 1))
    score = F.when(host == "", F.lit(0.0)).otherwise(
        1 / (1 + F.exp(-(F.lit(intercept) + total / F.sqrt(F.size(found))))))
    return (pages.select("page_id", host_of(F.col("url")).alias("host"),
                         path_of(F.col("url")).alias("path"))
            .select("page_id", "host", "path", rule.alias("rule"), verdict.alias("__verdict"),
                    score.alias("score"))
            .select("page_id", "host", "path", "rule",
                    F.coalesce("__verdict", F.when(F.col("score") >= BLOCKED, "block")
                               .otherwise("allow")).alias("verdict"), "score"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled addresses that come with the package."""
    return spark.createDataFrame(list(LABELLED_URLS), "url string, label int")
