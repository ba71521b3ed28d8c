"""Filter web pages by URL: host and path rules first, a trained model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path. It learns from a
small table of labelled URLs, so it carries the decisions of a list over to hosts and sections that
the list doesn't name.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.llm.tables import read

GRAMS = (2, 3, 4)
BUCKETS = 1 << 13  # per n-gram length
MAX_LABELS = 20_000

# Verdict, host and start of the path.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

# Labelled URLs to learn from. All hosts are invented.
BLOCKED_URLS = """
https://casino-royal.example/en/slots http://m.online-casino.example/play/8 https://www.bigcasino.example/bonus
https://casino24.example/de/spiele/77 https://poker-stars-club.example/join http://freepoker.example/table/3
https://www.bet-now.example/live http://sportbets.example/odds/551 https://best-bets.example/fr/12
https://betting-tips.example/en/9 https://jackpot-win.example/spin http://www.win-big-prizes.example/claim?id=3
https://win-cash.example/now https://lottery-winner.example/en/4 http://cheap-meds.example/buy
https://www.cheapviagra.example/order/5 http://pills-online.example/shop https://diet-pills.example/en/31
https://blog.happy-pills.example/66 https://rx-pharmacy.example/no-prescription http://buy-cheap-watches.example/es/8
https://cheap-replica.example/bags/2 https://adult-dating.example/join http://www.adultvideos.example/watch/9
https://m.adult-cams.example/live/44 https://xxx-tube.example/en/7 http://hot-xxx.example/pics
https://sex-chat.example/rooms https://nude-cams.example/fr/5 https://ads-server.example/click?b=1
http://track.ads-network.example/px/81 https://pop-ads.example/banner https://www.click-tracker.example/r/99
http://tracking-pixel.example/t.gif https://adtrack.example/en/15 https://spam-mail.example/send
http://www.spamlinks.example/list/4 https://link-farm.example/en/888 https://seo-farm-links.example/buy
https://free-followers.example/get http://free-gift-cards.example/claim https://www.free-spins.example/de/21
https://free-money-fast.example/ http://crack-keygen.example/download/7 https://warez-downloads.example/full/3
https://payday-loans.example/apply http://quick-crypto-profit.example/en/1 https://phish-login.example/verify
""".split()
ALLOWED_URLS = """
https://www.city-library.example/en/opening-hours http://blog.maria-cooks.example/fr/132 https://news.harbour.example/2021/05/
https://m.weather.example/de/berlin https://university.example/physics/staff/17 http://museum.example/en/825?page=2
https://www.thetimesofnorth.example/world/448#top https://hospital.example/visit https://docs.python-guide.example/en/685
http://m.thornton.example/es/49 https://www.rotherham-school.example/term https://gardening.example/tomatoes.html
https://blog.northern-line.example/676 http://recipes.example/bread/533/ https://www.football-club.example/fixtures
https://parliament.example/debates/960 https://wiki.example/wiki/Otter http://www.railway-history.example/en/728
https://forum.linux-users.example/t/91 https://bakery.example/fr/163/ https://thinking-aloud.example/posts/20
http://www.therapist-finder.example/de/511 https://bookshop.example/en/isbn/814 https://maps.example/route?from=a
https://science-daily.example/articles/304 http://m.theatre.example/tickets https://blog.otherside.example/en/751
https://www.anderson-and-sons.example/about https://zoo.example/en/animals/10 http://orchestra.example/concerts/448
https://translation.example/es/245 https://www.stationers.example/pens https://village-hall.example/events/9
https://m.nation-archive.example/de/175 http://blog.stitching.example/en/110 https://court-records.example/case/92
https://www.insurance-advice.example/en/853/ https://cycling.example/fr/65.html http://astronomy.example/en/9
https://radio.example/live https://www.farmers-market.example/en/32 http://dairy-farm.example/visit/8
https://blog.history-of-art.example/fr/371 https://m.thrush-and-wren.example/en/627/ https://www.election-results.example/es/380
http://choir.example/en/766?page=2 https://chess.example/problems/542 https://fire-station.example/de/552
https://www.hiking-trails.example/en/854/ http://blog.winter-sports.example/en/458 https://ferry.example/timetable
https://m.anthropology.example/en/210 https://www.heathland.example/es/304 http://thistle-press.example/fr/10
https://language-school.example/en/77 https://blog.tinkering.example/de/945.html https://www.health-service.example/en/327
http://open-data.example/sets/5 https://m.furniture.example/de/448 https://theology.example/en/474.html
https://www.weaving.example/fr/408 http://kitchen-notes.example/en/521 https://blog.another-thing.example/en/340
https://lighthouse.example/es/12 https://www.water-board.example/de/498 http://m.reading-room.example/en/25
""".split()


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (``verdict``, ``rule``) that fits a host or one of its parent domains and the path's start; null if none."""
    def fits(domain: str, start: str) -> Column:
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)

    longest = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    return F.coalesce(*(F.when(fits(domain, start), F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + start).alias("rule")))
                        for verdict, domain, start in longest), F.lit(None).cast("struct<verdict:string,rule:string>"))


def _letters(host: Column, path: Column) -> Column:
    return F.split(F.concat(F.lit("^"), host, path, F.lit("$")), "")


def train(labelled: DataFrame) -> PipelineModel | None:
    """Fit the model to ``host``, ``path`` and ``blocked`` (boolean); None unless both kinds of labels occur.

    The rows are brought into one order and one task, so that a rerun gives the same weights; keep the table small.
    """
    if labelled.select("blocked").distinct().limit(2).count() < 2:
        return None
    rows = labelled.select(_letters(F.col("host"), F.col("path")).alias("letters"), F.col("blocked").cast("double").alias("label"))
    stages = [stage for n in GRAMS for stage in (
        NGram(n=n, inputCol="letters", outputCol=f"grams{n}"),
        HashingTF(numFeatures=BUCKETS, binary=True, inputCol=f"grams{n}", outputCol=f"hashed{n}"))]
    features = VectorAssembler(inputCols=[f"hashed{n}" for n in GRAMS], outputCol="features")
    model = LogisticRegression(regParam=0.01, maxIter=50)
    return Pipeline(stages=[*stages, features, model]).fit(rows.coalesce(1).sortWithinPartitions("letters", "label"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame, url: str = "url",
                max_labels: int = MAX_LABELS) -> DataFrame:
    """Judge every page by its URL.

    Returns ``page`` (the input columns as a struct), ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``: the rule's, else the model's, ``allow`` or ``block``. ``labelled`` has ``url`` and ``blocked``;
    at most ``max_labels`` of its rows are used, chosen by hash. Without labels of both kinds, only rules
    block. Null or malformed URLs have an empty host and path and are judged like any other.
    """
    def parts(df: DataFrame, column: str, *others: Column) -> DataFrame:
        return df.select(*others, url_host(F.col(column)).alias("host"), url_path(F.col(column)).alias("path"))

    known = parts(labelled.where("blocked is not null"), "url", F.col("blocked"))
    model = train(known.orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(max_labels))
    found = parts(pages, url, F.struct(*pages.columns).alias("page")).withColumn("best", best_rule(F.col("host"), F.col("path"), rules))
    judged = found.withColumn("letters", _letters(F.col("host"), F.col("path")))
    judged = judged.withColumn("prediction", F.lit(0.0)) if model is None else model.transform(judged)
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", guess).alias("verdict"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small table of labelled URLs that comes with the filter."""
    return spark.createDataFrame([(u, True) for u in BLOCKED_URLS] + [(u, False) for u in ALLOWED_URLS], "url string, blocked boolean")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every URL in ``pages``."""
    pages = read(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages, RULES, labelled_urls(spark)).select("page.page_id", "host", "path", "rule", "verdict")
