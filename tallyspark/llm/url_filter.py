"""URL filter: explicit rules first, then logistic regression on hashed character n-grams of host and path."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.textbytes import buffers, mix

BUCKETS = 1 << 18
GRAMS = (3, 4, 5)

#: Rules of the page filter: verdict, host, path.
PAGE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: A small training table of made-up URLs, host and path: advertising, gambling, drugs, adult and malware sites.
UNWANTED = """
cheap-pills.example.com/en/12 buy-pills-online.example.net/order pillsdirect.example.org/es/4 viagra-store.example.com/cart
casino-royal.example.net/en/77 win-casino.example.com/slots casinobonus.example.org/fr/3 poker-win.example.net/join
free-bets.example.org/en/5 bets-today.example.com/odds sportbets.example.net/live best-slots.example.com/spin
ads-server.example.net/click track-ads.example.com/pixel ads.example.org/banner ads-track.example.net/en/31
adult-video.example.com/watch adult-x.example.org/en/9 xxx-tube.example.net/hot adult-chat.example.com/cam
spam-links.example.net/en/8 link-farm.example.com/buy spam-farm.example.net/fr/61 seo-farm.example.org/links
warez-crack.example.com/keygen free-crack.example.net/download payday-loans.example.com/apply fast-loans.example.org/now
replica-watches.example.net/sale lottery-win.example.com/claim miracle-diet.example.org/order hot-singles.example.com/meet
online-casino.example.org/en/2 royal-slots.example.net/play free-slots.example.org/spin poker-bets.example.com/join
discount-pills.example.com/buy cheap-viagra.example.net/order adult-singles.example.org/chat xxx-cam.example.com/live
banner-ads.example.net/click pop-ads.example.com/track spam-mail.example.org/buy cheap-links.example.net/seo
fast-payday.example.net/apply free-warez.example.org/download win-lottery.example.net/claim cheap-watches.example.com/sale
""".split()
#: The same for ordinary sites.
WANTED = """
www.thenews.example.com/en/12 blog.mariner.example.net/en/77 m.weather.example.org/es/4 www.library.example.com/fr/3
history.example.net/en/5 blog.gardening.example.com/en/31 thestation.example.org/en/9 m.theatre.example.net/de/8
www.university.example.org/courses docs.software.example.com/guide recipes.example.net/en/61 www.museum.example.org/visit
blog.travelling.example.com/es/14 thenation.example.net/en/404 science.example.org/article/22 m.cityhall.example.com/services
www.theriver.example.net/fr/250 blog.anthem.example.org/en/633 health.example.com/advice m.thirteen.example.net/en/18
www.orchestra.example.com/concerts forum.cycling.example.net/thread/9 thesis.example.org/pdf/7 blog.tionation.example.com/en/88
www.bookshop.example.net/novels music.example.com/en/502 m.football.example.org/results www.ththeory.example.net/en/91
maps.example.com/route photos.example.net/album/3 www.charity.example.org/donate blog.ontherun.example.com/es/71
www.thegazette.example.org/en/7 blog.thornton.example.com/en/115 m.weatherstation.example.net/fr/8 library.example.org/catalogue
www.school.example.net/courses blog.kitchen.example.org/en/29 theatre.example.com/visit www.history.example.com/article/5
science.example.net/en/640 forum.photography.example.org/thread/2 docs.example.com/guide/install www.river.example.org/maps
blog.anderson.example.net/de/33 m.thecity.example.com/news www.cathedral.example.org/concerts recipes.example.com/bread
example.com example.org example.net www.example.com/ www.example.org/en/ example.net/about
""".split()


def gram_buckets(urls: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(bucket, url number)`` of each character n-gram; grams of the host and of the path hash apart."""
    return _grams(np.frombuffer(b"".join(urls), np.uint8), np.concatenate([[0], np.cumsum([len(u) for u in urls])]))


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(offsets.size - 1), np.diff(offsets))
    slashes = np.concatenate([[0], np.cumsum(data == 47)])
    in_path = (slashes[1:] - slashes[offsets[:-1]][rows]) > 0
    buckets, owners = [], []
    for size in GRAMS:
        count = data.size - size + 1
        if count < 1:
            continue
        value = in_path[:count].astype(np.uint64) + np.uint64(2 * size)
        for k in range(size):
            value = value * np.uint64(257) + data[k : count + k]
        whole = rows[:count] == rows[size - 1 :]
        buckets.append((mix(value) % np.uint64(BUCKETS)).astype(np.int64)[whole])
        owners.append(rows[:count][whole])
    return (np.concatenate(buckets), np.concatenate(owners)) if buckets else (np.empty(0, int), np.empty(0, int))


def train(unwanted: Sequence[str] = UNWANTED, wanted: Sequence[str] = WANTED, steps: int = 300, rate: float = 0.5) -> np.ndarray:
    """Weights of the n-gram buckets and, last, the bias, from URLs written as host and path."""
    buckets, rows = gram_buckets([u.encode() for u in (*unwanted, *wanted)])
    labels = np.repeat([1.0, 0.0], [len(unwanted), len(wanted)])
    sizes = np.maximum(np.bincount(rows, minlength=labels.size), 1)
    known, places = np.unique(buckets, return_inverse=True)
    weights, bias, share = np.zeros(known.size), 0.0, 1 / np.sqrt(sizes)
    for _ in range(steps):
        margin = bias + np.bincount(rows, weights[places], labels.size) * share
        error = 1 / (1 + np.exp(-margin)) - labels
        weights -= rate * (np.bincount(places, (error * share)[rows], known.size) / 8 + 1e-3 * weights)
        bias -= rate * error.mean()
    out = np.zeros(BUCKETS + 1)
    out[known], out[-1] = weights, bias
    return out


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits host (or a parent domain) and path: ``struct<rule, verdict>``, else null."""
    fits = []
    for verdict, domain, prefix in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fit = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        fits.append(F.when(fit, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def judge_urls(
    pages: DataFrame, weights: np.ndarray, rules: Sequence[tuple[str, str, str]] = (), id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``page_id, host, path, rule, verdict, unwanted`` for every row of ``pages``.

    ``verdict`` is the rule's where one fits, else ``block`` if the model gives
    ``unwanted`` (0 to 1) as 0.5 or more. Null URLs and those without ``://``
    have an empty host and path and are allowed. Each row gives one row.
    """
    host, path = split_url(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumns({"_rule": matching_rule(F.col("host"), F.col("path"), rules), "_url": F.concat("host", "path").cast("binary")})

    def run(batches):
        for batch in batches:
            scores = []
            for i in range(0, batch.num_rows, 4096):
                offsets, data = buffers(batch.column("_url").slice(i, 4096))
                buckets, rows = _grams(data[offsets[0] : offsets[-1]], offsets - offsets[0])
                sizes = np.bincount(rows, minlength=offsets.size - 1)
                margin = np.bincount(rows, weights[buckets], sizes.size) / np.sqrt(np.maximum(sizes, 1)) + weights[-1]
                scores.append(np.where(sizes > 0, 1 / (1 + np.exp(-margin)), 0.0))
            columns = [batch.column(c) for c in ("page_id", "host", "path", "_rule")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(scores or [np.empty(0)]))], ["page_id", "host", "path", "_rule", "unwanted"])

    schema = parts.drop("_url").schema.add("unwanted", "double")
    judged = F.coalesce("_rule.verdict", F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow"))
    return parts.mapInArrow(run, schema).select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), judged.alias("verdict"), "unwanted")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), train(), PAGE_RULES)
