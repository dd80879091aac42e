"""URL filter: host and path rules first, then a logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
LENGTHS = (3, 4, 5)

#: Invented URLs that a filter for web text should let through (0) or block (1): host, path, label.
LABELLED_URLS = [
    (host, f"/{path}", label)
    for label, urls in enumerate(
        (
            """
            www.city-library.example.com/visit/opening-hours
            gardening-notes.example.net/2021/05/pruning-roses.html
            harbour-post.example.com/local/council-meets-on-bridge
            recipes.example.org/soupe-a-l-oignon
            physics.university.example.edu/research/papers/neutron-stars.pdf
            docs.imaging-toolkit.example.org/manual/install.html
            museum.example.net/ausstellungen/keramik
            mountain-huts.example.com/rutas/valle-norte
            weather-service.example.org/forecast/coast
            forum.woodwork.example.net/viewtopic.php
            theatre.example.com/programme/autumn
            encyclopedia.example.org/wiki/Bronze_Age
            railway-times.example.com/fahrplan/regional
            primary-school.example.net/lessons/fractions
            birdwatchers.example.org/species/curlew
            hospital.example.com/patients/visiting.html
            bookshop.example.net/fiction/new-arrivals
            parliament.example.org/debates/2019/transport-bill
            code-review-tips.example.com/posts/naming-things
            chess-club.example.org/results/round-four
            astronomy.example.net/guide/telescopes
            lawfirm.example.com/articles/tenancy-agreements
            villagehall.example.org/events/
            cycling-magazine.example.com/reviews/touring-bikes
            translation.example.net/glossaire/marine
            farmers-union.example.org/news/harvest-report
            music-school.example.com/courses/cello
            bank.example.com/help/savings-accounts
            en.travel-diary.example.net/iceland/day-3
            blog.example.org/about
            news.valley-times.example.com/en/politics/budget-vote
            news.island-post.example.net/sport/rowing-final
            www.gardening-school.example.org/courses/roses
            www.art-museum.example.com/en/visit/tickets
            library.university.example.edu/catalogue/search
            www.history-museum.example.net/exhibitions/bronze-age
            blog.mountain-guides.example.com/2018/11/winter-routes
            docs.database.example.org/en/latest/install.html
            forum.cycling.example.net/thread/wheel-repair
            wiki.astronomy.example.org/wiki/Neutron_star
            recipes.grandmother.example.com/desserts/apple-cake
            www.city-hospital.example.org/en/departments/surgery
            www.regional-weather.example.net/forecast/mountains
            www.orchestra.example.com/programme/spring
            school-library.example.org/reading-list/history
            www.town-council.example.net/meetings/2020/minutes.html
            blog.woodwork.example.com/posts/oak-table
            travel-notes.example.org/fr/normandie/plages
            journal.physics.example.edu/articles/2017/optics.pdf
            """,
            """
            royal-casino-slots.example.com/spin/free-spins
            play-roulette-online.example.net/register/bonus
            jackpot-winner.example.com/claim-prize
            poker-cash.example.org/deposit-bonus
            bet-today.example.net/live-betting/odds
            cheap-viagra.example.com/order-now
            pharmacy-no-prescription.example.net/buy/pills
            diet-pills-discount.example.org/buy-cheap
            xxx-videos.example.com/free-porn
            adult-webcams.example.net/sexy/live-girls
            hot-singles-dating.example.org/adult/meet-now
            ads.clickserver.example.com/banner/click
            adtracker.example.net/pixel.gif
            track.affiliate-links.example.com/redirect
            seo-backlinks.example.org/buy-links
            link-exchange-farm.example.net/directory/links
            spam-comments.example.com/post-spam
            payday-loans-fast.example.com/apply-now
            get-rich-quick.example.net/earn-money-online
            free-bitcoin-doubler.example.org/deposit
            replica-watches.example.com/cheap-rolex
            free-giftcards.example.net/survey/claim
            cracked-software.example.org/keygen/download
            torrent-warez.example.com/full-download
            miracle-cure.example.net/buy-now/discount
            account-verify-login.example.com/secure/update-password
            winbigslots.example.org/casino
            sexshop.example.net/xxx/toys
            cheapmeds.example.com/pills/no-rx
            popunder-ads.example.org/serve/popup
            online-casino-bonus.example.net/slots/free-spins
            mega-slots-casino.example.org/play/jackpot
            poker-casino-online.example.com/register/bonus
            free-bet-bonus.example.org/betting/odds
            buy-cheap-pills.example.com/order/viagra
            online-pharmacy-pills.example.org/cheap/no-prescription
            free-porn-xxx.example.net/videos/adult
            live-adult-webcams.example.com/xxx/girls
            adult-dating-now.example.net/meet/singles
            click-ads-server.example.net/banner/redirect
            ads-tracker.example.org/click/pixel
            buy-backlinks-seo.example.com/links/cheap
            spam-links-directory.example.org/seo/links
            fast-cash-loans.example.net/apply/payday
            earn-free-money.example.com/online/cash-now
            free-bitcoin-bonus.example.net/claim/deposit
            cheap-replica-bags.example.org/buy-now
            free-download-crack.example.com/keygen/warez
            win-free-prize.example.org/claim/giftcard
            """,
        )
    )
    for host, _, path in (url.partition("/") for url in urls.split())
]


class UrlModel(NamedTuple):
    weights: np.ndarray
    bias: float


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of a few ``(rule, verdict)`` that fits, as a struct of both, else null.

    A rule is a host and the start of a path, such as ``example.org/en/``.  It
    fits that host and its subdomains.
    """
    fits = []
    for rule, verdict in rules:
        at, _, below = rule.partition("/")
        under = (host == at) | F.endswith(host, F.lit(f".{at}"))
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(under & F.startswith(path, F.lit(f"/{below}")), found))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def _features(hosts: Sequence[str], paths: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The url and the bucket of every n-gram; those of hosts and paths fall into different halves."""
    rows, buckets = [], []
    for part, texts in enumerate((hosts, paths)):
        data = [b"\x02" + (x or "").lower().encode("utf-8", "replace").replace(b"\0", b" ") + b"\x03" for x in texts]
        codes = np.frombuffer(b"\0".join(data) + b"\0" * max(LENGTHS), dtype=np.uint8)
        row = np.cumsum(codes == 0) - (codes == 0)
        key, whole = np.zeros(len(codes), dtype=np.uint64), np.ones(len(codes), dtype=bool)
        for n in range(max(LENGTHS)):
            next_code = np.append(codes[n:], np.zeros(n, dtype=np.uint8))
            whole &= next_code != 0
            key = (key + next_code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
            if n + 1 in LENGTHS:
                rows.append(row[whole])
                buckets.append((key[whole] >> np.uint64(50)).astype(np.int64) + part * (BUCKETS // 2))
    return np.concatenate(rows), np.concatenate(buckets)


def _shares(hosts: Sequence[str], paths: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, buckets = _features(hosts, paths)
    return rows, buckets, 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=len(hosts)), 1))[rows]


def fit_urls(labelled: DataFrame, max_rows: int = 100_000, turns: int = 400, rate: float = 1.0, decay: float = 1e-3) -> UrlModel:
    """Fit the regression to ``host, path, blocked`` rows by gradient descent.

    The labelled table is small: at most ``max_rows`` rows are taken, in order
    of a hash.  Rows without a label are left out; a missing host or path counts
    as empty.  Without any row the model lets every url through.
    """
    rows = labelled.where("blocked IS NOT NULL").select("host", "path", F.col("blocked").cast("double"))
    rows = rows.orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(max_rows).collect()
    weights, bias = np.zeros(BUCKETS), 0.0
    if not rows:
        return UrlModel(weights, -1.0)
    row, bucket, share = _shares([r.host for r in rows], [r.path for r in rows])
    wanted = np.array([r.blocked for r in rows])
    for _ in range(turns):
        off = _sigmoid(np.bincount(row, weights[bucket] * share, len(rows)) + bias) - wanted
        weights -= rate * (np.bincount(bucket, off[row] * share, BUCKETS) / len(rows) ** 0.5 + decay * weights)
        bias -= rate * off.mean()
    return UrlModel(weights, bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def blocked_chance(df: DataFrame, model: UrlModel):
    """A function from host and path columns of ``df`` to the chance that a url should be blocked."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def chance(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        row, bucket, share = _shares(hosts.tolist(), paths.tolist())
        return pd.Series(_sigmoid(np.bincount(row, shared.value.weights[bucket] * share, len(hosts)) + shared.value.bias))

    return chance


def judged_urls(df: DataFrame, model: UrlModel, rules: Sequence[tuple[str, str]] = (), url_col: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_chance``; columns of these names are replaced.

    ``verdict`` is that of the longest rule that fits; without one, ``block``
    from a chance of one half on, else ``allow``.  A null url, or one without
    ``://``, has an empty host and path and is judged as such.
    """
    own = ("host", "path", "rule", "verdict", "blocked_chance")
    kept = [F.col(f"`{c}`") for c in df.columns if c not in own]
    parts = df.select(*kept, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = parts.select("*", longest_rule(F.col("host"), F.col("path"), rules).alias("_rule"), blocked_chance(df, model)("host", "path").alias("blocked_chance"))
    learnt = F.when(F.col("blocked_chance") >= 0.5, "block").otherwise("allow")
    return judged.select(
        *kept, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", learnt).alias("verdict"), "blocked_chance"
    )
