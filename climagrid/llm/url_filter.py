"""URL filters: host and path rules first, then logistic regression on character n-grams."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climagrid.llm.slicing import FACTORS, column, mixed
from climagrid.session import ship_package

ALLOW, BLOCK = "allow", "block"
FEATURES = 1 << 16
BLOCK_FROM = 0.65        # probability from which the regression blocks; unknown names stay near 0.5
WIDTHS = (3, 4, 5)
# What sites of every kind have: names before and after their own, folders and pages.
PREFIXES = ("", "www.", "m.", "blog.")
ENDINGS = (".com", ".net", ".org", ".info", ".co.uk", ".de", ".fr", ".es")
PATHS = ("", "index.html", "en/", "de/", "fr/", "es/", "page/{}", "{}.html", "en/{}", "de/{}", "fr/{}", "2021/{}/")
VARIANTS = 30

# What the regression learns from unless the caller has a table.  Blocked: gambling, adult, pills, pirated
# files, loans, counterfeits, advertising and tracking, fraud.  All blocked names are made up.
BLOCKED_URLS = """
https://www.lucky-casino-royal.com/slots/free-spins
http://casinobonus777.net/no-deposit
https://bestonlinecasinos.info/roulette
https://play.vegas-slots.co/jackpot
https://pokerstarsclub.biz/texas-holdem
http://online-poker-cash.com/
https://sportbetting-tips.net/odds/today
https://www.bet4win.eu/live-bets
https://bingo-palace.co.uk/win-cash
https://gambling-king.org/blackjack
https://spielautomaten-gratis.de/gewinn
https://apuestas-deportivas.es/bonos
https://winmoneynow.click/lottery
https://hotgirlscam.com/live
http://sexy-girls-online.net/chat
https://www.free-porn-tube.com/videos/new
https://xxx-movies-hd.net/milf
https://adult-dating-hookup.com/join
https://nude-webcams.tv/models
http://escorts-in-town.com/girls
https://sexchat24.de/frauen
https://m.pornovideos.biz/teens-18
https://hentai-xxx.club/gallery
https://erotik-kontakte.com/sex
https://videos-porno-gratis.es/chicas
https://naked-babes.org/pics
https://fetish-cams.net/room/12
https://hot-singles-nearby.com/signup
https://buy-viagra-online.com/cheap
http://cheap-pills-pharmacy.net/cialis
https://www.canadian-meds-discount.biz/no-prescription
https://order-xanax-overnight.com/
https://generic-cialis-store.org/buy
https://weightloss-miracle-pills.com/order
https://potenzmittel-rezeptfrei.de/viagra
https://steroids-shop.biz/buy-online
https://keto-diet-miracle.xyz/offer
https://crackedsoftware.net/download/keygen
http://warez-downloads.org/full-version
https://torrent-movies-free.com/1080p
https://www.serialkeys-crack.com/office-activator
https://piratestreams.tv/watch-free
https://free-mp3-downloads.biz/album-zip
https://nulled-scripts.net/wordpress-themes
https://apk-mod-hack.com/unlimited-coins
https://filmstreaming-gratuit.net/telecharger
https://roms-iso-torrents.com/download
https://payday-loans-fast.com/apply
http://instant-cash-advance.net/bad-credit
https://quick-loan-approval.biz/apply-now
https://kredit-ohne-schufa-sofort.de/antrag
https://debt-relief-now.org/free-quote
https://creditrepairfast.com/offer
https://replica-watches-outlet.com/rolex
http://fake-designer-bags.net/louis
https://cheap-jerseys-wholesale.biz/nfl
https://replicahandbags.co/sale
https://outlet-sunglasses-cheap.com/discount
https://ads.clickserver.net/banner/728x90
https://track.adnetwork.com/pixel
https://adserver.popunder-media.com/click
http://ad-tracking.com/redirect
https://banners.affiliate-clicks.net/offer
https://pixel.tracker-stats.com/track
https://click.promo-mailer.biz/unsubscribe
https://popads-traffic.com/adclick
https://cdn.ads-delivery.net/adsbygoogle
https://go.affiliatetracker.click/aff
https://free-iphone-winner.com/claim-prize
http://you-won-giftcard.xyz/survey
https://secure-login-verify-account.com/update
https://paypa1-account-alert.com/login-verify
https://bitcoin-doubler.biz/invest
https://crypto-profit-robot.com/get-rich
https://earn-money-fast-home.com/easy-cash
https://forex-signals-guaranteed.net/profit
https://buy-followers-cheap.com/likes
https://seo-backlinks-cheap.biz/buy
https://essay-writers-cheap.com/order-now
https://free-robux-generator.club/hack
https://psychic-love-spells.com/order
https://virus-alert-support.click/call-now
""".split()
ALLOWED_URLS = """
https://www.bbc.co.uk/news/science-environment
https://www.theguardian.com/books/reviews
https://en.wikipedia.org/wiki/Photosynthesis
https://de.wikipedia.org/wiki/Niederschlag
https://fr.wikipedia.org/wiki/Histoire
https://www.nasa.gov/missions/station
https://www.noaa.gov/weather
https://www.metoffice.gov.uk/research/climate
https://www.kent.gov.uk/roads-and-travel
https://www.manchester.gov.uk/council-tax
https://www.sussex.ac.uk/study/courses
https://www.ox.ac.uk/admissions
https://www.mit.edu/research
https://cs.stanford.edu/people
https://www.uni-heidelberg.de/de/studium
https://www.ethz.ch/en/news
https://www.sorbonne-universite.fr/formation
https://www.unam.mx/cultura
https://arxiv.org/abs/1706.03762
https://www.nature.com/articles/climate
https://pubmed.ncbi.nlm.nih.gov/31978945
https://www.who.int/health-topics/malaria
https://www.nhs.uk/conditions/asthma
https://www.mayoclinic.org/diseases-conditions
https://www.cancer.org/treatment
https://www.gov.uk/renew-driving-licence
https://www.bundestag.de/dokumente
https://www.service-public.fr/particuliers
https://europa.eu/european-union/law
https://www.un.org/en/about-us
https://www.loc.gov/collections
https://www.bl.uk/manuscripts
https://www.gutenberg.org/ebooks/1342
https://archive.org/details/texts
https://www.metmuseum.org/art/collection
https://www.louvre.fr/expositions
https://www.nationalgallery.org.uk/paintings
https://docs.python.org/3/library/itertools.html
https://spark.apache.org/docs/latest/sql-programming-guide.html
https://developer.mozilla.org/en-US/docs/Web
https://stackoverflow.com/questions/11227809
https://github.com/numpy/numpy/issues
https://www.postgresql.org/docs/current/indexes.html
https://kernel.org/doc/html/latest
https://www.nytimes.com/section/world
https://www.lemonde.fr/politique
https://www.spiegel.de/wissenschaft
https://elpais.com/economia
https://www.reuters.com/markets/commodities
https://www.washingtonpost.com/opinions
https://www.economist.com/finance-and-economics
https://www.bankofengland.co.uk/monetary-policy
https://www.allrecipes.com/recipe/16354/bread
https://www.bbcgoodfood.com/recipes/soup
https://smittenkitchen.com/2019/06/salad
https://www.chefkoch.de/rezepte
https://www.rhs.org.uk/plants/roses
https://www.gardenersworld.com/how-to/grow-plants
https://www.nationaltrust.org.uk/visit/cornwall
https://www.lonelyplanet.com/italy/rome
https://www.bahn.de/reiseauskunft
https://www.nationalrail.co.uk/stations
https://www.ikea.com/gb/en/furniture
https://www.etsy.com/listing/pottery
https://shop.lego.com/en-GB/category
https://www.bookshop.org/lists/poetry
https://www.imdb.com/title/tt0111161
https://www.rottentomatoes.com/m/casablanca
https://www.fifa.com/tournaments/womens-world-cup
https://www.olympics.com/en/athletes
https://www.cricinfo.com/series/ashes
https://www.chess.com/openings
https://blog.kitchen-stories.org/2021/bread
https://blog.teachers-network.org/lesson-plans
https://forum.gardening-club.org/topic/345
https://forum.ubuntuusers.de/topic/drucker
https://m.local-paper.com/town/news.html
https://myhistoryblog.wordpress.com/2014/05/castles
https://www.smallvillage-school.org/parents
https://www.stmarys-church.org.uk/services
https://www.redcross.org/donate
https://www.wwf.org/species/tiger
https://www.birdlife.org/projects
https://www.analyticsvidhya.com/tutorials
""".split()
LABELLED_URLS = tuple([(url, BLOCK) for url in BLOCKED_URLS] + [(url, ALLOW) for url in ALLOWED_URLS])


def host_of(url: Column) -> Column:
    """The part after the first :// up to /, ?, # or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host, then path from its first slash) that fits, or NULL.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def filter_urls(pages: DataFrame, rules: dict[str, str],
                labelled: Sequence[tuple[str, str]] = LABELLED_URLS, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every page.

    The longest fitting rule decides.  Where none fits, a logistic regression on hashed character
    n-grams of host and path does, trained on the small table ``labelled``; score is its
    probability of blocking, for every row.  A NULL URL, or one without ://, has empty host and
    path, no n-grams of a site, and is allowed unless most of the table is blocked.  Repeated rows
    stay, an empty table gives none, and other columns of ``pages`` play no part.
    """
    ship_package(pages.sparkSession)
    url = column(url_col)
    parts = pages.select(column(id_col).cast("long").alias("page_id"), host_of(url).alias("host"),
                         path_of(url).alias("path"))
    parts = parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    ruled = F.create_map(*[F.lit(x) for item in rules.items() for x in item])[F.col("rule")] if rules \
        else F.lit(None).cast("string")
    weights = pages.sparkSession.sparkContext.broadcast(train_url_model(labelled))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = (batch.column(x).to_pylist() for x in ("host", "path"))
            scores = weights.value.probabilities([h + p for h, p in zip(hosts, paths)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "score"])

    scored = parts.mapInArrow(judge, "page_id long, host string, path string, rule string, score double")
    learned = F.when(F.col("score") >= BLOCK_FROM, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", "rule", F.coalesce(ruled, learned).alias("verdict"), "score")


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all texts, and the text that each belongs to."""
    raw = [b"^" + t.encode() + b"$" for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(raw)), [len(t) for t in raw])
    features, owners = [], []
    for width in WIDTHS:
        n = max(0, len(data) - width + 1)
        total = np.full(n, width, np.uint64)
        for j in range(width):
            total += data[j:j + n] * FACTORS[j]
        same = owner[:n] == owner[len(owner) - n:]
        features.append((mixed(total)[same] % np.uint64(FEATURES)).astype(np.int64))
        owners.append(owner[:n][same])
    return np.concatenate(features), np.concatenate(owners)


class UrlModel:
    """Logistic regression; the features of a URL are scaled to unit length."""

    def __init__(self):
        self.weights, self.constant = np.zeros(FEATURES), -0.5

    def _margins(self, features, owners, scale):
        return np.bincount(owners, self.weights[features], len(scale)) * scale + self.constant

    def probabilities(self, urls: list[str]) -> np.ndarray:
        features, owners = ngrams(urls)
        return _logistic(self._margins(features, owners, _scale(owners, len(urls))))

    def train(self, urls: list[str], blocked: np.ndarray, steps: int = 150, rate: float = 20.0,
              decay: float = 1e-5) -> UrlModel:
        """Gradient descent over all rows, each class with half the weight."""
        features, owners = ngrams(urls)
        scale = _scale(owners, len(urls))
        share = np.where(blocked, 0.5 / max(1, blocked.sum()), 0.5 / max(1, (~blocked).sum()))
        for _ in range(steps):
            error = (_logistic(self._margins(features, owners, scale)) - blocked) * share
            gradient = np.bincount(features, (error * scale)[owners], FEATURES)
            self.weights -= rate * (gradient + decay * self.weights)
            self.constant -= error.sum()
        return self


def _scale(owners: np.ndarray, count: int) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(1, np.bincount(owners, minlength=count)))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def train_url_model(labelled: Sequence[tuple[str, str]]) -> UrlModel:
    """Train on a small table of (URL, verdict).

    Each URL is also seen with other usual prefixes, endings and pages, so that these do not tell
    the classes apart just because a small table has more of one in one class.
    """
    urls, blocked, rng = [], [], random.Random(1)
    for url, verdict in labelled:
        host, slash, path = url.partition("://")[2].partition("?")[0].partition("#")[0].partition("/")
        bare = host.removeprefix("www.").removeprefix("m.").removeprefix("blog.")
        name = bare.rpartition(".")[0] or bare
        urls += [host + slash + path, *(
            rng.choice(PREFIXES) + rng.choice((bare, name + rng.choice(ENDINGS))) + "/"
            + rng.choice((path, rng.choice(PATHS).format(rng.randrange(1000)))) for _ in range(VARIANTS))]
        blocked += [verdict == BLOCK] * (VARIANTS + 1)
    return UrlModel().train(urls, np.array(blocked, bool))
