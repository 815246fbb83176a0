"""The learned part of the URL filter on URLs that it was not trained on.

All blocked names here are made up for the tests.
"""

import numpy as np

from climagrid.llm import url_filter

BLOCKED = """
https://hot-girls.biz/ http://www.royal-roulette.net/bonus https://slots-jackpot-city.com/play https://sex-cams-live.com/
https://pornhd-clips.net/new https://pharmacy-viagra-cheap.com/buy https://keygen-cracks.org/download
https://fast-payday-loan.com/apply https://rolex-replica-store.net/ https://ads.bannerclick.com/track
https://betting-bonus.com/odds https://xxx-teen-videos.com/ https://free-torrent-download.net/movies
https://cash-prize-winner.com/claim https://nude-girls-chat.com/ https://online-casino-gratis.de/
https://tracker.adclicks.net/pixel https://poker-win-money.com/ https://adult-webcams.net/join
https://cheap-cialis-online.biz/order
""".split()
ALLOWED = """
https://essex.gov.uk/council https://www.middlesex.edu/admissions https://www.scunthorpe-museum.org.uk/visit
https://www.cambridge.org/core/journals https://www.alphabet-school.org/teachers https://www.smithsonianmag.com/history
https://news.ycombinator.com/item https://www.tagesschau.de/inland https://www.usgs.gov/volcanoes
https://www.betterhealth.vic.gov.au/health https://www.adidas.com/running https://www.pilatesfoundation.org/classes
https://www.crackerbarrel.com/menu https://www.slowfood.com/recipes https://www.britannica.com/animal/otter
https://www.wetter.de/berlin https://www.weather.com/today https://www.tokyo-travel.org/museums
https://blog.bread-baking.org/2020/rye https://www.dickens-society.org/novels
""".split()


def test_error_rates_on_held_out_urls(spark):
    assert not set(BLOCKED + ALLOWED) & {url for url, _ in url_filter.LABELLED_URLS}
    pages = spark.createDataFrame(list(enumerate(BLOCKED + ALLOWED)), "page_id int, url string")
    verdict = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, {}).collect()}
    missed = [BLOCKED[i] for i in range(len(BLOCKED)) if verdict[i] == "allow"]
    wronged = [ALLOWED[i] for i in range(len(ALLOWED)) if verdict[len(BLOCKED) + i] == "block"]
    assert len(missed) <= 1 and len(wronged) <= 1, (missed, wronged)
    assert verdict[0] == "block" and verdict[len(BLOCKED)] == "allow"


def test_probabilities_equal_a_plain_sum_over_ngrams():
    model = url_filter.train_url_model(url_filter.LABELLED_URLS)
    urls = ["a.b/", "", "ü.example/straße", "x" * 50_000]
    for url, got in zip(urls, model.probabilities(urls)):
        features, _ = url_filter.ngrams([url])
        assert len(features) == sum(max(0, len(url.encode()) + 3 - width) for width in url_filter.WIDTHS)
        margin = sum(model.weights[f] for f in features) / max(1, len(features)) ** 0.5 + model.constant
        assert np.isclose(got, 1 / (1 + np.exp(-margin)))


def test_odd_tables(spark):
    rows = [(1, "http://a.org/x", "h", "v"), (1, "http://a.org/x", "h", "v"), (None, None, None, None), (2, "", "h", "v"),
            (3, "http://" + "long." * 20_000 + "org/" + "p/" * 20_000, "h", "v")]
    pages = spark.createDataFrame(rows, "page_id int, `the.url` string, host string, verdict string")
    got = url_filter.filter_urls(pages, {"a.org/": "block"}, url_col="the.url")
    assert got.columns == ["page_id", "host", "path", "rule", "verdict", "score"]
    got = got.collect()
    assert sorted(r.verdict for r in got if r.page_id == 1) == ["block", "block"]
    assert {(r.host, r.path, r.verdict) for r in got if r.page_id in (None, 2)} == {("", "", "allow")}
    assert [len(r.host) for r in got if r.page_id == 3] == [100_003]
    assert url_filter.filter_urls(pages.limit(0), {}, url_col="the.url").collect() == []
