"""A small seed dataset of labelled URLs, for users who have not labelled their own crawl yet.

The URLs are synthetic and use reserved domains. Both classes use the same URL templates, so that a model learns the
topics rather than the domain suffixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemill.session import create_small_df

# Topics of gambling, pharma spam, adult, advertising, link-farm, fraud and piracy sites.
BLOCKED_TOPICS = """
    casino online-casino casino-bonus poker slots jackpot-win roulette sports-bets bets betting free-spins
    pills diet-pills cheap-meds cheap-viagra steroids no-prescription
    adult adult-cams adult-dating xxx porn escorts nude
    ads adserver popup-ads click-track ad-tracker track-pixel
    spam spam-links link-farm content-farm buy-followers backlinks
    payday-loans free-money win-prizes crypto-doubler warez keygen replica-watches
""".split()

# Topics of benign sites, in several languages.
ALLOWED_TOPICS = """
    news daily-herald the-morning-post weather science research journal university school library museum history
    encyclopedia dictionary docs manual developer open-source forum answers recipes kitchen garden travel railway
    city-council government health hospital nutrition music theatre cinema books poetry photography football
    mathematics physics astronomy geography engineering economics statistics education further-learning northern-lights
    nachrichten wissenschaft rathaus zeitung geschichte gesundheit actualites bibliotheque mairie recherche sante
    noticias ciencia ayuntamiento biblioteca salud foundation association another-thing heritage nature birds
""".split()

_URL_TEMPLATES = (
    "https://{topic}.example.com/en/{number}",
    "http://www.{topic}.example.org/de/{number}.html",
    "https://blog.{topic}.example.net/fr/{number}/",
    "http://m.{topic}.example/es/{number}",
    "https://{topic}.test/",
    "https://pages.example/{topic}/{number}",
)


def build_seed_labels(spark: SparkSession) -> DataFrame:
    """Return a ``url`` and its ``blocked`` label for every combination of topic and URL template."""
    labelled_topics = [(topic, True) for topic in BLOCKED_TOPICS] + [
        (topic, False) for topic in ALLOWED_TOPICS
    ]
    rows = [
        (template.format(topic=topic, number=index), blocked)
        for topic, blocked in labelled_topics
        for index, template in enumerate(_URL_TEMPLATES)
    ]
    return create_small_df(spark, rows, "url string, blocked boolean")
