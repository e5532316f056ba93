"""Small labelled datasets used as the default training data for the URL filter and the HTML extractor.

All examples are synthetic, generated from the patterns below. Extend or replace them with labelled rows from your crawl.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from assayline.llm.frames import create_local_dataframe

# URL keywords for blocked sites (gambling, pornography, pharma spam, piracy, fraud, ad tracking) and for benign sites.
_BLOCKED_WORDS = (
    "casino poker slots bets betting jackpot roulette lottery adult porn xxx escort camgirls pills viagra steroids "
    "warez keygen torrent replica payday cheap spam scam phishing ads adserver tracker tracking clicks popunder"
).split()
_BENIGN_WORDS = (
    "news daily science library garden travel recipes history music health school city weather museum forum journal "
    "open north river green home world local online best free the my guide notes research nation station other "
    "there theatre table mother software roads sports photo wiki docs market energy english dictionary education "
    "cooking reading learning hiking setting parent current student teacher maker gallery poetry hills skills books "
    "tickets planets report transport america today result heap server camera family shares tricks"
).split()
_SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "shop.")
_DOMAINS = ("example", "test", "example.com", "example.net", "example.org")
_PATHS = (
    "",
    "/",
    "/{language}/{number}",
    "/{language}/{number}.html",
    "/{word}/{number}/",
    "/{language}/{word}",
)

# Page layouts: semantic tags, class and id names, anonymous divs, and generic sections.
_LAYOUTS = (
    {
        "top": "header",
        "menu": "nav",
        "body": "article",
        "side": "aside",
        "foot": "footer",
    },
    {
        "top": 'div id="masthead"',
        "menu": 'div class="menu"',
        "body": 'div class="post"',
        "side": 'div class="sidebar"',
        "foot": 'div id="footer"',
    },
    dict.fromkeys(("top", "menu", "body", "side", "foot"), "div"),
    dict.fromkeys(("top", "menu", "body", "side", "foot"), "section"),
)


def generate_labelled_urls(
    spark: SparkSession, count: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``url`` and ``blocked`` rows. Both classes share URL patterns, so only keywords distinguish them."""
    rng = Random(seed)
    rows = [(_random_url(rng, blocked := i % 3 == 0), blocked) for i in range(count)]
    return create_local_dataframe(spark, rows, "url string, blocked boolean")


def generate_labelled_pages(
    spark: SparkSession, count: int = 240, seed: int = 0
) -> DataFrame:
    """Generate rows of ``html`` labelled with the expected ``main_text``."""
    rng = Random(seed)
    rows = [_random_page(rng, _LAYOUTS[i % len(_LAYOUTS)]) for i in range(count)]
    return create_local_dataframe(spark, rows, "html string, main_text string")


def _random_url(rng: Random, blocked: bool) -> str:
    name_parts = [_random_site_word(rng) for _ in range(rng.randint(1, 2))]
    language = rng.choice(("en", "de", "fr", "es"))
    path = rng.choice(_PATHS).format(
        language=language, number=rng.randrange(9999), word=_random_words(rng, 1, 1)
    )
    if blocked and rng.random() < 0.75:
        name_parts[rng.randrange(len(name_parts))] = rng.choice(_BLOCKED_WORDS)
    elif blocked:
        path = "/" + "-".join(rng.sample(_BLOCKED_WORDS, 2))
    host = (
        rng.choice(_SUBDOMAINS)
        + rng.choice(("-", "-", "")).join(name_parts)
        + "."
        + rng.choice(_DOMAINS)
    )
    return f"https://{host}{path}"


def _random_site_word(rng: Random) -> str:
    """Return a benign word, or a blend of one word's prefix and another's suffix."""
    first, second = rng.sample(_BENIGN_WORDS, 2)
    return first if rng.random() < 0.6 else first[:3] + second[-3:]


def _random_words(rng: Random, min_words: int, max_words: int) -> str:
    return " ".join(rng.choices(_BENIGN_WORDS, k=rng.randint(min_words, max_words)))


def _render_element(start_tag: str, *content: str) -> str:
    return f"<{start_tag}>{''.join(content)}</{start_tag.split()[0]}>"


def _random_links(rng: Random, max_words: int) -> str:
    links = [
        _render_element('a href="/"', _random_words(rng, 1, max_words))
        for _ in range(rng.randint(2, 5))
    ]
    return _render_element("ul", *[_render_element("li", link) for link in links])


def _random_page(rng: Random, layout: dict[str, str]) -> tuple[str, str]:
    """Return a page's HTML and main text. Sections are dropped at random so the tree cannot learn a fixed order."""
    is_semantic = layout["body"] != layout["side"]
    advert = (
        _render_element('div class="advert"', _random_words(rng, 2, 50))
        if is_semantic
        else _random_links(rng, 8)
    )
    lines = [_random_words(rng, 1, 12).title() for _ in range(rng.random() < 0.8)]
    body = [
        _render_element(
            "h1", _render_element('a href="/"', title) if rng.random() < 0.25 else title
        )
        for title in lines
    ]
    detached_headline = (
        [body.pop()] if body and is_semantic and rng.random() < 0.25 else []
    )
    for _ in range(rng.randint(1, rng.choice((2, 16)))):
        is_short = rng.random() < (0.4 if is_semantic else 0.15)
        plain_text = (
            _random_words(rng, 1, 9) if is_short else _random_words(rng, 10, 120)
        )
        link_text = (
            _random_words(rng, 1, min(6, len(plain_text.split())))
            if rng.random() < 0.2
            else ""
        )
        lines.append(f"{link_text} {plain_text}.".strip())
        body.append(
            _render_element(
                "p", _render_element('a href="/"', link_text), f" {plain_text}."
            )
        )
        if rng.random() < 0.06:
            body.append(rng.choice((advert, _random_links(rng, 8))))

    site_name = _render_element(
        "h1" if is_semantic and rng.random() < 0.5 else "div", _random_words(rng, 1, 6)
    )
    before = [
        _render_element(layout["top"], site_name),
        _render_element(layout["menu"], _random_links(rng, 2)),
    ]
    after = [
        _render_element(
            layout["side"],
            _render_element("h3", _random_words(rng, 1, 3)),
            _random_links(rng, 8),
        )
    ]
    if is_semantic:
        comments = [
            _render_element("p", _random_words(rng, 2, 90))
            for _ in range(rng.randint(0, 4))
        ]
        rng.choice((body, after)).append(
            _render_element('section class="comments"', *comments)
        )
        before += [advert, _render_element("div", _random_words(rng, 3, 60))]
        after.insert(0, _render_element("div", _random_words(rng, 3, 90)))
    after.append(
        _render_element(
            layout["foot"], _random_words(rng, 3, 40 if is_semantic else 14)
        )
    )
    before, after = (
        [part for part in parts if rng.random() < 0.6] for parts in (before, after)
    )
    return _render_element(
        "body",
        *before,
        *detached_headline,
        _render_element(layout["body"], *body),
        *after,
    ), "\n".join(lines)
