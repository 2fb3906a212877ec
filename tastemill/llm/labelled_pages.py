"""A small labelled training set for the default block classifier.

The pages are synthetic. Each combines a sample article with a common layout, ranging from fully semantic
markup to plain divs. A layout has format placeholders for the article; everything else in it is boilerplate.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tastemill.sources.tables import small_table

_LONG_PARAGRAPH = (
    "The ferry leaves the harbour at dawn and reaches the outer islands some four hours later, provided that the"
    " wind stays in the west. In winter the crossing is often put off, and the post waits in a shed by the pier."
)
_MEDIUM_PARAGRAPH = "Most passengers bring their own tea, because the kiosk on board has been shut for years."
_LINKED_PARAGRAPH = (
    'Times are in the <a href="/t">printed timetable</a>, which changes twice a year.'
)

# Each article is a sequence of (tag, inner HTML) blocks.
_ARTICLES = (
    (
        ("h1", "The old boat"),
        ("p", _LONG_PARAGRAPH),
        ("p", _LINKED_PARAGRAPH),
        ("p", "Nobody minds."),
        ("h2", "On board"),
        ("p", _MEDIUM_PARAGRAPH),
    ),
    (
        ("h1", "Harbour closed until Monday because of the storm"),
        ("p", _MEDIUM_PARAGRAPH),
    ),
    (
        ("p", _LONG_PARAGRAPH),
        ("li", "Warm socks"),
        ("li", "A flask"),
        ("blockquote", "It always rains."),
        ("p", "Yes."),
    ),
    (
        ("h2", "Notes"),
        ("p", "Calm."),
        ("p", "Fog until noon."),
        ("pre", "06:10 | 10:05"),
        ("p", f"{_LONG_PARAGRAPH} {_MEDIUM_PARAGRAPH}"),
    ),
    (
        ("h1", "Island post"),
        ("div", _LONG_PARAGRAPH),
        ("div", "It is rarely late."),
        ("div", f"{_MEDIUM_PARAGRAPH} {_LINKED_PARAGRAPH}"),
    ),
    (("h1", "Sold out"), ("p", "No seats left.")),
)

_MENU = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "News", "Weather and tides", "About us")
)
_LINK_ROW = '<a href="/">Home</a> | <a href="/n">News</a> | <a href="/c">Contact</a>'
_TEASERS = '<h3>Read next</h3><p><a href="/1">Why the lighthouse is painted red</a></p><p><a href="/2">Tides</a></p>'
_COOKIE_NOTICE = "We store small files on your device to count visits. By going on you agree to this."
_ADVERT = "Two raincoats for the price of one, this week only."
_COMMENT = "I took this boat as a child and I can tell you that the kiosk was never any good, even when it was open."
_LEGAL = "Copyright Island Courier. All rights reserved."

_LAYOUTS = (
    f"<header><h1>Island Courier</h1><p>{_ADVERT}</p></header><nav><ul>{_MENU}</ul></nav><article>{{}}</article>"
    f"<aside>{_TEASERS}<p>{_COOKIE_NOTICE} {_ADVERT}</p></aside><footer><p>{_LEGAL}</p></footer>",
    f'<div class="cookie-bar"><p>{_COOKIE_NOTICE}</p></div><main><article>{{}}<div class="ad">{_ADVERT}</div>'
    f'<p>{_LINK_ROW}</p><section id="comments"><h2>Replies</h2><p>{_COMMENT} {_COMMENT}</p></section></article></main>',
    f"<div><h2>Island Courier</h2><p>{_COOKIE_NOTICE}</p></div><article>{{}}{_TEASERS}<ul>{_MENU}</ul></article>"
    f"<div><p>{_COMMENT}</p><p>{_COMMENT} {_COOKIE_NOTICE} {_COMMENT}</p></div><div>{_LEGAL}</div>",
    f'<div id="top">{_LINK_ROW}</div><div>{_ADVERT}</div><div class="post">{{}}<div>More: {_LINK_ROW}</div></div>'
    f"<form><p>{_COOKIE_NOTICE}</p><label>Your name</label></form><p>{_LEGAL}</p>",
    f"<div><ul>{_MENU}</ul></div><div>{_ADVERT}</div><div>{{}}</div><div>{_TEASERS}</div>"
    f"<div><p>{_LINK_ROW}</p><p>{_LEGAL}</p></div>",
    f"<div><p>{_COOKIE_NOTICE}</p></div><div>{_LINK_ROW}</div><div>{{}}<p>{_LINK_ROW}</p></div>"
    f'<div><div><p><a href="/u">A reader</a></p><p>{_COMMENT}</p></div></div><div>{_LEGAL}</div>',
    f"<table><tr><td><ul>{_MENU}</ul></td><td>{{}}</td></tr><tr><td>{_LEGAL}</td></tr></table>",
    f"<div>{_LINK_ROW}</div><main>{{}}{_TEASERS}</main>",
    f'<main>{{}}<div><p><a href="/u">A reader</a></p><p>{_COMMENT}</p><p><a href="/r">Answer</a></p></div></main>',
    f"<nav><ul>{_MENU}</ul></nav><article>{{}}</article><footer><ul>{_MENU}</ul></footer>",
    f"<ul>{_MENU}</ul>{{}}<ul>{_MENU}</ul>",
    f"<article><section>{{0}}</section><ul>{_MENU}</ul><section>{{0}}</section><div>{{0}}</div></article>{_LINK_ROW}",
    "{}",
)


def labelled_pages(spark: SparkSession) -> DataFrame:
    """Return the training pages, each with its ``html`` and expected main ``text``."""
    pages = [
        (
            layout.format(
                "".join(f"<{tag}>{inner_html}</{tag}>" for tag, inner_html in article)
            ),
            "\n".join(
                re.sub("<[^>]*>", "", inner_html)
                for _, inner_html in article * layout.count("{")
            ),
        )
        for layout in _LAYOUTS
        for article in _ARTICLES
    ]
    return small_table(spark, pages, "html string, text string")
