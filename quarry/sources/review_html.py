"""Field extraction from scraped app-review HTML blocks.

Each block is one review card.  An Arrow-batched ``mapInPandas`` stage
parses a block once with the standard library's ``html.parser`` and returns
the raw pieces: the text of the first date span, the text of the first body
div and the ``aria-label`` of the first stars div.  Turning them into a date,
a rating and a break reason is done with native Spark expressions.

Class names are parameters, so a redesigned page needs no code change.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

DEFAULT_CLASSES = {"date": "rv-date", "stars": "rv-stars", "body": "rv-body"}


class BlockParser(HTMLParser):
    """Captures the first ``span.<date>``, ``div.<body>`` and ``div.<stars>`` of a block."""

    def __init__(self, date_class: str, body_class: str, stars_class: str):
        super().__init__(convert_charrefs=True)
        self.targets = {"date": ("span", date_class), "body": ("div", body_class)}
        self.stars_class = stars_class
        self.text = {"date": None, "body": None}
        self.active: dict[str, int] = {}
        self.stars_label = None
        self.has_stars = False

    @staticmethod
    def _classes(attrs) -> list[str]:
        for k, v in attrs:
            if k == "class" and v:
                return v.split()
        return []

    def handle_starttag(self, tag, attrs):
        for name, depth in list(self.active.items()):
            if tag == self.targets[name][0]:
                self.active[name] = depth + 1
        classes = self._classes(attrs)
        for name, (want_tag, want_class) in self.targets.items():
            if tag == want_tag and want_class in classes and self.text[name] is None:
                self.text[name] = []
                self.active[name] = 1
        if tag == "div" and self.stars_class in classes and not self.has_stars:
            self.has_stars = True
            self.stars_label = dict(attrs).get("aria-label")

    def handle_endtag(self, tag):
        for name, depth in list(self.active.items()):
            if tag == self.targets[name][0]:
                if depth <= 1:
                    del self.active[name]
                else:
                    self.active[name] = depth - 1

    def handle_data(self, data):
        for name in self.active:
            self.text[name].append(data)

    def result(self):
        date = None if self.text["date"] is None else "".join(self.text["date"]).strip()
        body = None if self.text["body"] is None else "".join(self.text["body"]).strip()
        return date, body, self.stars_label, "1" if self.has_stars else None


def parse_block(html: str | None, date_class: str = "rv-date", body_class: str = "rv-body",
                stars_class: str = "rv-stars"):
    """``(date_text, body, stars_label, has_stars)`` of one block; missing parts are None."""
    parser = BlockParser(date_class, body_class, stars_class)
    if html:
        parser.feed(html)
        parser.close()
    return parser.result()


PARSED_SCHEMA = ("arrival_seq bigint, device string, date_text string, body string, "
                 "stars_label string, has_stars string")


def _blocks_of_batches(classes: dict[str, str]):
    def parse(batches):
        for batch in batches:
            rows = [parse_block(h, classes["date"], classes["body"], classes["stars"])
                    for h in batch["html"]]
            out = pd.DataFrame(rows, columns=["date_text", "body", "stars_label", "has_stars"])
            out.insert(0, "device", batch["device"].to_numpy())
            out.insert(0, "arrival_seq", batch["arrival_seq"].to_numpy())
            yield out
    return parse


def block_pieces(blocks: DataFrame, classes: dict[str, str] | None = None) -> DataFrame:
    """Raw pieces of every block, parsed in Arrow batches by ``mapInPandas``.

    Input columns ``arrival_seq, device, html``; output ``arrival_seq, device,
    date_text, body, stars_label, has_stars``.  Being an operator rather than
    an expression, the parse runs exactly once per block: filters on its
    output cannot be pushed below it.
    """
    c = {**DEFAULT_CLASSES, **(classes or {})}
    return blocks.select("arrival_seq", "device", "html").mapInPandas(_blocks_of_batches(c), PARSED_SCHEMA)


# Workers unpickle the parser by value, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
