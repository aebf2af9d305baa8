"""Finding benchmark items inside documents, small edits included.

An item that occurs with at most k edits, cut into k + 1 pieces, has one piece
that occurs unchanged. All pieces of all items are searched at once. A hit is
then confirmed outwards with Myers' bit-parallel edit distance: first with its
neighbouring piece, where one edit is allowed, then with twice as many pieces,
and so on up to the whole item. By the same argument one hit of every true match
passes all steps, while chance hits fail at the first.

Short items occur more easily by chance, so fewer edits are allowed in them, and
the shortest must stand in the text unchanged and as whole words.

Case and the kind and amount of white space don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import cut
from .textwise import add_columns

#: Edits allowed per character of an item.
EDIT_RATE = 0.1
#: Items under this many characters may have fewer edits, in proportion to what they lack.
FULL_BUDGET = 80
#: Characters of items that are searched in one pass over the documents.
PASS_CHARACTERS = 2_000_000

#: A letter or digit of a script that puts something between words; Thai, Chinese and others don't.
_spaced = re.compile(
    r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
).match


def plain(text: str | None) -> str:
    """The text in lower case with single spaces."""
    return " ".join((text or "").lower().split())


def allowed_edits(size: int, edit_rate: float = EDIT_RATE, full_budget: int = FULL_BUDGET) -> int:
    """The edits with which an item of this many characters still counts as found."""
    return int(size * edit_rate * min(1.0, size / full_budget))


def character_places(text: str) -> dict[str, int]:
    """For each character the bits of its places in a text."""
    places: dict[str, int] = {}
    for at, character in enumerate(text):
        places[character] = places.get(character, 0) | 1 << at
    return places


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word of the text goes on across either end of a part of it."""
    return not any(0 < at < len(text) and _spaced(text, at - 1) and _spaced(text, at) for at in (start, end))


def edit_search(pattern: str, masks: dict[str, int], text: str) -> tuple[int, int]:
    """(distance, end) of the part of ``text`` that is closest to ``pattern``, by Myers' method.

    ``masks`` has for each character the bits of its places in the pattern.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << size - 1
    up, down, distance = full, 0, size
    best, end = size, 0
    for at, character in enumerate(text, 1):
        same = masks.get(character, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(across | up), up & across
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~((same | down) | rise)) & full, rise & (same | down) & full
        if distance < best:
            best, end = distance, at
    return best, end


class ItemFinder:
    """Searches texts for all given items at once."""

    def __init__(self, items: Iterable[tuple[object, str]], edit_rate: float = EDIT_RATE, full_budget: int = FULL_BUDGET):
        self.items = [(name, plain(text)) for name, text in items]
        self.items = [(name, text) for name, text in self.items if text]
        self.cuts: list[list[int]] = []
        self._masks: dict[tuple[int, int, int], dict[str, int]] = {}
        self.pieces = ahocorasick.Automaton()
        for number, (_, text) in enumerate(self.items):
            count = allowed_edits(len(text), edit_rate, full_budget) + 1
            cuts = [len(text) * piece // count for piece in range(count + 1)]
            self.cuts.append(cuts)
            for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                word = text[start:end]
                self.pieces.add_word(word, (*self.pieces.get(word, ()), (number, piece)))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[object, int, int, int]]:
        """(item, distance, start, end) of each item's best occurrence, in the plain text's characters."""
        text = plain(text)
        best: dict[int, tuple[int, int, int]] = {}
        if not self.items:
            return []
        for last, hits in self.pieces.iter(text):
            for number, piece in hits:
                if number in best and (not best[number][0] or best[number][1] <= last < best[number][2]):
                    continue
                cuts = self.cuts[number]
                found = self._confirm(text, number, piece, last + 1 - cuts[piece + 1])
                if found and (number not in best or found[0] < best[number][0]):
                    best[number] = found
        return [(self.items[number][0], *found) for number, found in sorted(best.items())]

    def _confirm(self, text: str, number: int, piece: int, origin: int) -> tuple[int, int, int] | None:
        """The match of a whole item around an unchanged piece; ``origin`` is where the item would start."""
        cuts, pattern = self.cuts[number], self.items[number][1]
        count = len(cuts) - 1
        if count == 1 and not whole_words(text, origin, origin + len(pattern)):
            return None
        width, found = 1, (0, len(pattern))
        start, slack = origin, 0
        while width < count:
            width = min(2 * width, count)
            first = 0 if width == count else piece // width * width
            after = min(first + width, count)
            slack = after - first - 1
            a, b = cuts[first], cuts[after]
            start = max(0, origin + a - slack)
            found = edit_search(
                pattern[a:b], self._places(number, a, b), text[start : max(0, origin + b + slack)]
            )
            if found[0] > slack:
                return None
        end = start + found[1]
        if not found[0]:
            return 0, end - len(pattern), end
        # the match begins where the item, read backwards from the match's end, is found again
        before, backwards = text[max(0, end - len(pattern) - found[0]) : end][::-1], pattern[::-1]
        return found[0], end - edit_search(backwards, character_places(backwards), before)[1], end

    def _places(self, number: int, start: int, end: int) -> dict[str, int]:
        """The bits of each character's places in a part of an item."""
        key = (number, start, end)
        if key not in self._masks:
            self._masks[key] = character_places(self.items[number][1][start:end])
        return self._masks[key]


def mark_items(
    documents: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    edit_rate: float = EDIT_RATE,
    full_budget: int = FULL_BUDGET,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Every row with ``found``: the items that its text contains with few edits.

    Each has ``item``, ``distance`` (edits), ``start`` and ``end`` (of the best
    occurrence, in characters of the lower-cased text with single spaces). Items
    are read in parts of about ``PASS_CHARACTERS`` characters, each searched in
    one pass over all documents, which are stored in between, so a task's memory
    doesn't grow with either table. Of equally close occurrences the first counts. NULL
    and empty texts contain nothing, and NULL and empty items are in no text; all
    others are searched, see :func:`allowed_edits`. Repeated items count once and
    repeated rows stay repeated. Nothing is shuffled.
    """
    wanted = items.select(F.col(f"`{item_key}`").alias("item"), F.col(f"`{item_text}`").alias("text"))
    total = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-total // PASS_CHARACTERS) or 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    kind = wanted.schema["item"].dataType.simpleString()
    matches = f"array<struct<item:{kind},distance:int,start:int,end:int>>"

    def search(rows: DataFrame, number: int) -> DataFrame:
        chosen = [(row.item, row.text) for row in wanted.where(part == number).distinct().collect()]

        def prepare():
            find = ItemFinder(chosen, edit_rate, full_budget).find
            fields = ("item", "distance", "start", "end")
            return lambda texts: [[[dict(zip(fields, match)) for match in find(text)] for text in texts]]

        last = number == passes - 1
        marked = add_columns(rows, text, f"_found{number} {matches}", prepare, drop=drop if last else ())
        return marked if last else cut(marked)  # so that a task only ever holds one part

    marked = reduce(search, range(passes), documents)
    parts = [f"_found{number}" for number in range(passes)]
    return marked.withColumn("found", F.concat(*parts)).drop(*parts)


def find_items(documents: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """One row per document and item that it contains: ``key``, ``item``, ``distance``, ``start``, ``end``.

    See :func:`mark_items` for what counts and how odd rows are treated.
    """
    rows = documents.select(F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias("_text"))
    marked = mark_items(rows, items, text="_text", drop=["_text"], **how)
    return marked.select(F.col("_key").alias(key), F.inline("found"))


def drop_contaminated(documents: DataFrame, items: DataFrame, *, text: str = "text", **how) -> DataFrame:
    """The documents that contain none of the items."""
    rows = documents.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("_text"))
    return mark_items(rows, items, text="_text", drop=["_text"], **how).where(F.size("found") == 0).select("row.*")
